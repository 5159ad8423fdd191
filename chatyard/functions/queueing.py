"""The Erlang C staffing formula as a column expression."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)


def erlang_staffing(
    load: Column, handling_seconds: Column, target_level: float, answer_seconds: float
) -> Column:
    """Return the minimum ``slots`` that meet ``target_level`` and the service ``level`` achieved.

    The service level is the fraction of arrivals answered within ``answer_seconds``, and ``load``
    is the offered load in erlangs. The Erlang B recurrence ``1/B(n) = 1 + n/(A B(n-1))`` is
    evaluated only for slot counts near the load. Below the load, the error from the initial value
    decays as ``exp(-k^2 / 2A)`` after ``k`` steps; above it, the wait probability decays as fast.
    A margin of ``10 sqrt(A)`` on each side is therefore exact in double precision, and the cost
    grows only with the square root of the load.
    """
    if not 0 < target_level < 1:
        raise ValueError("target_level must lie strictly between 0 and 1")

    def build_state(inverse_blocking: Column, slots: Column, level: Column) -> Column:
        return struct(
            inverse_blocking.alias("inverse_blocking"),
            slots.alias("slots"),
            level.alias("level"),
        )

    def add_slot(acc: Column, slots: Column) -> Column:
        inverse_blocking = 1 + acc["inverse_blocking"] * slots / load
        headroom = slots - load
        wait_probability = slots / (headroom * inverse_blocking + load)
        level = 1 - wait_probability * exp(
            -headroom * answer_seconds / handling_seconds
        )
        candidate = build_state(
            inverse_blocking, slots, when(headroom > 0, level).otherwise(0.0)
        )
        return when(acc["level"] >= target_level, acc).otherwise(candidate)

    margin = 10 * sqrt(load) + 40
    slot_counts = sequence(greatest(floor(load - margin), lit(1)), ceil(load + margin))
    initial_state = build_state(lit(1.0), lit(0).cast("long"), lit(0.0))
    return aggregate(slot_counts, initial_state, add_slot)
