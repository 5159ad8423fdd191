"""Parse built-in job parameters from command-line or scheduler strings."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime

from chatyard.dates import DateRange


def get_default_parameters(job: Callable) -> dict[str, object]:
    """Return a job's optional parameters, mapped to their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def parse_parameters(job: Callable, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings such as ``window=2024-01-01..2024-01-31`` or ``words=a,b`` into kwargs."""
    defaults = get_default_parameters(job)
    kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no {name!r}; its parameters are {list(defaults)}"
            )
        kwargs[name] = _parse_value(text, like=defaults[name])
    return kwargs


def read_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_value(text: str, like: object) -> object:
    match like:
        case tuple():
            return tuple(_parse_value(part, like[0]) for part in text.split(","))
        case DateRange():
            start, _, end = text.partition("..")
            return DateRange(
                date.fromisoformat(start), date.fromisoformat(end or start)
            )
        case datetime():
            return read_instant(text)
        case int() | float():
            return type(like)(text)
        case _:
            return text
