"""Count corpus units, such as words or byte n-grams, and score texts against the frequency table.

The table grows with the corpus, so it is never collected in full. A bounded number of the most
frequent units is broadcast to every task. The rest are looked up with a join, which is therefore
free of hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from chatyard.llm.arrays import sizes_to_offsets, segment_sums, to_list_array
from chatyard.llm.batches import iter_chunks, apply_kernel, text_column
from chatyard.llm.rows import pack_row
from chatyard.staging import Staging

#: Tokenizes a chunk of texts into units, returning ``(offsets, values)``.
Splitter = Callable[[pa.Array], tuple[np.ndarray, pa.Array]]

CHUNK_BYTES = 2 << 20
#: The number of count rows a task buffers for map-side aggregation before the shuffle.
MAX_BUFFERED_COUNTS = 1 << 19


@dataclass(frozen=True)
class UnitModel:
    """A tokenizer (``split``) and the ``table`` from :func:`count_units` with ``log10p`` added."""

    split: Splitter
    table: DataFrame


def count_units(
    docs: DataFrame, is_training: Column, split: Splitter, unit_type: str
) -> DataFrame:
    """Count each ``unit`` in all texts (``seen``) and in the training texts (``trained``)."""
    texts = docs.select(
        text_column().alias("text"), is_training.eqNullSafe(True).alias("training")
    )
    counts = texts.mapInArrow(
        partial(_count_partition_units, split),
        f"unit {unit_type}, seen long, trained long",
    )
    return counts.groupBy("unit").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def score_units(
    docs: DataFrame, staging: Staging, max_broadcast_units: int, **models: UnitModel
) -> DataFrame:
    """Score each document, returning its non-text columns as ``row`` and one struct per model.

    Each model's struct holds the number of ``units``, the number ``known`` from training, and the
    total ``log10p``. At most ``max_broadcast_units`` rows per model are sent to the tasks; this
    limit does not affect the result.
    """
    score_columns = []
    for name, model in models.items():
        kernel = partial(
            _score_frequent,
            model.split,
            _collect_most_frequent(model.table, max_broadcast_units),
        )
        unit_type = model.table.schema["unit"].dataType.simpleString()
        schema = f"units long, known long, log10p double, rare array<{unit_type}>"
        score_columns.append(
            apply_kernel(col("text"), kernel, schema, max_size=CHUNK_BYTES).alias(name)
        )
    rows = docs.select(pack_row(docs, without="text"), text_column().alias("text"))
    # Materialize the row ids before using them as a join key, so task retries cannot change them.
    row_id = monotonically_increasing_id()
    partial_scores = staging.keep(
        rows.select("row", *score_columns).withColumn("n", row_id)
    )

    scored = partial_scores
    for name, model in models.items():
        rare_scores = (
            partial_scores.select("n", explode(f"{name}.rare").alias("unit"))
            .join(model.table, "unit")
            .groupBy("n")
            .agg(
                count_if(col("trained") > 0).alias("known"),
                F.sum("log10p").alias("log10p"),
            )
        )
        totals = [
            (col(name)[field] + zeroifnull(field)).alias(field)
            for field in ("known", "log10p")
        ]
        scored = scored.join(rare_scores, "n", "left").withColumn(
            name, struct(f"{name}.units", *totals)
        )
        scored = scored.drop("known", "log10p")
    return scored.drop("n")


def _count_partition_units(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        for is_training in (True, False):
            texts = batch["text"].filter(pc.equal(batch["training"], is_training))
            for chunk in iter_chunks(texts, CHUNK_BYTES):
                units, counts = pc.value_counts(split(chunk)[1]).flatten()
                train_counts = pc.multiply(counts, int(is_training))
                buffer.append(
                    pa.table({"unit": units, "seen": counts, "trained": train_counts})
                )
                if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                    yield from _merge_counts(buffer)
                    buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(counts).group_by("unit", use_threads=False)
    totals = groups.aggregate([("seen", "sum"), ("trained", "sum")])
    return totals.rename_columns(counts[0].column_names).to_batches()


def _collect_most_frequent(table: DataFrame, limit: int) -> pa.Table:
    """Collect the top frequency buckets that fit in ``limit`` rows, without sorting the table."""
    frequency_bucket = floor(4 * log2("seen"))
    bucket_sizes = sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    num_buckets = np.searchsorted(
        np.cumsum([size for _, size in bucket_sizes]), limit, "right"
    )
    frequent = table.filter(
        frequency_bucket.isin([bucket for bucket, _ in bucket_sizes[:num_buckets]])
    )
    return frequent.select(
        "unit", "log10p", (col("trained") > 0).alias("known")
    ).toArrow()


def _score_frequent(split: Splitter, frequent: pa.Table, chunk: pa.Array) -> list:
    offsets, units = split(chunk)
    indices = (
        pc.index_in(units, value_set=frequent["unit"])
        .fill_null(len(frequent))
        .to_numpy()
    )
    is_rare = indices == len(frequent)
    return [
        np.diff(offsets),
        segment_sums(np.append(frequent["known"].to_numpy(), False)[indices], offsets),
        segment_sums(np.append(frequent["log10p"].to_numpy(), 0.0)[indices], offsets),
        to_list_array(
            sizes_to_offsets(segment_sums(is_rare, offsets)), units.filter(is_rare)
        ),
    ]
