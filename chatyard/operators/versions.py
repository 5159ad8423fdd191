"""Build each chat's version history (SCD Type 2) from its repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from chatyard.functions.messages import message_count
from chatyard.operators.chats import DELIVERY_ORDER, content_digest
from chatyard.staging import materialize

_HISTORY_COLUMNS = ("agentId", "duration", "message_count")


def version_history(records: DataFrame) -> DataFrame:
    """Return one row per chat and ``version``, valid from its first delivery until the next version's.

    A new version starts at each delivery whose source fields differ from the previous delivery's,
    so reverting to earlier content also creates a new version.

    A window partitioned only by id would put all deliveries of a hot key into one task. To avoid
    that skew, deliveries are range-partitioned into evenly sized blocks, each block is scanned
    independently, and the results are then reconciled across block boundaries.
    """
    block_window = Window.partitionBy("id", "block").orderBy(*DELIVERY_ORDER)
    has_changed = col("digest") != lag("digest").over(block_window)
    deliveries, boundary_ids = _split_into_blocks(records)
    # ``differs`` is null for a block's first delivery and must be resolved from the block boundaries.
    boundaries = _get_block_boundaries(
        deliveries.join(broadcast(boundary_ids), "id", "left_semi").withColumn(
            "differs", has_changed
        )
    )
    version_starts = (
        deliveries.withColumn("differs", has_changed)
        .join(broadcast(boundaries), ["id", "block"], "left")
        .filter(coalesce("differs", "opens_version", lit(True)))
    )
    version = row_number().over(block_window) + coalesce("versions_before", lit(0))
    return version_starts.select(
        "id",
        version.cast("int").alias("version"),
        "record_id",
        col("fetched_at").alias("valid_from"),
        coalesce(lead("fetched_at").over(block_window), "next_version_at").alias(
            "valid_to"
        ),
        *_HISTORY_COLUMNS,
    )


def _split_into_blocks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated deliveries with ``digest`` and ``block``, and the ids that may span blocks.

    Only a block's last id can continue into the next block, so there is at most one such id per block.
    Range boundaries are sampled, so the result is materialized to keep them stable across reads and
    retries.
    """
    deliveries = (
        records.filter(col("id").isNotNull())
        .withColumn("message_count", message_count())
        .select(
            "id", *DELIVERY_ORDER, *_HISTORY_COLUMNS, content_digest().alias("digest")
        )
        .distinct()
        .repartitionByRange("id", *DELIVERY_ORDER)
        .withColumn("block", spark_partition_id())
    )
    deliveries = materialize(deliveries, "deliveries")
    return deliveries, deliveries.groupBy("block").agg(F.max("id").alias("id")).select(
        "id"
    )


def _get_block_boundaries(deliveries: DataFrame) -> DataFrame:
    """Compute cross-block version metadata for ids that span blocks: at most two rows per block."""
    sort_key = struct(*DELIVERY_ORDER)
    block_summaries = deliveries.groupBy("id", "block").agg(
        min_by("digest", sort_key).alias("first_digest"),
        max_by("digest", sort_key).alias("last_digest"),
        count_if("differs").alias("changes"),
        F.min("fetched_at").alias("first_at"),
        F.min(when(col("differs"), col("fetched_at"))).alias("first_change_at"),
    )
    chat_window = Window.partitionBy("id").orderBy("block")
    preceding_blocks = chat_window.rowsBetween(Window.unboundedPreceding, -1)
    following_blocks = chat_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_version = col("opens_version")
    first_version_at = when(starts_version, col("first_at")).otherwise(
        col("first_change_at")
    )
    return block_summaries.withColumn(
        "opens_version",
        ~col("first_digest").eqNullSafe(lag("last_digest").over(chat_window)),
    ).select(
        "id",
        "block",
        starts_version,
        F.sum(col("changes") + starts_version.cast("int"))
        .over(preceding_blocks)
        .alias("versions_before"),
        F.min(first_version_at).over(following_blocks).alias("next_version_at"),
    )
