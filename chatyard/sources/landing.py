"""The landing zone: raw API responses stored as JSON Lines files.

Each line holds one response with its request metadata and unmodified body. Multiline, truncated
and non-JSON bodies are stored like any other, and large files can be split across tasks. Files are
partitioned by ``date_to``, which advances daily in both load modes, so a load reads only the pulls
for its own window instead of scanning the whole zone.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from chatyard import schemas
from chatyard.dates import DateRange
from chatyard.sources.responses import (
    UNLIMITED_JSON_OPTIONS,
    extract_accepted_chats,
    validate_responses,
    rejected,
)

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_READ_OPTIONS = {"mode": "FAILFAST", **_JSON_OPTIONS, **UNLIMITED_JSON_OPTIONS}

#: Metadata that a day-by-day pull adds to each response: the requested date, and whether the pull
#: was ``selective`` and so is not a complete snapshot of its window.
_METADATA_SCHEMA = StructType().add("request_date", "date").add("selective", "boolean")

# Spark puts the partition column last. Declaring it last keeps a stream's schema the same whether
# or not the directory was empty when the stream started.
_LANDING_SCHEMA = StructType(
    sorted([*schemas.RESPONSE, *_METADATA_SCHEMA], key=lambda f: f.name == "date_to")
)


class LandedChats(NamedTuple):
    """The accepted chats and rejected responses read from a landing directory."""

    chats: DataFrame
    rejected: DataFrame


def land(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to a landing directory."""
    _build_writer(responses).mode("append").json(landing_dir)


def overwrite_landed_partitions(responses: DataFrame, landing_dir: str) -> None:
    """Overwrite only the partitions present in ``responses``."""
    _build_writer(responses).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).json(landing_dir)


def _build_writer(responses: DataFrame) -> DataFrameWriter:
    metadata_cols = [
        name for name in _METADATA_SCHEMA.names if name in responses.columns
    ]
    df = responses.select(*schemas.RESPONSE.names, *metadata_cols)
    return df.write.options(**_JSON_OPTIONS).partitionBy("date_to")


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all landed responses with their metadata. A corrupt landing file fails the read."""
    return spark.read.options(**_READ_OPTIONS).json(landing_dir, _LANDING_SCHEMA)


def read_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed responses, excluding selective pulls, which may not cover their full window."""
    return _exclude_selective_pulls(read_landed(spark, landing_dir))


def stream_responses(
    spark: SparkSession, landing_dir: str, **options: str
) -> DataFrame:
    """Stream the same rows as :func:`read_responses`, passing ``options`` to the file source."""
    reader = spark.readStream.options(**_READ_OPTIONS, **options)
    return _exclude_selective_pulls(reader.json(landing_dir, _LANDING_SCHEMA))


def _exclude_selective_pulls(landed: DataFrame) -> DataFrame:
    return landed.filter(~col("selective").eqNullSafe(True)).select(
        *schemas.RESPONSE.names
    )


def read_chats(spark: SparkSession, landing_dir: str) -> LandedChats:
    """Read and validate landed responses, returning accepted chats and rejected responses."""
    validated = validate_responses(read_responses(spark, landing_dir))
    return LandedChats(extract_accepted_chats(validated), rejected(validated))


def read_saved_bodies(
    spark: SparkSession, input_dir: str, window: DateRange, pulled_at: datetime
) -> DataFrame:
    """Read bodies saved by an external tool, one per file, as the responses of a single pull."""
    return spark.read.text(input_dir, wholetext=True).select(
        xxhash64("_metadata.file_path", lit(pulled_at)).alias("response_id"),
        lit(pulled_at).alias("pulled_at"),
        lit(window.first).alias("date_from"),
        lit(window.last).alias("date_to"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )
