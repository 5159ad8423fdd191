"""Parquet extracts read by the built-in jobs, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatyard import schemas

#: The schema of each extract.
DATASET_SCHEMAS: dict[str, StructType | str | None] = {
    "api_responses": schemas.RESPONSE,
    "chat_records": schemas.CHAT_RECORD,
    "stored_chats": StructType(
        [*schemas.CHAT, schemas.CHAT_TABLE["ingestion_timestamp"]]
    ),
    "contact_attempts": schemas.CONTACT_ATTEMPT,
    "legacy_messages": (
        "chat_id string, message_type string, sender_nickname string,"
        " message_timestamp bigint, message_body string"
    ),
    "erasure_requests": (
        "request_id bigint, requested_at timestamp, visitorId string, visitorEmail string"
    ),
    "chat_reviews": (
        "review_id bigint, chat_id string, reviewed_at timestamp, topic string, satisfied boolean"
    ),
    "chat_apps": "appId string, accountId string, site_host string, time_zone string",
    # This batch has schema drift, so its schema must be inferred from the files.
    "drifted_chats": None,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract, using its declared schema, if any, to avoid a schema inference job."""
    schema = DATASET_SCHEMAS[name]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")
