"""Apply visitor erasure requests to raw response bodies.

If a body is a single JSON object with a chats array, matching chats are removed and all other text
is preserved, whether or not the response was accepted. Any other body that contains visitor
identifier fields cannot be checked and is set to null.
"""

from __future__ import annotations

import json
import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from chatyard.operators.erasure import (
    identifier_columns,
    get_requested_identifiers,
    filter_by_identifiers,
)
from chatyard.session import ship_modules_with_tasks
from chatyard.sources import json_text
from chatyard.sources.landing import read_landed, overwrite_landed_partitions
from chatyard.staging import Staging, materialize

log = logging.getLogger(__name__)
ship_modules_with_tasks(__name__, json_text.__name__)

_IDENTIFIER_FIELDS = ("id", "visitorId", "visitorEmail")
_BODY_KEY = ["response_id", "body_hash"]


def erase_landed(requests: DataFrame, landing_dir: str) -> DataFrame:
    """Apply erasure requests to a landing directory, rewriting only the affected partitions.

    Returns each changed ``response_id`` with its ``action`` (edited or cleared) and its
    ``removed_chats`` count. Idempotent, but must not run concurrently with writes to the directory.
    """
    spark = requests.sparkSession
    landed = read_landed(spark, landing_dir)
    with Staging(spark) as staging:
        edits = plan_body_edits(
            landed, staging.keep(get_requested_identifiers(requests)), staging
        )
        edits = materialize(edits, "landing-edits")
        partition_dates = [
            row.date_to for row in edits.select("date_to").distinct().collect()
        ]
        if partition_dates:
            affected = landed.filter(col("date_to").isin(partition_dates))
            overwrite_landed_partitions(
                staging.keep(with_edits(affected, edits)), landing_dir
            )
    log.info("erased from %d subfolders of %s", len(partition_dates), landing_dir)
    action = when(isnull("positions"), "cleared").otherwise("edited").alias("action")
    removed_count = coalesce(array_size("positions"), lit(0)).alias("removed_chats")
    return edits.select("response_id", action, removed_count)


def extract_chat_identifiers(body: Column) -> Column:
    """Extract ``id``, ``visitorId`` and ``visitorEmail`` from each chat in a response body.

    Returns null unless the body is a single JSON object with exactly one chats array. Integers are
    read as strings, and all other non-string values as null.
    """
    return_type = (
        f"array<struct<{', '.join(f'{name} string' for name in _IDENTIFIER_FIELDS)}>>"
    )
    return arrow_udf(_listed, return_type)(body)


def plan_body_edits(
    responses: DataFrame, identifiers: DataFrame, staging: Staging
) -> DataFrame:
    """Return the ``positions`` of the chats to remove per affected body; null clears the body."""
    body = col("body")
    page_cols = [*_BODY_KEY, "date_to"]
    has_visitor_fields = body.contains("visitorId") | body.contains("visitorEmail")
    hashed = responses.withColumn("body_hash", xxhash64(body))
    parsed = staging.keep(
        hashed.select(
            *page_cols,
            extract_chat_identifiers(body).alias("chats"),
            has_visitor_fields.alias("mentions"),
        )
    )
    chats = parsed.select(*page_cols, posexplode("chats").alias("position", "chat"))
    chat_keys = (
        chats.select(*page_cols, "position", "chat.*")
        .withColumns(identifier_columns())
        .drop(*_IDENTIFIER_FIELDS)
    )
    positions = collect_set("position").alias("positions")
    to_edit = (
        filter_by_identifiers(chat_keys, identifiers).groupBy(*page_cols).agg(positions)
    )
    to_clear = (
        parsed.filter(isnull("chats") & col("mentions")).select(*page_cols).distinct()
    )
    return to_edit.unionByName(to_clear, allowMissingColumns=True)


def with_edits(responses: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits from :func:`plan_body_edits` to the responses."""
    changes = edits.select(*_BODY_KEY, "positions", lit(True).alias("changes"))
    joined = responses.withColumn("body_hash", xxhash64("body")).join(
        changes, _BODY_KEY, "left"
    )
    body_to_edit = when(isnotnull("positions"), col("body"))
    edited_body = arrow_udf(_without_chats, "string")(body_to_edit, "positions")
    body = when(col("changes"), edited_body).otherwise(col("body"))
    return joined.withColumn("body", body).select(*responses.columns)


def _listed(bodies: pa.Array) -> pa.Array:
    arrow_type = pa.list_(pa.struct(dict.fromkeys(_IDENTIFIER_FIELDS, pa.string())))
    return pa.array(map(_chats_in, bodies.to_pylist()), arrow_type)


def _chats_in(body: str | None) -> list[dict[str, bytes]] | None:
    try:
        # Parse objects as key-value tuples to preserve duplicate keys. Reject NaN as invalid JSON.
        parsed = json.loads(
            body or "", object_pairs_hook=tuple, parse_int=str, parse_constant=int
        )
    except (ValueError, RecursionError):
        return None
    chat_lists = [value for key, value in _as_key_value_pairs(parsed) if key == "chats"]
    if len(chat_lists) != 1 or not isinstance(chat_lists[0], list):
        return None
    return [
        {
            key: value.encode(errors="replace")
            for key, value in _as_key_value_pairs(chat)
            if isinstance(value, str)
        }
        for chat in chat_lists[0]
    ]


def _as_key_value_pairs(value: object) -> tuple:
    return value if isinstance(value, tuple) else ()


def _without_chats(bodies: pa.Array, positions: pa.Array) -> pa.Array:
    def edit_body(body: str, drop_positions: set[int]) -> str:
        prefix, *chats, suffix = (
            text for _, text in json_text.split_body_by_chat([body])
        )
        return (
            prefix
            + ",".join(chat for i, chat in enumerate(chats) if i not in drop_positions)
            + suffix
        )

    pairs = zip(bodies.to_pylist(), positions.to_pylist())
    return pa.array(
        [body and edit_body(body, set(indices)) for body, indices in pairs], pa.string()
    )
