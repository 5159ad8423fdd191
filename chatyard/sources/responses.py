"""Validate raw API responses and extract chats from the accepted ones.

Each response is accepted or rejected as a whole, and rejections record a reason. A failed page is
therefore never mistaken for a day without chats, and an invalid page does not affect the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from chatyard import schemas
from chatyard.dates import DateRange
from chatyard.operators.columns import with_column_once

# The API's success status, and the fallback for a missing error message.
SUCCESS_STATUS = "Success"
UNKNOWN_ERROR = "Unknown error"

ACCEPTED = "accepted"
REQUEST_FAILED = "request_failed"
BAD_JSON = "bad_json"
API_ERROR = "api_error"
BAD_TYPES = "bad_types"

#: Lift the Spark JSON reader's default limits on string length, number length and nesting depth.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def get_latest_pull(responses: DataFrame, window: DateRange) -> DataFrame:
    """Return the responses of the latest pull for exactly ``window``, even if it failed."""
    same_window = (col("date_from") == window.first) & (col("date_to") == window.last)
    matching = responses.filter(same_window)
    return matching.filter(
        col("pulled_at") == matching.agg(F.max("pulled_at")).scalar()
    )


def validate_responses(
    responses: DataFrame, message_fields: StructType | None = None
) -> DataFrame:
    """Add ``verdict``, ``api_message``, ``chat_count`` and the typed ``chats`` to each response.

    The verdict is the first that applies:

    * ``request_failed``: the HTTP status is missing or at least 400;
    * ``bad_json``: the body is not exactly one JSON object;
    * ``api_error``: ``apiStatus`` is not ``Success``; only this verdict has an ``api_message``;
    * ``bad_types``: a chat or message does not match the declared schema;
    * ``accepted``; only this verdict has ``chats``.

    Missing keys become null and unknown keys are ignored. A valid body is parsed once. If parsing
    fails, the body is parsed again with the header schema to determine the reason.

    ``message_fields`` lists extra boolean, string or bigint fields to read from each message. A
    type mismatch in one of these fields produces null and does not affect the verdict.
    """
    is_http_ok = col("http_status") < 400
    envelope = col("typed")
    header = col("header")
    parsed = _with_parsed_body(
        responses, "typed", _build_envelope_schema(message_fields or []), is_http_ok
    )
    parsed = _with_parsed_body(
        parsed, "header", schemas.ENVELOPE_HEADER, is_http_ok & envelope.isNull()
    )

    def get_header_field(field: str) -> Column:
        return coalesce(envelope[field], header[field])

    verdict = (
        when(~is_http_ok.eqNullSafe(True), REQUEST_FAILED)
        .when(envelope.isNull() & header.isNull(), BAD_JSON)
        .when(~get_header_field("apiStatus").eqNullSafe(SUCCESS_STATUS), API_ERROR)
        .when(envelope.isNull() | exists(envelope["chats"], isnull), BAD_TYPES)
        .otherwise(ACCEPTED)
    )
    error_message = coalesce(get_header_field("apiStatusMessage"), lit(UNKNOWN_ERROR))
    chats = when(is_accepted(), envelope["chats"])
    for field in message_fields or []:
        chats = _with_typed_field(chats, field)
    return parsed.withColumn("verdict", verdict).select(
        *responses.columns,
        "verdict",
        when(col("verdict") == API_ERROR, error_message).alias("api_message"),
        coalesce(array_size(chats), lit(0)).alias("chat_count"),
        chats.alias("chats"),
    )


def _build_envelope_schema(extra_fields: Iterable[StructField]) -> StructType:
    """Build the response body schema, with extra message fields as variants to allow any value."""
    message_schema = StructType(
        [*schemas.MESSAGE, *(StructField(f.name, VariantType()) for f in extra_fields)]
    )
    chat_schema = StructType(
        [field for field in schemas.CHAT if field.name != "messages"]
    )
    chats_type = ArrayType(chat_schema.add("messages", ArrayType(message_schema)))
    return StructType([*schemas.ENVELOPE_HEADER, StructField("chats", chats_type)])


def _with_typed_field(chats: Column, field: StructField) -> Column:
    def cast_field(message: Column) -> Column:
        value = message[field.name]
        type_matches = schema_of_variant(value) == field.dataType.simpleString().upper()
        return message.withField(
            field.name, when(type_matches, value.try_cast(field.dataType))
        )

    return transform(
        chats, lambda c: c.withField("messages", transform(c["messages"], cast_field))
    )


def _with_parsed_body(
    df: DataFrame, output_col: str, schema: StructType, condition: Column
) -> DataFrame:
    """Parse the body into the struct column ``output_col`` for rows that satisfy ``condition``.

    The result is null unless the body is exactly one JSON object matching ``schema``. Spark's JSON
    reader ignores anything after the first value, so the body is embedded in a wrapper object that
    ends with the body's hash. The reader reaches that hash only if there is no trailing content.
    """
    wrapper_schema = StructType().add("pages", ArrayType(schema)).add("seal", "long")
    wrapper_schema = wrapper_schema.add("error", StringType())
    body_hash = xxhash64("body")
    wrapped_body = concat(
        lit('{"pages":['), "body", lit('],"seal":'), body_hash.cast("string"), lit("}")
    )
    parsed = when(
        condition, from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    result = col(output_col)
    is_valid = (
        result["error"].isNull()
        & (result["seal"] == body_hash)
        & (size(result["pages"]) == 1)
    )
    return with_column_once(df, output_col, parsed).withColumn(
        output_col, when(is_valid, get(result["pages"], 0))
    )


def is_accepted() -> Column:
    """Return a predicate for responses that passed validation and can be loaded."""
    return col("verdict") == ACCEPTED


def extract_accepted_chats(validated: DataFrame) -> DataFrame:
    """Return one row per accepted chat, with its response id, pull key and 1-based position."""
    page_cols = ["response_id", *schemas.PULL_KEY]
    exploded = validated.select(*page_cols, posexplode("chats").alias("index", "chat"))
    return exploded.select(*page_cols, (col("index") + 1).alias("position"), "chat.*")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their verdict and original body."""
    return validated.filter(~is_accepted()).drop("chats", "chat_count")


def recover_valid_chats(rejected_responses: DataFrame) -> DataFrame:
    """Recover the valid chats from :func:`rejected` responses with a ``bad_types`` verdict.

    Each chat is extracted as a JSON string and parsed separately. The output has the same columns
    as :func:`extract_accepted_chats`.
    """
    page_cols = ["response_id", *schemas.PULL_KEY]
    raw_chats = from_json("body", "chats array<string>", UNLIMITED_JSON_OPTIONS)[
        "chats"
    ]
    exploded = rejected_responses.filter(col("verdict") == BAD_TYPES).select(
        *page_cols, posexplode(raw_chats).alias("index", "body")
    )
    parsed = _with_parsed_body(exploded, "chat", schemas.CHAT, lit(True)).dropna(
        subset=["chat"]
    )
    return parsed.select(*page_cols, (col("index") + 1).alias("position"), "chat.*")
