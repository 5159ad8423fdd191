"""Explicit schemas for the library's inputs, used instead of schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_STRING = StringType()

# Message, chat and response envelope schemas, as returned by the chat-history API.
MESSAGE = _build_struct(
    type=_STRING, nickname=_STRING, timestamp=LongType(), body=_STRING
)
CHAT = _build_struct(
    id=_STRING,
    appId=_STRING,
    accountId=_STRING,
    referrer=_STRING,
    startDate=_STRING,
    userAgent=_STRING,
    ip=_STRING,
    page=_STRING,
    visitorId=_STRING,
    visitorName=_STRING,
    visitorPhone=_STRING,
    visitorEmail=_STRING,
    agentName=_STRING,
    agentId=_STRING,
    duration=IntegerType(),
    visits=IntegerType(),
    messages=ArrayType(MESSAGE),
)
ENVELOPE_HEADER = _build_struct(apiStatus=_STRING, apiStatusMessage=_STRING)

CHAT_FIELDS = tuple(CHAT.names)
MESSAGE_FIELDS = tuple(MESSAGE.names)

#: The warehouse chat table: source fields, audit columns and derived columns.
CHAT_TABLE = StructType(
    [
        *CHAT,
        *_build_struct(
            ingestion_timestamp=TimestampType(),
            processing_date=DateType(),
            message_count=IntegerType(),
            chat_start_timestamp=TimestampType(),
            chat_date=DateType(),
        ),
    ]
)

#: A landed API response with its request metadata. ``body`` is the raw text.
RESPONSE = _build_struct(
    response_id=LongType(),
    pulled_at=TimestampType(),
    date_from=DateType(),
    date_to=DateType(),
    http_status=IntegerType(),
    body=_STRING,
)

#: Composite key that groups responses into a pull. Also the sort key for pulls.
PULL_KEY = ("pulled_at", "date_from", "date_to")

#: One version of a parsed chat. A chat is redelivered when it gains messages or is corrected.
CHAT_RECORD = StructType(
    [*_build_struct(record_id=LongType(), fetched_at=TimestampType()), *CHAT]
)

#: A click on the support page's chat button.
CONTACT_ATTEMPT = _build_struct(
    attempt_id=LongType(),
    pressed_at=TimestampType(),
    received_at=TimestampType(),
    visitorId=_STRING,
    appId=_STRING,
)
