"""Match chats to visitors' erasure requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from chatyard.functions.text import email_key, non_empty


def identifier_columns() -> dict[str, Column]:
    """Return the join keys for matching requests to chats; a key is null if missing or invalid."""
    visitor_key = when(non_empty(col("visitorId")), col("visitorId"))
    return {"visitor": visitor_key, "email": email_key(col("visitorEmail"))}


def get_requested_identifiers(requests: DataFrame) -> DataFrame:
    """Return one row per distinct ``visitor`` and one per distinct ``email`` in the requests."""
    keyed_requests = requests.withColumns(identifier_columns())
    visitors, emails = (
        keyed_requests.select(name).dropna() for name in identifier_columns()
    )
    return visitors.unionByName(emails, allowMissingColumns=True).distinct()


def filter_by_identifiers(df: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return the rows whose ``visitor`` or ``email`` is in ``identifiers``.

    Expects distinct, narrow rows. Uses one equi-join per key rather than a single join on OR.
    """
    by_visitor, by_email = (
        df.join(identifiers.select(key), key, "semi") for key in identifier_columns()
    )
    return by_visitor.unionByName(by_email).distinct()
