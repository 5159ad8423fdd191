"""Redact sensitive data from stored chats without deleting the chats."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    exists,
    lit,
    lower,
    transform,
    when,
)

from chatyard.functions.messages import AGENT, SYSTEM
from chatyard.functions.text import card_number_count, mask_card_numbers
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import DatedTable

log = logging.getLogger(__name__)

#: PII fields that can be used to contact or locate a visitor.
CONTACT_FIELDS = ("visitorName", "visitorEmail", "visitorPhone", "ip")


def mask_stored_card_numbers(warehouse: Warehouse) -> int:
    """Mask the payment card numbers in all messages; return the number of chats updated."""

    def mask_body(message: Column) -> Column:
        return message.withField("body", mask_card_numbers(message["body"]))

    has_card = exists("messages.body", lambda body: card_number_count(body) > 0)
    return _update(
        warehouse.chats, has_card, {"messages": transform("messages", mask_body)}
    )


def clear_contact_details(warehouse: Warehouse, cutoff_date: date) -> int:
    """Null the contact fields of chats before ``cutoff_date``; return the number of chats updated.

    Nicknames are also cleared, except on agent and system messages. Undated chats fall back to
    their processing date. Visitor ids are preserved, so volume reports are unaffected.
    """

    def has_visitor_nickname(message: Column) -> Column:
        is_agent_or_system = lower(message["type"]).isin(AGENT, SYSTEM).eqNullSafe(True)
        return message["nickname"].isNotNull() & ~is_agent_or_system

    def clear_visitor_nickname(message: Column) -> Column:
        return message.withField(
            "nickname", when(~has_visitor_nickname(message), message["nickname"])
        )

    is_expired = col("chat_date") < cutoff_date
    is_expired |= col("chat_date").isNull() & (col("processing_date") < cutoff_date)
    senders = arrays_zip(col("messages.type"), col("messages.nickname"))
    has_details = coalesce(*CONTACT_FIELDS).isNotNull() | exists(
        senders, has_visitor_nickname
    )
    assignments = dict.fromkeys(CONTACT_FIELDS, lit(None))
    assignments["messages"] = transform("messages", clear_visitor_nickname)
    return _update(warehouse.chats, is_expired & has_details, assignments)


def _update(
    table: DatedTable, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Emulate SQL UPDATE, rewriting only the partitions that contain a matching row."""
    counts_by_date = dict(
        table.read().filter(condition).groupBy(table.date_column).count().collect()
    )
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    table.rewrite(counts_by_date, lambda df: df.withColumns(updates))
    updated_count = sum(counts_by_date.values())
    log.info(
        "changed %s in %d rows of %s", ", ".join(assignments), updated_count, table.name
    )
    return updated_count
