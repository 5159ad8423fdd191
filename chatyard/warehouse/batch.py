"""The first step of every load: parse and validate all responses before modifying any table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from chatyard import schemas
from chatyard.operators.chats import normalize
from chatyard.sources.responses import (
    extract_accepted_chats,
    is_accepted,
    validate_responses,
    rejected,
)
from chatyard.staging import Staging
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.quarantine import REJECTED_RESPONSES
from chatyard.warehouse.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedBatch:
    """Responses that have been parsed once and staged, so that reading them again is cheap."""

    #: One row per response, with its validation result and ``chat_count``.
    responses: DataFrame
    #: One normalized row per accepted chat, with its pull, ``response_id`` and ``position``.
    chats: DataFrame
    chat_count: int
    rejected_count: int

    @property
    def rows(self) -> DataFrame:
        """The chats projected to the chat table's schema."""
        return self.chats.select(*schemas.CHAT_TABLE.names)


@contextmanager
def validated_batch(
    warehouse: Warehouse,
    responses: DataFrame,
    loaded_at: datetime | Column | None,
    message_fields: StructType | None = None,
) -> Iterator[StagedBatch]:
    """Validate and stage responses for a ``with`` block, and quarantine the rejected ones.

    Responses are deduplicated by ``response_id``.
    """
    aggregates = {
        "pages": count("*"),
        "chats": F.sum("chat_count"),
        "rejected": count_if(~is_accepted()),
    }
    with Staging(warehouse.spark) as staging:
        validated, metrics = staging.keep_and_measure(
            _validate_for_staging(responses, message_fields), **aggregates
        )
        # Check the ids first, so that chats are shuffled only if there are duplicates.
        if validated.select("response_id").distinct().count() < metrics["pages"]:
            deduplicated = validated.dropDuplicates(["response_id"])
            validated, metrics = staging.keep_and_measure(deduplicated, **aggregates)
        if metrics["rejected"]:
            log.warning(
                "%d responses rejected, see %s",
                metrics["rejected"],
                REJECTED_RESPONSES.name,
            )
            REJECTED_RESPONSES.add(warehouse, rejected(validated))
        chats = normalize(extract_accepted_chats(validated), loaded_at)
        yield StagedBatch(validated, chats, metrics["chats"] or 0, metrics["rejected"])


def record_verdicts(warehouse: Warehouse, responses: DataFrame) -> Table:
    """Store validation results and quarantine rejected responses without loading any chats."""
    results_table = warehouse.table("response_verdicts")
    results_table.rebuild(_validate_for_staging(responses).drop("chats"))
    REJECTED_RESPONSES.add(warehouse, rejected(results_table.read()))
    return results_table


def _validate_for_staging(
    responses: DataFrame, message_fields: StructType | None = None
) -> DataFrame:
    """Validate responses, keeping the raw body only for the rejected ones."""
    body = when(~is_accepted(), col("body"))
    return validate_responses(responses, message_fields).withColumn("body", body)
