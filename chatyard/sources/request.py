"""Chat-history API request parameters and the filters they apply."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, lit

from chatyard.functions.hours import DESK_TIMEZONE
from chatyard.functions.times import local_date


@dataclass(frozen=True)
class ChatRequest:
    """The API's request parameters. A null or empty parameter applies no filter.

    Both dates are inclusive and interpreted in ``timezone``, or in UTC if it is null or empty. An
    evening chat in New York can therefore match even though its UTC ``chat_date`` is the next day.
    """

    date_from: date | None = None
    date_to: date | None = None
    app_id: str | None = None
    visitor_id: str | None = None
    timezone: str | None = DESK_TIMEZONE

    @property
    def is_selective(self) -> bool:
        """Whether the response may omit chats that the default request for these dates returns."""
        return bool(self.app_id or self.visitor_id) or self.timezone != DESK_TIMEZONE

    def select(self, chats: DataFrame) -> DataFrame:
        """Filter chats as the API would for this request and add a ``local_date`` column.

        ``chats`` must include ``chat_start_timestamp``. Any date bound excludes undated chats.
        """
        local_start_date = local_date(
            col("chat_start_timestamp"), self.timezone or "UTC"
        )
        chats = chats.withColumn("local_date", local_start_date)
        if self.app_id:
            chats = chats.filter(col("appId") == self.app_id)
        if self.visitor_id:
            chats = chats.filter(col("visitorId") == self.visitor_id)
        # Local and UTC dates differ by at most a day, so bound chat_date for partition pruning.
        if self.date_from:
            partition_filter = col("chat_date") >= date_sub(lit(self.date_from), 1)
            chats = chats.filter(
                partition_filter & (col("local_date") >= self.date_from)
            )
        if self.date_to:
            partition_filter = col("chat_date") <= date_add(lit(self.date_to), 1)
            chats = chats.filter(partition_filter & (col("local_date") <= self.date_to))
        return chats
