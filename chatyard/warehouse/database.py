"""The database containing the chat table and its supporting tables."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from chatyard import schemas
from chatyard.session import tune_partition_listing
from chatyard.staging import register_cleanup, new_staging_path
from chatyard.warehouse.tables import DatedTable, Table


class Warehouse:
    """A catalog database, created if absent, at ``location`` or in Spark's warehouse directory."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"database name {database!r} may hold only letters, digits and '_'"
            )
        self.spark = spark
        self.database = database
        tune_partition_listing(spark)
        create_sql = f"CREATE DATABASE IF NOT EXISTS {database}"
        if location is None:
            spark.sql(create_sql)
        else:
            spark.sql(f"{create_sql} LOCATION :location", {"location": location})

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary database in the staging directory, isolated from live tables."""
        warehouse = cls(
            spark, f"chatyard_{uuid.uuid4().hex}", new_staging_path(spark, "warehouse")
        )
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        )
        return warehouse

    def table(self, name: str, split_by: str | None = None) -> Table:
        """Return a full-refresh table, first completing any interrupted rebuild."""
        table = Table(self.spark, f"{self.database}.{name}", split_by)
        table.finish_rebuild()
        return table

    def dated_table(self, name: str, date_column: str) -> DatedTable:
        """Return a table in this database that is partitioned by ``date_column``."""
        return DatedTable(self.spark, f"{self.database}.{name}", date_column)

    def tables(self, *patterns: str) -> list[Table]:
        """List existing tables matching the name patterns (default: all). ``*`` is a wildcard."""
        catalog, matches = self.spark.catalog, []
        for table in catalog.listTables(self.database, "|".join(patterns) or "*"):
            if not table.isTemporary and table.tableType != "VIEW":
                name = f"{self.database}.{table.name}"
                partition_column = next(
                    (c for c in catalog.listColumns(name) if c.isPartition), None
                )
                table_cls = (
                    DatedTable
                    if partition_column and partition_column.dataType == "date"
                    else Table
                )
                matches.append(
                    table_cls(
                        self.spark, name, partition_column and partition_column.name
                    )
                )
        return matches

    def dated_tables(self) -> list[DatedTable]:
        """List the date-partitioned tables."""
        return [table for table in self.tables() if isinstance(table, DatedTable)]

    @cached_property
    def chats(self) -> DatedTable:
        """One row per loaded chat, with its messages nested, partitioned by ``chat_date``."""
        return self.dated_table("chats", "chat_date")

    @cached_property
    def messages(self) -> Table:
        """The flat messages table, optional now that messages are nested in the chat table."""
        return self.table("chat_messages")

    def create_chat_table(self) -> DatedTable:
        """Create the chat table if it does not exist, and return it."""
        self.chats.create(schemas.CHAT_TABLE)
        return self.chats
