"""Catalog tables backed by plain Parquet, which does not support DELETE, UPDATE or MERGE.

Partitioned tables are therefore updated by overwriting only the affected date partitions. Spark
stages the new files and commits them only after every task has succeeded, so a lost executor or a
failed task leaves the table unchanged. The commit is not atomic across partitions, and each table
must have only one writer at a time.

Only distinct dates are collected to the driver, so the collected results stay small.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from chatyard.session import SKEW_JOIN_CONFIG, temporary_defaults

#: A set of partition dates. ``None`` represents the null partition.
Dates = frozenset[date | None]

#: Name of the salt column added by :func:`with_file_salt`.
FILE_SALT = "file_salt"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Keep small batches parallel, since they may still open one file per date.
_SMALL_PARTITION_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the partition dates affected by a write."""

    rows: int = 0
    dates: Dates = frozenset()

    def __add__(self, other: WriteResult) -> WriteResult:
        return WriteResult(self.rows + other.rows, self.dates | other.dates)


class Table:
    """A full-refresh table, optionally partitioned by the ``split_by`` column."""

    def __init__(
        self, spark: SparkSession, name: str, split_by: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self._split_by = split_by
        self._successor = f"{name}_next"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.table(self.name)

    def drop(self) -> None:
        """Drop the table if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def rebuild(self, df: DataFrame) -> int:
        """Replace the table's data and schema with those of ``df`` and return the row count.

        The old table is dropped only after the new one has been fully written.
        """
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        with temporary_defaults(self.spark, SKEW_JOIN_CONFIG):
            observed_df.write.saveAsTable(
                self._successor, "parquet", "overwrite", self._split_by
            )
        self.finish_rebuild()
        return observation.get["rows"]

    def finish_rebuild(self) -> None:
        """Swap in a pending rebuilt table, if any. Spark registers it only once fully written."""
        if self.spark.catalog.tableExists(self._successor):
            if self.exists():
                self.drop()
            self.spark.sql(f"ALTER TABLE {self._successor} RENAME TO {self.name}")
        if self._split_by and self.exists():
            # Some catalogs leave a renamed table's partitions pointing at its old location.
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")


class DatedTable(Table):
    """A table partitioned by a single date column.

    The table is created on first write. Writes resolve columns by name, fill missing columns with
    null and evolve the schema to include new ones. The same applies to nested fields.
    """

    def __init__(self, spark: SparkSession, name: str, date_column: str) -> None:
        super().__init__(spark, name)
        self.date_column = date_column

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()})"
                " USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
                f" PARTITIONED BY ({self.date_column})"
            )

    def widen(self, schema: StructType) -> None:
        """Create the table, or add any new columns and nested fields from ``schema``."""
        self.create(schema)
        current_schema = self.read().schema
        merged_schema = _merge_data_types(current_schema, schema.toNullable())
        if merged_schema[: len(current_schema)] != current_schema:
            self._set_layout(merged_schema)
        elif new_fields := merged_schema[len(current_schema) :]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})"
            )

    def dates(self) -> Dates:
        """Return the partition dates from catalog metadata; empty if the table does not exist."""
        if not self.exists():
            return frozenset()
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return parse_partition_dates(
            row.partition.partition("=")[2] for row in partitions
        )

    def dates_of(self, df: DataFrame) -> Dates:
        """Return the distinct partition dates in ``df``."""
        return frozenset(
            row[0] for row in df.select(self.date_column).distinct().collect()
        )

    def on(self, dates: Collection[date | None]) -> Column:
        """Build a partition filter for ``dates``."""
        return date_isin(self.date_column, dates)

    def read_dates(self, dates: Collection[date | None]) -> DataFrame:
        """Read the given dates. Partition pruning avoids listing or opening any other files."""
        return self.read().filter(self.on(dates))

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows without modifying existing files."""
        return self._insert(self._by_date(df), overwrite=False)

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, using null-safe equality.

        The key must determine the date, since the lookup is limited to the dates in ``df`` and the
        min/max range of its first key column. If that column increases over time, Parquet
        statistics skip all older files. Computing the dates and range takes an extra pass over
        ``df``.
        """
        if not self.exists():
            return df
        first_key = col(key[0])
        bounds_df = df.agg(
            collect_dates_agg(self.date_column), F.min(first_key), F.max(first_key)
        )
        dates, min_key, max_key = bounds_df.first()
        in_range = first_key.isNull() | first_key.between(lit(min_key), lit(max_key))
        existing_df = self.read_dates(parse_partition_dates(dates)).filter(in_range)
        return null_safe_join(df, existing_df, key, "anti")

    def append_unseen(self, df: DataFrame, key: Sequence[str]) -> WriteResult:
        """Idempotently append the rows with new keys (see :meth:`unseen`)."""
        return self.append(self.unseen(df, key))

    def replace_dates(
        self,
        dates: Collection[date | None],
        df: DataFrame,
        *,
        as_partitioned: bool = False,
    ) -> WriteResult:
        """Overwrite the partitions for ``dates``, and for any other date in ``df``, with ``df``.

        Partitions in ``dates`` that receive no rows are dropped. ``df`` may be derived from this
        table. Set ``as_partitioned`` to skip rebalancing and keep the partitioning of ``df``, which
        then determines the output files.
        """
        self.create(df.schema)
        self._require_replaceable()
        result = self._insert(
            df if as_partitioned else self._by_date(df), overwrite=True
        )
        return result + self.drop_dates(frozenset(dates) - result.dates)

    def rewrite(
        self, dates: Collection[date | None], func: Callable[[DataFrame], DataFrame]
    ) -> WriteResult:
        """Rewrite the given partitions by applying ``func``, which must stay within those dates."""
        return (
            self.replace_dates(dates, func(self.read_dates(dates)))
            if dates
            else WriteResult()
        )

    def overwrite(self, df: DataFrame) -> WriteResult:
        """Overwrite all rows, merging the existing and incoming schemas."""
        return self.replace_dates(self.dates(), df)

    def drop_dates(self, dates: Collection[date | None]) -> WriteResult:
        """Drop the partitions for ``dates``, ignoring any that do not exist."""
        to_drop = self.dates().intersection(dates) if dates else frozenset()
        if to_drop:
            self._require_replaceable()
            specs = (
                f"PARTITION ({self.date_column} = {_sql_date_literal(day)})"
                for day in to_drop
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")
        return WriteResult(dates=to_drop)

    def merge(
        self,
        remove: DataFrame,
        add: DataFrame,
        key: Sequence[str],
        loses: Mapping[date | None, bool] | None = None,
    ) -> WriteResult:
        """Delete existing rows that match ``remove`` on key and date, and insert ``add``.

        Partitions with deletes are rewritten; insert-only partitions are appended to. Both
        DataFrames are read more than once. A potentially skewed key should include the file salt.

        Pass ``loses`` to save a pass over both DataFrames. It must map every date that may appear
        in either one to whether that date appears in ``remove``.
        """
        self.create(add.schema)
        if loses is None:
            affected_df = remove.select(
                self.date_column, lit(True).alias("loses")
            ).union(add.select(self.date_column, lit(False)))
            loses = dict(
                affected_df.groupBy(self.date_column).agg(F.max("loses")).collect()
            )
        append_dates = {
            day for day in self.dates().intersection(loses) if not loses[day]
        }
        rewrite_dates = loses.keys() - append_dates

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            retained_df = null_safe_join(
                with_file_salt(existing_df), remove, key, "anti"
            )
            inserts_df = add.filter(~self.on(append_dates))
            return retained_df.drop(FILE_SALT).unionByName(
                inserts_df, allowMissingColumns=True
            )

        result = self.rewrite(rewrite_dates, apply_changes)
        if append_dates:
            result += self.append(add.filter(self.on(append_dates)))
        return result

    def _by_date(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to write one file per date; Spark splits oversized partitions."""
        return df.hint("rebalance", self.date_column)

    def _insert(self, df: DataFrame, overwrite: bool) -> WriteResult:
        observation = Observation()
        aggs = count("*").alias("rows"), collect_dates_agg(self.date_column).alias(
            "dates"
        )
        observed_df = self._conform(df).observe(observation, *aggs)
        with temporary_defaults(self.spark, _SMALL_PARTITION_CONFIG | SKEW_JOIN_CONFIG):
            observed_df.write.insertInto(self.name, overwrite=overwrite)
        metrics = observation.get
        return WriteResult(metrics["rows"], parse_partition_dates(metrics["dates"]))

    def _conform(self, df: DataFrame) -> DataFrame:
        """Evolve the table schema to cover ``df``, then align ``df`` with that schema."""
        self.widen(df.schema)
        return self.read().limit(0).unionByName(df, allowMissingColumns=True)

    def _set_layout(self, schema: StructType) -> None:
        """Set the schema via the catalog, as ALTER TABLE cannot add nested fields on Parquet."""
        session = self.spark._jsparkSession
        data_schema = StructType(
            [field for field in schema if field.name != self.date_column]
        )
        table_id = session.sessionState().sqlParser().parseTableIdentifier(self.name)
        table_id = session.sessionState().catalog().qualifyIdentifier(table_id)
        session.sharedState().externalCatalog().alterTableDataSchema(
            table_id.database().get(),
            table_id.table(),
            session.parseDataType(data_schema.json()),
        )
        self.spark.catalog.refreshTable(self.name)

    @cached_property
    def _details(self) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in rows}

    def _require_replaceable(self) -> None:
        """Raise unless the table is managed and uses dynamic partition overwrite.

        Otherwise an overwrite would truncate the table, or a drop would leave orphaned files.
        """
        options = self._details.get("Storage Properties", "").lower()
        if (
            self._details["Type"] != "MANAGED"
            or "partitionoverwritemode=dynamic" not in options
        ):
            raise ValueError(
                f"{self.name} must be managed and have OPTIONS (partitionOverwriteMode 'dynamic')"
            )


def _merge_data_types(existing: DataType, incoming: DataType) -> DataType:
    """Recursively merge two data types, appending fields found only in ``incoming``."""
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_merge_data_types(existing.elementType, incoming.elementType))
    if not (isinstance(existing, StructType) and isinstance(incoming, StructType)):
        return existing
    new_fields = {field.name.lower(): field for field in incoming}
    merged = StructType()
    for field in existing:
        dtype = _merge_data_types(
            field.dataType, new_fields.pop(field.name.lower(), field).dataType
        )
        merged.add(field.name, dtype, metadata=field.metadata)
    return StructType([*merged, *new_fields.values()])


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``semi`` or ``anti`` join on ``key`` using null-safe equality."""
    keys_df = right.select(*(col(name).alias(f"other_{name}") for name in key))
    return left.join(
        keys_df, [col(name).eqNullSafe(col(f"other_{name}")) for name in key], how
    )


def with_file_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, the hash of the source file path, to rows read from a table.

    Updates first find the distinct (key, salt) pairs to change, then join the full rows on both.
    This limits skew: no task receives more rows for a hot key than a single file contains.
    """
    return df.withColumn(FILE_SALT, xxhash64("_metadata.file_path"))


def collect_dates_agg(date_col: Column | str) -> Column:
    """Aggregate a column's distinct dates, including null, for :func:`parse_partition_dates`."""
    return collect_set(partition_name(date_col))


def partition_name(date_col: Column | str) -> Column:
    """Convert a date column to its partition value string.

    The string is never null and bypasses Java's legacy calendar, which lacks some dates.
    """
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    return coalesce(date_col.cast("string"), lit(_NULL_PARTITION))


def parse_partition_dates(names: Iterable[str]) -> Dates:
    """Parse partition value strings into dates."""
    return frozenset(
        None if n == _NULL_PARTITION else date.fromisoformat(n) for n in names
    )


def date_isin(column: str, dates: Collection[date | None]) -> Column:
    """Build a predicate matching ``dates``. It is never null, so it is safe to negate."""
    literals = ", ".join(
        _sql_date_literal(day) for day in sorted(day for day in dates if day)
    )
    in_dates = expr(f"{column} IN ({literals})") if literals else lit(False)
    return isnull(column) | in_dates if None in dates else isnotnull(column) & in_dates


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame for a metadata table. Integers are cast to ``bigint``."""
    columns = (
        (lit(value).cast("long") if isinstance(value, int) else lit(value)).alias(name)
        for name, value in values.items()
    )
    return spark.range(0, 1, numPartitions=1).select(*columns)


def _sql_date_literal(day: date | None) -> str:
    return "NULL" if day is None else f"DATE '{day.isoformat()}'"
