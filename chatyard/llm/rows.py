"""Pack input columns into a struct to avoid name collisions with intermediate columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def pack_row(rows: DataFrame, without: str | None = None) -> Column:
    """Pack all columns into a ``row`` struct, dropping ``without`` unless it is the only column."""
    packed = struct(rows["*"])
    return (
        packed.dropFields(without) if without and len(rows.columns) > 1 else packed
    ).alias("row")


def unpack_row(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Expand the struct from :func:`pack_row`, adding or replacing ``columns`` by name."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
