"""Add an expensive column without evaluating its expression more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating it.

    Predicate pushdown inlines a column's expression into the filter once per reference. Spark does
    not inline generator output, so exploding a single-element array acts as an optimization barrier.
    """
    return df.withColumn(name, explode(array(expression)))
