"""Prevent the optimizer from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate the columns once per row regardless of later filters.

    Spark pushes filters, including those inferred from joins and explodes, below a projection by
    inlining the expressions behind the filtered column. For a parsed field, this parses each string
    many times. Predicates cannot be pushed through a generator, so the columns are wrapped in one
    that yields a single row.
    """
    packed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_packed", packed).select(
        *df.columns, F.inline(F.array("_packed"))
    )
