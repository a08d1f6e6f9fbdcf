"""Compute each row's share of a column total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_share(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``share``: ``value_col`` divided by its sum over all rows, or null if that sum is 0.

    The sum is a scalar subquery, which avoids shuffling all rows into a single partition.
    """
    total = df.select(F.sum(value_col)).scalar()
    return df.withColumn("share", F.try_divide(value_col, total))
