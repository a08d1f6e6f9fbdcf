"""Select the first, last or top N rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_by: Columns,
    order_by: Columns,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a row number limit both before and after the shuffle, so each task shuffles at
    most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_group(df: DataFrame, group_by: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group by ``order_by``, dropping any duplicates of it."""
    return top_n_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def last_per_group(
    df: DataFrame, group_by: Columns, order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order_by``, dropping any duplicates of it."""
    return first_per_group(df, group_by, [F.desc(name) for name in order_by])
