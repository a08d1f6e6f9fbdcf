"""Exact arithmetic that avoids floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_and_round(numerator_col: str, denominator_col: str, scale: int) -> Column:
    """Divide two integer columns as decimals, rounding half away from zero to ``scale`` places."""
    return F.round(
        F.col(numerator_col).cast("decimal(19,0)")
        / F.col(denominator_col).cast("decimal(15,0)"),
        scale,
    )


def earliest_peak_hour(hour: Column, count: Column) -> Column:
    """Aggregate to the earliest ``hour`` among the rows with the largest 32-bit ``count``.

    Both sort keys are packed into one bigint so that Spark can use hash aggregation; ordering by
    a struct would force a sort of the entire input.
    """
    return F.max_by(hour, count.cast("bigint") * 2**31 - hour)
