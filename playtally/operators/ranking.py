"""Row numbers, ranks and medians that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import find_hot_keys, skew_join
from playtally.operators.picking import Columns
from playtally.operators.running import sum_before, with_running_metrics
from playtally.runtime import checkpoint_to_shared_folder


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Columns
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    numbered = with_running_metrics(df, group_by, order_by, place=sum_before(F.lit(1)))
    return numbered.withColumn("place", F.col("place") + 1)


def with_global_rank(df: DataFrame, score_col: str) -> DataFrame:
    """Add ``place``, 1 plus the number of rows with a higher score, so that ties share a rank."""
    df = checkpoint_to_shared_folder(df)
    score_counts = with_running_metrics(
        df.groupBy(score_col).count(),
        [],
        [F.desc(score_col)],
        ahead=sum_before(F.col("count")),
    )
    ranks = score_counts.select(score_col, (F.col("ahead") + 1).alias("place"))
    return skew_join(
        df, ranks, score_col, find_hot_keys(score_counts, score_col)
    ).select(*df.columns, "place")


def with_median_flag(
    df: DataFrame, group_by: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Add ``is_middle``, true for the one or two rows whose values average to the group's median.

    Spark's built-in median collects a group's values in one task; this uses a running count instead.
    Nulls are ignored. ``tie_break`` allows a long run of equal values to be split across partitions.
    """
    has_value = F.col(value_col).isNotNull()
    # Prepend a sentinel row to each group, weighted by its negated value count. The running sum
    # before a value is then 2 * (preceding values) - (all values), in [-2, 0] only for median rows.
    sentinels = (
        df.where(has_value).groupBy(*group_by).agg((-F.count("*")).alias("_weight"))
    )
    weighted = df.withColumn("_weight", F.when(has_value, 2).otherwise(0))
    running_sums = with_running_metrics(
        weighted.unionByName(sentinels, allowMissingColumns=True),
        group_by,
        [value_col, tie_break],
        _balance=sum_before(F.col("_weight")),
    )
    is_middle = has_value & F.col("_balance").between(-2, 0)
    return running_sums.where(F.col("_weight") >= 0).select(
        *df.columns, is_middle.alias("is_middle")
    )
