"""Joins that are robust to skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.running import max_before, with_running_metrics

# A key is hot if it has at least HOT_KEY_ROWS rows. Only the largest MAX_HOT_KEYS are handled
# separately, so no remaining key can hold more than a thousandth of a large table.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000

# With a few numeric columns, this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def find_hot_keys(key_counts: DataFrame, key: str) -> list:
    """Return the keys whose row ``count`` is too large for a single task."""
    hot_key_counts = key_counts.select(key, "count").where(
        F.col("count") >= HOT_KEY_ROWS
    )
    return [
        row[key]
        for row in hot_key_counts.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)
    ]


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot_keys: list | None = None
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key, to ``rows``.

    Rows with a hot key are never shuffled: their matching lookup rows, at most ``MAX_HOT_KEYS``,
    are broadcast instead. For all other rows, Spark chooses the join strategy by size.
    """
    hot_keys = (
        find_hot_keys(rows.groupBy(key).count(), key) if hot_keys is None else hot_keys
    )
    if not hot_keys:
        return rows.join(lookup_df, key, "left")
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    hot_joined = rows.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot)), key, "left"
    )
    cold_joined = rows.where(~is_hot).join(lookup_df, key, "left")
    return hot_joined.unionByName(cold_joined)


def join_numeric_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Like ``skew_join``, but broadcast ``lookup_df`` if it is small.

    ``lookup_df`` should be a materialized table with a few numeric columns.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, "left")
    return skew_join(rows, lookup_df, key)


def as_of_join(
    rows: DataFrame, changes: DataFrame, key: Sequence[str], time: str
) -> DataFrame:
    """Join each row to the attributes of its key's latest change at or before the row's time.

    ``changes`` must have at most one row per key and time. Rows with no such change are dropped.
    """
    attributes = [name for name in changes.columns if name not in (*key, time)]
    timeline = rows.unionByName(
        changes.select(*key, time, F.struct(time, *attributes).alias("_change")),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_change").isNull()
    matched = with_running_metrics(
        timeline, key, [time, is_left_row], _in_force=max_before(F.col("_change"))
    )
    return matched.where(is_left_row & F.col("_in_force").isNotNull()).select(
        *rows.columns, *(F.col("_in_force")[name].alias(name) for name in attributes)
    )
