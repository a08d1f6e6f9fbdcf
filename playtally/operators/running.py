"""Running metrics over ordered groups of any size.

A plain window function processes a whole group in one task. Here the rows are instead split into
range partitions of roughly equal size. The window runs within each partition, and one summary row
per group and partition carries the metrics across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.operators.picking import Columns
from playtally.runtime import checkpoint_to_shared_folder


@dataclass(frozen=True)
class RunningMetric:
    """A per-row metric computed from other rows in the same group."""

    value: Column
    # Window function, applied both to the rows of a partition and to the partition summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregate that reduces a group's rows within a partition to a single summary value.
    summarise: Callable[[Column], Column]
    # Merges the partition-local result with the carryover from other partitions.
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningMetric:
    """Sum ``value`` over all preceding rows; 0 for the first row."""
    return RunningMetric(
        value,
        over=lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_frame(window)), F.lit(0)
        ),
        summarise=F.sum,
        combine=lambda local, carryover: local + F.coalesce(carryover, F.lit(0)),
    )


def max_before(value: Column) -> RunningMetric:
    """Take the maximum non-null ``value`` over all preceding rows; null for the first row."""
    return RunningMetric(
        value,
        over=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summarise=F.max,
        combine=F.greatest,
    )


def min_before(value: Column) -> RunningMetric:
    """Take the minimum non-null ``value`` over all preceding rows; null for the first row."""
    return RunningMetric(
        value,
        over=lambda column, window: F.min(column).over(_preceding_frame(window)),
        summarise=F.min,
        combine=F.least,
    )


def next_value(value: Column) -> RunningMetric:
    """Take the next row's ``value``, which must increase in sort order; null for the last row."""
    return RunningMetric(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summarise=F.min,
        combine=F.coalesce,
    )


def with_running_metrics(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Columns,
    **metrics: RunningMetric
) -> DataFrame:
    """Add one column per metric. An empty ``group_by`` treats all rows as a single group."""
    partitioned = checkpoint_to_shared_folder(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy("_range", *group_by).orderBy(*order_by)
    local_metrics = {
        name: metric.over(metric.value, local_window)
        for name, metric in metrics.items()
    }
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions <= 1:
        return partitioned.withColumns(local_metrics).drop("_range")

    combined_metrics = {
        name: metric.combine(F.col(name), F.col("_carried")[name])
        for name, metric in metrics.items()
    }
    return (
        # Hash partitioning on the range ID would give some tasks several ranges and others none.
        partitioned.repartitionById(num_partitions, "_range")
        .withColumns({**local_metrics, "_piece": _piece(group_by)})
        # Only a partition's first and last groups can cross a boundary, so the broadcast has at
        # most two rows per partition.
        .join(
            F.broadcast(_compute_carryover_metrics(partitioned, group_by, metrics)),
            "_piece",
            "left",
        )
        .withColumns(combined_metrics)
        .select(*rows.columns, *metrics)
    )


def _piece(group_by: Sequence[str]) -> Column:
    """Build the join key for a group within one partition. Using a struct makes it null-safe."""
    return F.struct("_range", *group_by)


def _compute_carryover_metrics(
    partitioned: DataFrame, group_by: Sequence[str], metrics: dict[str, RunningMetric]
) -> DataFrame:
    """For groups that span partitions, compute each partition's carryover from the others."""
    summaries = partitioned.groupBy("_range", *group_by).agg(
        *(
            metric.summarise(metric.value).alias(name)
            for name, metric in metrics.items()
        )
    )
    group_window = Window.partitionBy(*group_by)
    carryover_metrics = [
        metric.over(F.col(name), group_window.orderBy("_range")).alias(name)
        for name, metric in metrics.items()
    ]
    return summaries.select(
        _piece(group_by).alias("_piece"),
        F.struct(*carryover_metrics).alias("_carried"),
        F.count("*").over(group_window).alias("_pieces"),
    ).where(F.col("_pieces") > 1)
