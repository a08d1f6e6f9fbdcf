"""Compact the small files created by hourly appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.running import sum_before, with_running_metrics
from playtally.store import Table
from playtally.store.table import new_label

DEFAULT_FILE_BYTES = 128 * 2**20


def count_files_per_date(table: Table) -> DataFrame:
    """Return the current number of data ``files`` in each date partition."""
    return (
        table.files()
        .groupBy(table.by_date)
        .agg(F.count("*").cast("int").alias("files"))
    )


def compact(table: Table, target_file_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Rewrite each date partition, or unpartitioned table, that has too many files for its size.

    The rewrite is a single atomic replacement and changes no rows. Rows appended concurrently by
    another job stay in their own files.
    """
    table = table.snapshot()
    label_prefix = f"compacted-{target_file_bytes}-"
    fragmented = _find_fragmented_partitions(table, target_file_bytes, label_prefix)
    if table.by_date:
        _rewrite_date_partitions(table, fragmented, label_prefix + new_label())
    elif table_stats := fragmented.first():
        table.replace(
            table.read().repartition(table_stats.wanted),
            label_prefix + new_label(),
            keep_appends=True,
        )


def _find_fragmented_partitions(
    table: Table, target_file_bytes: int, label_prefix: str
) -> DataFrame:
    """Return the partitions to rewrite, with the target file count of each in ``wanted``.

    Merged files compress better than their inputs and could look undersized again. A partition is
    therefore skipped if all its files come from a compaction to the same target size, identified by
    ``label_prefix``.
    """
    by_partition = table.files().groupBy([table.by_date] if table.by_date else [])
    partition_stats = by_partition.agg(
        F.count("*").alias("files"),
        F.ceil(F.sum("length") / target_file_bytes).alias("wanted"),
        F.bool_and(F.col("path").contains(label_prefix)).alias("is_compacted"),
    )
    return partition_stats.where(
        (F.col("files") > F.col("wanted")) & ~F.col("is_compacted")
    )


def _rewrite_date_partitions(table: Table, fragmented: DataFrame, label: str) -> None:
    date_col = table.by_date
    plan = with_running_metrics(
        fragmented, [], [date_col], first_file=sum_before(F.col("wanted"))
    )
    dates, total_files = plan.select(F.collect_list(date_col), F.sum("wanted")).first()
    if not dates:
        return
    # Use one task per output file. The plan has one row per date, so it is safe to broadcast.
    file_index = F.col("first_file") + F.pmod(F.xxhash64(*table.key), F.col("wanted"))
    rows = table.read(dates).join(F.broadcast(plan), date_col)
    repartitioned = rows.repartitionById(total_files, file_index.cast("int"))
    repartitioned = repartitioned.sortWithinPartitions(date_col, *table.key)
    table.replace_dates(repartitioned, label, dates, arranged=True, keep_appends=True)
