"""Run a streaming job over archived responses, for example to backfill."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.runtime import split_into_parts, portioned
from playtally.streaming.job import StreamJob

# Below this row count, the overhead of opening a file exceeds the cost of processing it.
MIN_ROWS_PER_FILE = 10_000

# Approximate maximum number of responses per core in one chunk, which bounds the batch size.
ROWS_PER_CORE = 2_000_000

# Up to this many chunks, each scans the input separately. Above it, the input is split in one pass.
SCANNED_DELIVERIES = 3


def replay(
    job: StreamJob, responses_df: DataFrame, by: str, deliveries: int = 3
) -> None:
    """Land ``responses_df`` in the job's store, ordered by the numeric or timestamp column ``by``.

    The input is split into at least ``deliveries`` chunks of roughly equal size. The job processes
    each chunk, stops, and resumes from its checkpoint for the next. A chunk's label identifies the
    input and the chunk's upper bound, so a restarted replay lands only the missing rows.
    """
    landing, order_col = job.store.landing, F.col(by)
    num_cores = job.store.spark.sparkContext.defaultParallelism
    row_count, checksum, upper_bounds = _compute_replay_stats(
        responses_df, by, deliveries
    )
    if row_count > deliveries * num_cores * ROWS_PER_CORE:
        deliveries = math.ceil(row_count / (num_cores * ROWS_PER_CORE))
        row_count, checksum, upper_bounds = _compute_replay_stats(
            responses_df, by, deliveries
        )

    def cast_bound(bound: float) -> Column:
        """Cast a bound to the column's type so that filters are pushed down to the Parquet scan."""
        return F.lit(bound).cast(responses_df.schema[by].dataType)

    def filter_range(lower: float, upper: float) -> DataFrame:
        df = (
            responses_df
            if lower == -math.inf
            else responses_df.where(order_col > cast_bound(lower))
        )
        return df if upper == math.inf else df.where(order_col <= cast_bound(upper))

    def build_chunk_index(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        lower_half = F.when(
            order_col <= cast_bound(upper_bounds[mid]), build_chunk_index(low, mid)
        )
        return lower_half.otherwise(build_chunk_index(mid + 1, high))

    label_prefix = f"replay-{row_count}-{checksum}-to-"
    landed_versions = landing.versions(
        v for v in landing.begun() if v.label.startswith(label_prefix)
    )
    last_offset = (
        landed_versions[-1].label.removeprefix(label_prefix)
        if landed_versions
        else "-inf"
    )
    last_offset = (
        float(last_offset) if last_offset.endswith("inf") else int(last_offset)
    )
    upper_bounds = [bound for bound in upper_bounds if bound > last_offset]
    if len(upper_bounds) <= SCANNED_DELIVERIES:
        chunks = map(filter_range, [last_offset, *upper_bounds], upper_bounds)
    else:
        chunks = split_into_parts(
            filter_range(last_offset, math.inf),
            build_chunk_index(0, len(upper_bounds) - 1),
            len(upper_bounds),
        )

    if landed_versions:
        job.drain()
    # Split each chunk into at least one file per core so that it can be read in parallel.
    rows_per_file = max(MIN_ROWS_PER_FILE, row_count // (deliveries * num_cores))
    for chunk_df, upper_bound in zip(chunks, upper_bounds):
        # Limit the rows per task: each write task sorts its responses by date, bodies included.
        chunk_df = portioned(chunk_df, "seq", size=row_count // deliveries)
        job.store.land(chunk_df, rows_per_file, f"{label_prefix}{upper_bound}")
        job.drain()


def _compute_replay_stats(
    responses_df: DataFrame, by: str, deliveries: int
) -> tuple[int, int | None, list[float]]:
    """Return the row count, a checksum, and the upper bounds of roughly equal-sized chunks."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    row_count, checksum, upper_bounds = responses_df.select(
        F.count("*"),
        F.sum(F.hash("origin", "seq", by)),
        F.percentile_approx(F.col(by).cast("bigint"), quantiles, 30 * deliveries),
    ).first()
    return row_count, checksum, sorted({*(upper_bounds or [])[:-1], math.inf})
