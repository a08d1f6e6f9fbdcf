"""Scratch storage, caching and concurrency helpers for jobs that run multiple Spark actions."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from playtally import folders

T = TypeVar("T")

# Sorting or grouping this many narrow rows takes tens of megabytes of memory per task.
ROWS_PER_TASK = 500_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="playtally-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition an input that has fewer partitions than cores. Other inputs are not shuffled.

    A few compressed megabytes are scanned by a single task, but can take seconds to parse.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *key)
        if 0 < rows.rdd.getNumPartitions() < num_cores
        else rows
    )


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Return a task count for ``size`` rows that uses every core and respects ``ROWS_PER_TASK``."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / ROWS_PER_TASK))


def portioned(rows: DataFrame, *key: str, size: int | None = None) -> DataFrame:
    """Repartition by ``key`` to about ``ROWS_PER_TASK`` rows each. Smaller inputs are not shuffled.

    Spark sizes tasks by compressed bytes, so one task can get tens of millions of narrow rows.
    Aggregations, windows and joins that include ``key`` reuse this partitioning, so a larger input
    produces more tasks rather than larger ones. Runs a count unless ``size`` provides an estimate.
    """
    size = rows.count() if size is None else size
    if size <= ROWS_PER_TASK:
        return rows
    return rows.repartition(estimate_task_count(rows.sparkSession, size), *key)


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a DataFrame as Parquet in the shared folder until block exit.

    Unlike a checkpoint, a staged table has accurate size statistics and supports column pruning.
    Timestamps are stored as epoch microseconds, which are cheaper to write and read than Spark's
    default INT96.
    """
    with folders.temporary(spark, get_shared_folder(spark)) as folder:

        def stage(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            timestamp_cols = [
                field.name for field in df.schema if field.dataType == TimestampType()
            ]
            encoded_df = df.withColumns(
                {name: F.unix_micros(name) for name in timestamp_cols}
            )
            encoded_df.write.parquet(path)
            staged_df = spark.read.schema(encoded_df.schema).parquet(path)
            return staged_df.withColumns(
                {name: F.timestamp_micros(name) for name in timestamp_cols}
            )

        yield stage


def split_into_parts(
    rows: DataFrame, part_col: Column, count: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame for each ``part_col`` value in ``range(count)``, scanning ``rows`` once."""
    spark = rows.sparkSession
    if count <= 1:
        yield from [rows] * count
        return
    with folders.temporary(spark, get_shared_folder(spark)) as folder:
        partitioned_df = rows.withColumn("part_no", part_col).hint(
            "rebalance", F.col("part_no")
        )
        partitioned_df.write.parquet(f"{folder}/parts", partitionBy="part_no")
        for path in (f"{folder}/parts/part_no={part_no}" for part_no in range(count)):
            folders.make_dirs(spark, path)
            yield spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
