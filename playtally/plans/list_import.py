"""Import user-submitted lists of app IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import skew_join
from playtally.operators.picking import first_per_group
from playtally.runtime import checkpoint_to_shared_folder, run_concurrently
from playtally.sources.list_files import parse_list_records, with_headers
from playtally.sources.tracked_list import distinct_ids, write_tracked_list


def import_lists(files: DataFrame, tracked: DataFrame, output_folder: str) -> DataFrame:
    """Return every record of ``files`` with its ``outcome``: ``invalid``, ``tracked`` or ``new``.

    Three outputs are written to the new folder ``output_folder``: ``new_ids``, a CSV list that is
    ready to be tracked, and ``unreadable_files`` and ``invalid_records`` for manual review.
    """
    tracked_ids = distinct_ids(tracked).withColumn("is_tracked", F.lit(True))
    outcome = (
        F.when(F.col("appid").isNull(), "invalid")
        .when(F.col("is_tracked"), "tracked")
        .otherwise("new")
    )
    records = skew_join(
        checkpoint_to_shared_folder(parse_list_records(files)), tracked_ids, "appid"
    ).select("file_id", "record_no", "appid", "description", outcome.alias("outcome"))

    new_records = first_per_group(
        records.where(F.col("outcome") == "new"), ["appid"], ["file_id", "record_no"]
    )
    invalid_records = records.where(F.col("outcome") == "invalid").drop(
        "appid", "outcome"
    )
    unreadable_files = (
        with_headers(files)
        .where(F.col("problem").isNotNull())
        .drop("records", "header")
    )
    run_concurrently(
        files.sparkSession,
        lambda: write_tracked_list(new_records, f"{output_folder}/new_ids"),
        lambda: invalid_records.write.parquet(f"{output_folder}/invalid_records"),
        lambda: unreadable_files.write.parquet(f"{output_folder}/unreadable_files"),
    )
    return records
