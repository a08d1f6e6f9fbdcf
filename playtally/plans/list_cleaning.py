"""Remove invalid, duplicate and consistently failing entries from a tracked list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.ingest.responses import (
    THROTTLED_STATUS,
    validate_counts,
    validate_details,
    union_with_origin,
)
from playtally.operators.joins import skew_join
from playtally.operators.ranking import with_row_number
from playtally.runtime import checkpoint_to_shared_folder, run_concurrently
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN
from playtally.sources.tracked_list import read_records, write_tracked_list

MIN_SERVER_ERROR_STATUS = 500


def clean_list(
    list_path: str,
    details: DataFrame,
    counts: DataFrame,
    games: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Return each CSV list entry with a ``finding`` and its ID's ``responses`` and ``failures``.

    The finding is the first that applies of ``bad_id``, ``repeated``, ``no_details`` (the ID is not
    in ``games`` and the details service returned only invalid responses), ``no_counts`` (the counts
    service returned only invalid responses) and ``ok``. Outages and throttling are transient, so
    they never cause an ID to be dropped. An entry's position is its ``entry_id``, or its 1-based
    row number if the list has no such column.

    Two outputs are written to the new folder ``output_folder``: ``cleaned``, a list of the ``ok``
    entries in order, and ``dropped``, all other entries with their position, text and finding.
    """
    records = read_records(games.sparkSession, list_path).withColumnRenamed(
        "place", "order"
    )
    entries = with_row_number(records, [], ["order"])
    entries = entries.withColumn("entry_id", F.coalesce("entry_id", "place"))
    position = F.struct("entry_id", "place")
    app_stats = (
        entries.groupBy("appid")
        .agg(F.min(position).alias("first"))
        .join(_summarize_request_failures(details, counts), "appid", "left")
        .join(games.select("game_id"), F.col("appid") == F.col("game_id"), "left")
    )
    finding = (
        F.when(F.col("appid").isNull(), "bad_id")
        .when(position != F.col("first"), "repeated")
        .when(F.col("game_id").isNull() & F.col("no_details"), "no_details")
        .when(F.col("no_counts"), "no_counts")
        .otherwise("ok")
    )
    classified = checkpoint_to_shared_folder(
        skew_join(entries, app_stats, "appid").withColumn("finding", finding)
    )

    is_ok = F.col("finding") == "ok"
    cleaned = classified.where(is_ok).orderBy("entry_id", "place")
    dropped = classified.where(~is_ok).select(
        "entry_id", "appid_text", "description", "finding"
    )
    run_concurrently(
        games.sparkSession,
        lambda: write_tracked_list(cleaned, f"{output_folder}/cleaned"),
        lambda: dropped.write.parquet(f"{output_folder}/dropped"),
    )
    metrics = (F.zeroifnull(name).alias(name) for name in ("responses", "failures"))
    return classified.select("entry_id", "appid", "finding", *metrics)


def _summarize_request_failures(details: DataFrame, counts: DataFrame) -> DataFrame:
    """Count responses and failures per app, and flag services that always failed for it."""
    is_definitive = (F.col("status") < MIN_SERVER_ERROR_STATUS) & (
        F.col("status") != THROTTLED_STATUS
    )
    validated = union_with_origin(validate_details(details), validate_counts(counts))
    failed = F.col("reason").isNotNull().alias("failed")
    responses = validated.select(
        "origin", "seq", "appid", is_definitive.alias("is_answer"), failed
    )

    def always_failed(origin: str) -> Column:
        return F.bool_and(
            F.when((F.col("origin") == origin) & F.col("is_answer"), F.col("failed"))
        )

    return (
        responses.distinct()
        .groupBy("appid")
        .agg(
            F.count("*").alias("responses"),
            F.count_if("failed").alias("failures"),
            always_failed(DETAILS_ORIGIN).alias("no_details"),
            always_failed(COUNTS_ORIGIN).alias("no_counts"),
        )
    )
