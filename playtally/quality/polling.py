"""Polling health checks. Runs continue after errors, so failures could otherwise go unnoticed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.ingest.responses import (
    FETCH_ORDER,
    MIN_ERROR_STATUS,
    THROTTLED_STATUS,
    validate_counts,
    union_with_origin,
)
from playtally.operators.joins import find_hot_keys
from playtally.operators.running import min_before, with_running_metrics
from playtally.runtime import checkpoint_to_shared_folder, portioned


def list_coverage(
    tracked: DataFrame,
    games: DataFrame,
    samples: DataFrame,
    stale_after_hours: int = 24,
) -> DataFrame:
    """Reconcile the tracked list with the store, returning one ``finding`` per id in either.

    ``coverage`` is the fraction of hours between an id's first and last sample that have a sample.
    ``hours_silent`` is the time from its last sample to the latest sample of any game.
    """
    appid = F.col("game_id").alias("appid")
    hour = clock.slot_to_epoch_hour()
    entry_counts = (
        tracked.dropna(subset="appid")
        .groupBy("appid")
        .agg(F.count("*").alias("entries"))
    )
    stored_ids = games.select(appid, F.lit(True).alias("is_stored"))
    sample_stats = samples.groupBy(appid).agg(
        F.count("*").alias("samples"),
        (F.count("*") / (F.max(hour) - F.min(hour) + 1)).alias("coverage"),
        F.max(hour).alias("last_hour"),
    )
    hours_since_sample = samples.select(F.max(hour)).scalar() - F.col("last_hour")
    finding = (
        F.when(F.col("is_stored").isNull(), "not_stored")
        .when(F.col("entries") == 0, "not_tracked")
        .when(F.col("samples") == 0, "no_samples")
        .when(F.col("hours_silent") > stale_after_hours, "stale")
        .otherwise("ok")
    )
    return (
        entry_counts.join(stored_ids, "appid", "full")
        .join(
            sample_stats.withColumn("hours_silent", hours_since_sample), "appid", "left"
        )
        .fillna(0, ["entries", "samples"])
        .select(
            "appid",
            "entries",
            "samples",
            "coverage",
            "hours_silent",
            finding.alias("finding"),
        )
    )


def fetch_health(details: DataFrame, counts: DataFrame) -> DataFrame:
    """Count total, failed, throttled, redelivered and late requests per service and UTC hour."""
    is_late = clock.micros_between("fetched_at", "landed_at") > clock.MICROS_PER_HOUR
    hour_start = clock.epoch_hour_to_timestamp(clock.to_epoch_hour("fetched_at")).alias(
        "hour_start"
    )
    deliveries = union_with_origin(details, counts).select(
        "origin", hour_start, "seq", "appid", "status", is_late.alias("is_late")
    )
    # A single shuffle covers both deduplicating requests and counting distinct apps per hour.
    requests = (
        portioned(deliveries, "hour_start", "appid").groupBy(deliveries.columns).count()
    )
    status = F.col("status")
    health = requests.groupBy("origin", "hour_start").agg(
        F.count("*").alias("requests"),
        F.count_distinct("appid").alias("apps"),
        F.sum(F.col("count") - 1).alias("redelivered"),
        F.count_if(status.isNull()).alias("transport_errors"),
        F.count_if(status >= MIN_ERROR_STATUS).alias("http_errors"),
        F.count_if(status == THROTTLED_STATUS).alias("throttled"),
        F.count_if("is_late").alias("late"),
    )
    errors = F.col("transport_errors") + F.col("http_errors")
    return health.withColumn("error_rate", errors / F.col("requests"))


def find_failure_streaks(counts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive invalid count responses per app.

    Polls are parsed and shuffled once, into one array per app and time bucket (a day, or a second
    for hot keys). Each array is reduced to its runs of failures, and runs that share the same next
    success are merged into one streak.
    """
    is_hot_key = F.col("appid").isin(
        find_hot_keys(counts.groupBy("appid").count(), "appid")
    )
    bucket_seconds = F.when(is_hot_key, 1).otherwise(
        clock.HOURS_PER_DAY * clock.SECONDS_PER_HOUR
    )
    poll = F.struct(*FETCH_ORDER, F.col("reason").isNull().alias("is_usable"))
    time_bucket = F.floor(F.unix_seconds("fetched_at") / bucket_seconds)
    buckets = validate_counts(counts).groupBy("appid", time_bucket)
    runs = _extract_failure_runs(
        buckets.agg(F.sort_array(F.collect_set(poll)).alias("polls"))
    )

    next_success = min_before(F.col("success"))
    runs = with_running_metrics(
        checkpoint_to_shared_folder(runs),
        ["appid"],
        [F.desc("first")],
        later=next_success,
    )
    streaks = runs.groupBy(
        "appid", F.coalesce("success", "later").alias("recovery")
    ).agg(
        F.min("first")["seq"].alias("first_seq"),
        F.min("first")["fetched_at"].alias("started_at"),
        F.max("last")["fetched_at"].alias("ended_at"),
        F.sum("failures").alias("failures"),
    )
    long_streaks = streaks.where(F.col("failures") >= max(min_failures, 1))
    return long_streaks.withColumn("recovered_at", F.col("recovery.fetched_at")).drop(
        "recovery"
    )


def _extract_failure_runs(buckets: DataFrame) -> DataFrame:
    """Return each run of failures in a bucket's ``polls``, with the ``success`` ending it, if any.

    A bucket's first run is kept even if empty, because its success ends runs from earlier buckets.
    """

    def is_run_end(index: Column) -> Column:
        return F.coalesce(F.get("polls", index)["is_usable"], F.lit(True))

    def build_run(end: Column, run_index: Column) -> Column:
        start = F.coalesce(F.get("ends", run_index - 1) + 1, F.lit(0))
        return F.struct(
            F.get("polls", start).alias("first"),
            F.get("polls", end - 1).alias("last"),
            F.get("polls", end).alias("success"),
            (end - start).alias("failures"),
        )

    runs = F.filter(
        F.transform("ends", build_run), lambda run, i: (run["failures"] > 0) | (i == 0)
    )
    with_run_ends = buckets.withColumn(
        "ends", F.filter(F.sequence(F.lit(0), F.size("polls")), is_run_end)
    )
    return with_run_ends.select("appid", F.inline(runs))
