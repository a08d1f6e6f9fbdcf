"""Backfill all pending hourly runs in a single batch and log the metrics of each run.

A response belongs to the run at the first full UTC hour at or after its landing time. Replaying
weeks of runs one by one would take thousands of small jobs. Runs depend on each other in only two
ways: a game must exist before its counts are accepted, and the first count for a sample key wins.
``HOURLY_ORDERING`` expresses these as a join and an ordering.

A response is timestamped on arrival but only becomes visible once its landing write commits, by
which time its run may be closed. Each catch-up therefore tracks which landing writes it has
processed, and assigns late-arriving responses to the first open run.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.ingest.batch import HOURLY_ORDERING, Batch, checked_batch
from playtally.ingest.responses import filter_by_origin
from playtally.runtime import empty_dataframe, portioned, staging, run_concurrently
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN, RESPONSE_SCHEMA, SAMPLE_KEY
from playtally.store import Store, Table
from playtally.store.table import APPEND

RUN_LOG_SCHEMA = (
    "run_at timestamp, responses bigint, games_added bigint, samples_added bigint, "
    "players_added bigint, rejected bigint, skipped bigint"
)


def run_log(store: Store) -> Table:
    """Return the table of completed hourly runs. Its latest row is the catch-up watermark."""
    return store.table("run_log", RUN_LOG_SCHEMA, key=["run_at"])


def catch_up(
    store: Store,
    details: DataFrame | None = None,
    counts: DataFrame | None = None,
    until: datetime | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Process all runs after the last completed one and return the full run log.

    Responses come from the store's landing table, plus any extra ``details`` and ``counts``.
    Samples use the store's time zone (``clock``), which must match ``zone`` if given. With
    ``until``, exactly the runs up to that time are processed, even those without responses. Pass
    the current time while responses are still landing, so that no hour is closed before it ends.
    """
    spark = store.spark
    log = run_log(store)
    zone = store.clock(zone)
    watermark = log.read().select(F.max(clock.to_epoch_hour("run_at"))).first()[0]
    first_hour = None if watermark is None else watermark + 1
    last_hour = (
        None if until is None else int(until.timestamp()) // clock.SECONDS_PER_HOUR
    )
    if None not in (first_hour, last_hour) and last_hour < first_hour:
        return log.read()

    # The log is written last, so a retry before then reuses the label and reads the same state.
    label = "runs-from-start" if watermark is None else f"runs-after-{watermark}"
    pending_table = store.table("run_log_unseen_landings", "number bigint")
    unprocessed, pending_numbers = _read_unprocessed_responses(
        store, watermark, pending_table.read(without=label)
    )
    run_hour = HOURLY_ORDERING.turn()

    def get_due_responses(origin: str, extra_responses: DataFrame | None) -> DataFrame:
        df = (
            empty_dataframe(spark, RESPONSE_SCHEMA)
            if extra_responses is None
            else extra_responses
        )
        df = df if first_hour is None else df.where(run_hour >= first_hour)
        df = df.unionByName(filter_by_origin(unprocessed, origin).select(df.columns))
        return df if last_hour is None else df.where(run_hour <= last_hour)

    games = store.games.read(without=label)
    responses = (
        get_due_responses(DETAILS_ORIGIN, details),
        get_due_responses(COUNTS_ORIGIN, counts),
    )
    ordering = replace(
        HOURLY_ORDERING, turn=lambda: F.greatest(run_hour, F.lit(first_hour))
    )
    with checked_batch(games, *responses, ordering, zone) as batch, staging(
        spark
    ) as stage:
        batch = batch.without_closed_dates(store)
        existing_samples = store.samples.read(batch.dates, without=label)
        new_samples = batch.samples.join(
            existing_samples, list(SAMPLE_KEY), "left_anti"
        )
        batch = replace(
            batch,
            samples=stage(new_samples.select(*SAMPLE_KEY, "player_count", "turn")),
        )
        metrics, _ = run_concurrently(
            spark,
            lambda: stage(_compute_run_metrics(batch)),
            lambda: batch.write(store, label),
        )
        bounds = F.coalesce(F.lit(first_hour), F.min("turn")), F.coalesce(
            F.lit(last_hour), F.max("turn")
        )
        first_hour, last_hour = metrics.select(*bounds).first()
        if None not in (first_hour, last_hour):
            pending_table.replace(
                spark.createDataFrame(pending_numbers, "bigint").toDF("number"), label
            )
            entries = (
                spark.range(first_hour, last_hour + 1)
                .toDF("turn")
                .join(metrics, "turn", "left")
            )
            log.append(
                entries.fillna(0).withColumn(
                    "run_at", clock.epoch_hour_to_timestamp(F.col("turn"))
                ),
                label,
            )
    return log.read()


def _read_unprocessed_responses(
    store: Store, watermark: int | None, pending_df: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return the unprocessed landed responses and the numbers of the pending landing writes.

    The list holds the numbers of uncommitted writes, followed by the next unused number.
    ``pending_df`` holds the same list as saved by the previous catch-up.
    """
    landing = store.landing
    previous_numbers = {row.number for row in pending_df.collect()}
    started_writes = landing.begun()
    first_new_number = max(previous_numbers, default=0)
    unseen_writes = [
        write
        for write in started_writes
        if write.number in previous_numbers or write.number >= first_new_number
    ]
    unseen_writes = [write for write in unseen_writes if write.mode == APPEND]
    committed_writes = landing.versions(unseen_writes)
    pending_numbers = [write.number for write in {*unseen_writes} - {*committed_writes}]
    pending_numbers.append(
        1 + max((write.number for write in started_writes), default=0)
    )
    if watermark is None:
        return landing.read(), pending_numbers

    start_date = date(1970, 1, 1) + timedelta(days=watermark // clock.HOURS_PER_DAY)
    day_offsets = range((datetime.now(timezone.utc).date() - start_date).days + 2)
    recent = landing.read(
        [start_date + timedelta(days=offset) for offset in day_offsets]
    )
    is_run_closed = HOURLY_ORDERING.turn() <= watermark
    return (
        recent.where(~is_run_closed).union(
            landing.written_in(committed_writes).where(is_run_closed)
        ),
        pending_numbers,
    )


def _compute_run_metrics(batch: Batch) -> DataFrame:
    """Compute metrics for each run with responses, assuming all samples in the batch are new."""
    responses = batch.responses.select(
        "origin", "seq", "turn", F.col("reason").isNotNull().alias("is_rejected")
    )
    responses = portioned(responses, "seq", size=batch.size).distinct()
    games = batch.games.select("turn", "game_id")
    samples = batch.samples.select("turn", "player_count")
    events = responses.unionByName(games, allowMissingColumns=True).unionByName(
        samples, allowMissingColumns=True
    )
    metrics = events.groupBy("turn").agg(
        F.count("seq").alias("responses"),
        F.count("game_id").alias("games_added"),
        F.count("player_count").alias("samples_added"),
        F.sum("player_count").alias("players_added"),
        F.count_if("is_rejected").alias("rejected"),
    )
    added_or_rejected = (
        F.col("games_added") + F.col("samples_added") + F.col("rejected")
    )
    return metrics.withColumn("skipped", F.col("responses") - added_or_rejected)
