"""Sessionize failed requests into incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.ingest.responses import THROTTLED_STATUS, fetch_failed
from playtally.store import Store
from playtally.store.table import distinct_dates
from playtally.streaming.job import StreamJob


class OutageSessions(StreamJob):
    """Groups failures at most ``gap_minutes`` apart into incidents, per service and app.

    A late failure may extend an incident or merge two, regardless of their age. Incidents are
    partitioned by end date, so a batch skips those that ended before its lookback window.
    """

    name = "outage_sessions"

    def __init__(self, store: Store, gap_minutes: int = 90):
        super().__init__(store)
        self.gap_minutes = gap_minutes
        self.failures = store.table(
            "failed_requests",
            "origin string, seq bigint, appid bigint, fetched_at timestamp, status int, "
            "fetch_date date",
            key=["origin", "seq"],
            by_date="fetch_date",
        )
        self.incidents = store.table(
            self.name,
            "origin string, appid bigint, started_at timestamp, ended_at timestamp, "
            "failures bigint, throttled bigint, end_date date",
            key=["origin", "appid", "started_at"],
            by_date="end_date",
        )

    def select(self, responses_df: DataFrame) -> DataFrame:
        failed_df = responses_df.where(fetch_failed()).drop("landed_at", "body")
        return failed_df.withColumn("fetch_date", clock.to_utc_date("fetched_at"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        dates = distinct_dates(batch_df, "fetch_date")
        self.failures.append_new(batch_df.distinct(), label, dates)
        new_incidents_df = self.failures.written_by(label).select(
            "origin",
            "appid",
            F.col("fetched_at").alias("started_at"),
            F.col("fetched_at").alias("ended_at"),
            F.lit(1).alias("failures"),
            F.col("status").eqNullSafe(THROTTLED_STATUS).cast("int").alias("throttled"),
        )
        lookback_start = min(dates) - timedelta(days=1, minutes=self.gap_minutes)
        affected_dates = {
            *dates,
            *(day for day in self.incidents.dates() if day >= lookback_start),
        }
        self.incidents.merge(
            new_incidents_df, self._join_close_ones, label, affected_dates
        )

    def _join_close_ones(self, incidents_df: DataFrame) -> DataFrame:
        gap_micros = self.gap_minutes * clock.MICROS_PER_MINUTE
        # Incidents that start in the same gap-sized time bucket always merge. Pre-aggregating them
        # limits the window to one row per bucket, however often an app has failed.
        time_bucket = F.floor(F.unix_seconds("started_at") / (60 * self.gap_minutes))
        bucketed_df = self._add_up(incidents_df.withColumn("part", time_bucket))

        window = Window.partitionBy("origin", "appid").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        bucketed_df = bucketed_df.withColumn(
            "is_apart", clock.micros_between(previous_end, "started_at") > gap_micros
        )
        merged_df = self._add_up(
            bucketed_df.withColumn("part", F.count_if("is_apart").over(window))
        )
        return merged_df.withColumn("end_date", clock.to_utc_date("ended_at"))

    @staticmethod
    def _add_up(incidents_df: DataFrame) -> DataFrame:
        return incidents_df.groupBy("origin", "appid", "part").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.sum("throttled").alias("throttled"),
        )

    def result(self) -> DataFrame:
        return self.incidents.read().drop("end_date")
