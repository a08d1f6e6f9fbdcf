"""Migrate a store from UTC to a local time zone."""

from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.maintenance.rollup import Rollup
from playtally.runtime import estimate_task_count
from playtally.schemas import SAMPLE_KEY
from playtally.store import Store
from playtally.store.layout import (
    MOVED_TO_PREFIX,
    TimeZoneMismatchError,
    sanitize_zone_name,
)


def migrate_to_timezone(store: Store, zone: str) -> None:
    """Rekey every sample by the local date and hour in which its UTC hour starts.

    When clocks go back and two samples of a game map to the same slot, the earlier one is kept.
    This is irreversible, so only a UTC store can be migrated. The write that converts the samples
    also records the zone in its label, so an interrupted or repeated migration is idempotent.
    """
    if zone == "UTC" or store.clock() != "UTC":
        store.clock(zone)
    elif Rollup(store).days.versions():
        raise TimeZoneMismatchError(
            f"{store.folder} has rolled up samples, whose hours cannot be moved."
        )
    else:
        table = store.samples.snapshot()
        utc_df = table.read().withColumn(
            "start", clock.epoch_hour_to_timestamp(clock.slot_to_epoch_hour())
        )
        local_df = utc_df.withColumns(
            clock.epoch_hour_to_slot_columns(clock.to_local_epoch_hour("start", zone))
        )
        # A single shuffle both co-locates each slot's samples and clusters the files by date.
        num_partitions = estimate_task_count(store.spark, utc_df.count())
        local_df = local_df.repartitionByRange(num_partitions, "sample_date", "game_id")
        migrated_df = local_df.groupBy(*SAMPLE_KEY).agg(
            F.min_by("player_count", "start").alias("player_count")
        )
        migrated_df = migrated_df.sortWithinPartitions(
            "sample_date", "game_id", "sample_hour"
        )
        table.replace(
            migrated_df, MOVED_TO_PREFIX + sanitize_zone_name(zone), arranged=True
        )
    if zone != "UTC":
        store.record_zone(zone)
