"""Configure a Spark session so that small inputs exercise the code paths for large, skewed data."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from playtally.operators import joins

# Override defaults that can hide bugs: disable auto-broadcast joins, AQE partition coalescing and
# ANSI mode (so errors become nulls), and use a UTC+05:45 session time zone.
STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def harsh_session(spark: SparkSession) -> Iterator[SparkSession]:
    original_settings = {name: spark.conf.get(name) for name in STRESS_SETTINGS}
    try:
        for name, value in STRESS_SETTINGS.items():
            spark.conf.set(name, value)
        with mock.patch.multiple(joins, HOT_KEY_ROWS=12, MAX_BROADCAST_ROWS=0):
            yield spark
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
