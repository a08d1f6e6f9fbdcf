"""Tests that larger inputs increase task count, not task size, without changing the results."""

import re
from collections.abc import Callable
from contextlib import ExitStack
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from playtally import runtime
from playtally.analytics.studios import rank_publishers
from playtally.analytics.trends import decompose_player_change
from playtally.ingest.batch import HOURLY_ORDERING, checked_batch
from playtally.ingest.responses import parse_counts
from playtally.maintenance.backup import _flag_duplicates
from playtally.maintenance.zones import migrate_to_timezone
from playtally.models import forecast
from playtally.operators.edit_distance import find_pairs_within_distance
from playtally.plans.catch_up import _compute_run_metrics
from playtally.quality.constraints import audit_constraints
from playtally.quality.polling import fetch_health
from playtally.store import Table
from playtally.streaming.replay import replay
from tests.tables import MONDAY, timestamp_at, count, make_df, game, sample, sorted_rows

TASKS = 20


def small_tasks():
    """Patch ``ROWS_PER_TASK`` so that 600 rows require ``TASKS`` tasks."""
    return mock.patch.object(runtime, "ROWS_PER_TASK", 30)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_fixed_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the keys of each shuffle into ``TASKS`` or more partitions that AQE cannot coalesce."""
    shuffles = re.findall(
        r"partitioning\((.*), (\d+)\), REPARTITION_BY_NUM", get_executed_plan(df)
    )
    keys = [key for key, num_partitions in shuffles if int(num_partitions) >= TASKS]
    return [re.sub(r"#\d+L?| ASC NULLS FIRST", "", key) for key in keys]


def assert_partitioned_by(build_df: Callable[[], DataFrame], *keys: str) -> None:
    with small_tasks():
        result_df = build_df()
    assert get_fixed_shuffle_keys(result_df) == list(keys)
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted_rows(build_df())
    ]
    assert expected and sorted_rows(result_df) == expected


def test_text_signatures_are_never_broadcast(spark):
    rows = [(n, f"sky war {n**3}") for n in range(6)]
    with runtime.staging(spark) as stage:
        texts_df = stage(spark.createDataFrame(rows, "id bigint, text string"))
        assert "Broadcast" not in get_executed_plan(
            find_pairs_within_distance(texts_df, 2)
        )
        assert_partitioned_by(
            lambda: find_pairs_within_distance(texts_df, 2),
            "id",
            "signature",
            "signature",
        )


@pytest.fixture
def samples(spark) -> DataFrame:
    rows = [sample(n, hour, n * hour % 50) for n in (1, 2, 3) for hour in range(n, 360)]
    return make_df(spark, "player_samples", [*rows, sample(4, 0, 7), sample(5, 200, 9)])


def test_forecast_fitting_is_partitioned_by_game(samples):
    assert_partitioned_by(lambda: forecast.next_week(samples), "game_id")


def test_backtest_model_join_is_partitioned_by_game(samples):
    assert "Broadcast" not in get_executed_plan(forecast.backtest(samples))
    assert_partitioned_by(lambda: forecast.backtest(samples), "game_id", "game_id")


@pytest.fixture
def counts(spark) -> DataFrame:
    rows = [
        count(
            seq,
            seq % 7,
            seq,
            timestamp_at(minutes=seq),
            status=200 if seq % 11 else 429,
        )
        for seq in range(600)
    ]
    return make_df(spark, "raw_counts", rows + rows[::50])


def test_request_deduplication_is_partitioned_by_hour_and_appid(spark, counts):
    details_df = make_df(spark, "raw_details")
    assert_partitioned_by(lambda: fetch_health(details_df, counts), "hour_start, appid")


def test_week_over_week_comparison_is_partitioned_by_game(samples):
    assert_partitioned_by(lambda: decompose_player_change(samples), "game_id")


def test_replay_landing_write_is_partitioned_by_seq(store, counts):
    responses_df = counts.selectExpr("*", "'counts' AS origin")
    with small_tasks(), mock.patch.object(store, "land", wraps=store.land) as land_spy:
        replay(mock.Mock(store=store), responses_df, "seq", deliveries=1)
    assert get_fixed_shuffle_keys(land_spy.call_args.args[0]) == ["seq"]
    assert sorted_rows(store.landing.read(), *responses_df.columns) == sorted_rows(
        responses_df
    )


def test_staged_timestamps_are_stored_as_bigint(spark, counts):
    with runtime.staging(spark) as stage:
        staged_df = stage(counts)
        assert (
            dict(spark.read.parquet(*staged_df.inputFiles()).dtypes)["fetched_at"]
            == "bigint"
        )
        assert staged_df.dtypes == counts.dtypes and sorted_rows(
            staged_df
        ) == sorted_rows(counts)


def test_append_new_never_broadcasts_stored_samples(store, samples):
    store.load(samples=samples.where("game_id < 3"))
    with mock.patch.object(
        Table, "_save", autospec=True, side_effect=Table._save
    ) as save_spy:
        store.samples.append_new(samples, "again")
    assert "Broadcast" not in get_executed_plan(save_spy.call_args.args[1])
    assert sorted_rows(store.samples.read(), *samples.columns) == sorted_rows(samples)


def test_publisher_aggregations_are_partitioned(spark, samples):
    games_df = make_df(
        spark, "game_information", [game(n, publisher="ab"[n % 2]) for n in range(7)]
    )
    shuffle_keys = "publisher, game_id, sample_date", "game_id", "game_id"
    assert_partitioned_by(lambda: rank_publishers(games_df, samples), *shuffle_keys)


def test_timezone_migration_shuffles_samples_once(store, samples):
    store.load(samples=samples)
    save_patch = mock.patch.object(
        Table, "_save", autospec=True, side_effect=Table._save
    )
    with small_tasks(), save_patch as save_spy:
        migrate_to_timezone(store, "Europe/Stockholm")
    migrated_df = save_spy.call_args.args[1]
    assert (
        get_fixed_shuffle_keys(migrated_df) == ["sample_date, game_id"]
        and get_executed_plan(migrated_df).count("Exchange") == 1
    )
    assert sorted_rows(store.samples.read(), *samples.columns) == [
        sample(game_id, 24 * (date - MONDAY).days + hour + 1, player_count)
        for game_id, date, hour, player_count in sorted_rows(samples)
    ]


def test_duplicate_sample_and_response_detection_is_partitioned(spark, samples, counts):
    games_df = make_df(spark, "game_information", [game(1)])
    genres_df = make_df(spark, "game_genres")
    with_duplicates_df = samples.union(samples.where("game_id = 4"))
    assert_partitioned_by(
        lambda: audit_constraints(games_df, genres_df, with_duplicates_df),
        "game_id, sample_date, sample_hour",
    )
    assert_partitioned_by(lambda: parse_counts(counts), "seq")


@pytest.fixture
def batch_of_counts(spark, counts):
    games_df = make_df(spark, "game_information", [game(1)])
    details_df = make_df(spark, "raw_details")
    with ExitStack() as stack:
        yield lambda: stack.enter_context(
            checked_batch(games_df, details_df, counts, HOURLY_ORDERING)
        )


def test_sample_deduplication_and_run_metrics_are_partitioned(batch_of_counts):
    sample_key = "game_id, sample_date, sample_hour"
    assert_partitioned_by(lambda: batch_of_counts().samples, sample_key)
    assert_partitioned_by(
        lambda: _compute_run_metrics(batch_of_counts()), "seq", sample_key
    )


def test_reject_deduplication_is_partitioned_by_origin_and_seq(store, batch_of_counts):
    def capture_rejects() -> DataFrame:
        with mock.patch.object(store.rejects, "append_new") as append_mock:
            batch_of_counts().write_rejects(store, "run")
        return append_mock.call_args.args[0]

    assert_partitioned_by(capture_rejects, "origin, seq")


def test_restore_duplicate_detection_is_partitioned_by_key(spark):
    records_df = spark.range(600).selectExpr(
        "id % 590 AS game_id", "id AS place", "NULL AS text"
    )
    assert_partitioned_by(
        lambda: _flag_duplicates(records_df, ["game_id"], lambda df: df), "key"
    )
