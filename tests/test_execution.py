"""Test the physical plan properties that determine whether queries scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.ingest import responses
from playtally.ingest.batch import checked_batch
from playtally.plans.catch_up import catch_up
from playtally.registry import all_queries
from playtally.reports import charts
from playtally.sources.dataset import Dataset
from tests.tables import count, make_df, game


@pytest.fixture
def data(spark, data_dir) -> Dataset:
    return Dataset(spark, str(data_dir / "sf0.001"))


def get_initial_plan(df: DataFrame) -> str:
    """Return the initial physical plan, before AQE re-optimizes it with runtime statistics."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partitioning keys of each hash shuffle, with expression ids removed."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_initial_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.mark.parametrize(
    "name",
    [
        "game_daily_share",
        "hourly_profile_selected",
        "top_games_per_genre",
        "tracked_app_coverage",
        "genre_share_by_day",
        "publisher_totals",
        "parse_game_details",
        "local_time_samples",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(harsh, data, name):
    plan = get_initial_plan(all_queries()[name](harsh, data.folder))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(data):
    plan = get_initial_plan(charts.hourly_profile(data.games, data.samples, ["A", "B"]))
    assert "PushedFilters: [In(game_name, [A,B])" in plan
    assert "ReadSchema: struct<game_id:bigint,game_name:string>" in plan
    assert "ReadSchema: struct<game_id:bigint,sample_hour:int,player_count:int>" in plan


def test_health_metrics_do_not_read_body_column(spark, data):
    assert "body" not in get_initial_plan(
        all_queries()["fetch_health_by_hour"](spark, data.folder)
    )


def test_each_body_is_parsed_once(data):
    filtered_df = responses.parse_counts(data.counts).where("player_count > 0")
    exploded_df = responses.get_valid_details(data.details).select(F.explode("genres"))
    for df in (filtered_df, exploded_df, responses.parse_details(data.details)):
        assert get_initial_plan(df).count("parseJson") == 1


def test_ingest_deduplicates_counts_map_side_before_single_shuffle(data):
    with checked_batch(data.games, data.details, data.counts) as batch:
        assert get_shuffle_keys(batch.samples) == ["game_id, sample_date, sample_hour"]
        assert re.search(
            "Exchange .*\n.*WindowGroupLimit .*Partial", get_initial_plan(batch.samples)
        )


def test_ingest_reads_counts_in_single_pass(spark, data, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = data.counts.mapInArrow(count_rows, data.counts.schema)
    catch_up(store, data.details, instrumented_df)
    assert rows_read.value == data.counts.count()


def test_hourly_profile_aggregates_samples_before_join(harsh, data):
    plan = get_initial_plan(charts.hourly_profile(data.games, data.samples))
    assert re.search(
        r"Join(.*\n)+.*HashAggregate\(keys=\[game_id#\d+L, sample_hour", plan
    )


@pytest.mark.parametrize(
    "name", ["publisher_totals", "genre_share_by_day", "audience_change_breakdown"]
)
def test_samples_are_scanned_once(harsh, data, name):
    plan = get_initial_plan(all_queries()[name](harsh, data.folder))
    assert len(re.findall(r"FileScan parquet \[[^]]*player_count", plan)) == 1


def test_ingest_avoids_hot_key_skew_with_broadcast_disabled(harsh):
    rows = [count(seq, 1 if seq % 2 else seq + 2, 5) for seq in range(4000)]
    counts_df = make_df(harsh, "raw_counts", rows).repartition(8)
    games_df = make_df(harsh, "game_information", [game(1)])
    with checked_batch(games_df, make_df(harsh, "raw_details"), counts_df) as batch:
        rejected_count = F.count("reason").alias("refused")
        partition_stats = (
            batch.responses.groupBy(F.spark_partition_id())
            .agg(F.count("*"), rejected_count)
            .collect()
        )
    assert (
        max(row[1] for row in partition_stats) < 1000
        and sum(row.refused for row in partition_stats) == 2000
    )


@pytest.mark.parametrize(
    "name", ["rolling_player_averages", "fill_short_sample_gaps", "forecast_next_week"]
)
def test_time_series_queries_shuffle_once(spark, data, name):
    assert get_shuffle_keys(all_queries()[name](spark, data.folder)) == ["game_id"]


def test_cube_reuses_game_id_partitioning(harsh, data):
    keys = set(
        get_shuffle_keys(all_queries()["genre_weekday_hour_cube"](harsh, data.folder))
    )
    assert keys == {"game_id", "genre, weekday_position, sample_hour"}
