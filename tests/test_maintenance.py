"""Tests for the output and idempotency of the store maintenance jobs."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playtally.ingest.batch import ingest
from playtally.maintenance.catalogue import sync_genres, upsert_games
from playtally.maintenance.compaction import compact, count_files_per_date
from playtally.maintenance.samples import DailySummary, reload_dates
from playtally.store.table import SUCCESS_MARKER, ConcurrentWriteError
from tests.stopping import meanwhile
from tests.tables import (
    timestamp_at,
    count,
    day,
    details,
    make_df,
    game,
    sample,
    sorted_rows,
)


def test_upsert_writes_the_merged_table_once(spark, store):
    existing_games = [game(1, "Old", price="5.00"), game(2), game(3, "Kept")]
    store.load(games=make_df(spark, "game_information", existing_games))
    responses = [
        details(1, 1, timestamp_at(2)),
        details(2, 1, name="Stale"),
        details(3, 2),
        details(4, 4),
    ]
    responses = make_df(spark, "raw_details", responses)

    outcomes = dict(sorted_rows(upsert_games(store, responses), "game_id", "outcome"))
    assert outcomes == {1: "updated", 2: "unchanged", 3: "unchanged", 4: "inserted"}
    assert (
        sorted_rows(upsert_games(store, responses), "outcome") == [("unchanged",)] * 4
    )
    assert sorted_rows(store.games.read()) == [
        game(1),
        game(2),
        game(3, "Kept"),
        game(4),
    ]
    assert len(store.games.versions()) == 2


def test_sync_inserts_colliding_genre_only_after_its_key_is_freed(spark, store):
    existing_genres = [
        (103277221, 58738, "Action"),
        (1, 71248, "Old"),
        (2, 58738, None),
    ]
    store.load(
        games=make_df(spark, "game_information", [game(58738), game(71248)]),
        genres=make_df(spark, "game_genres", existing_genres),
    )
    responses = [
        details(1, 71248, genres=["Action"]),
        details(2, 5, genres=["Unstored"]),
    ]
    collisions_table = store.table("collided_genres", "game_id bigint, genre string")
    for _ in range(2):
        sync_genres(store, make_df(spark, "raw_details", responses))
        assert sorted_rows(store.genres.read()) == existing_genres[:1]
        assert sorted_rows(collisions_table.read()) == [(71248, "Action")]
    sync_genres(store, make_df(spark, "raw_details", [*responses, details(3, 58738)]))
    assert sorted_rows(store.genres.read()) == [(103277221, 71248, "Action")]
    assert collisions_table.read().isEmpty()


@pytest.mark.parametrize(
    "job, name", [(upsert_games, "games"), (sync_genres, "genres")]
)
def test_catalogue_update_raises_instead_of_overwriting_concurrent_ingest(
    spark, store, job, name
):
    def add_game() -> None:
        new_details_df = make_df(spark, "raw_details", [details(2, 2, genres=["X"])])
        ingest(store, new_details_df, make_df(spark, "raw_counts"))

    table = getattr(store, name)
    with meanwhile(table, add_game), pytest.raises(ConcurrentWriteError):
        job(store, make_df(spark, "raw_details", [details(1, 1)]))
    assert sorted_rows(table.read(), "game_id") == [(2,)]


def test_reload_overwrites_only_affected_date_partitions(spark, store):
    store.load(
        games=make_df(spark, "game_information", [game(1), game(2)]),
        samples=make_df(spark, "player_samples", [sample(1, 0, 1), sample(2, 24, 2)]),
    )
    unaffected_files = store.samples.read([day(0)]).inputFiles()
    responses = [
        count(1, 1, 30, timestamp_at(25)),
        count(2, 9, 40),
        count(3, 1, 50, status=500),
    ]
    for _ in range(2):
        reload_dates(store, make_df(spark, "raw_counts", responses))
        assert sorted_rows(store.samples.read()) == [sample(1, 0, 1), sample(1, 25, 30)]
    assert store.samples.read([day(0)]).inputFiles() == unaffected_files


def test_daily_summary_reflects_appends_and_partition_overwrites(spark, store):
    def make_samples_df(*samples):
        return make_df(spark, "player_samples", samples)

    summary = DailySummary(store)
    store.samples.append(make_samples_df(sample(1, 5, 10), sample(1, 30, 1)))
    summary.refresh()
    unaffected_files = summary.table.read([day(1)]).inputFiles()
    for label in ("batch", "same-batch-again"):
        store.samples.append_new(
            make_samples_df(sample(1, 2, 10), sample(1, 3, 4)), label
        )
        summary_rows = sorted_rows(summary.refresh())
        assert summary_rows == [(1, day(0), 3, 24, 10, 2), (1, day(1), 1, 1, 1, 6)]

    store.samples.replace_dates(make_samples_df(sample(2, 0, 7)))
    store.samples.append(make_samples_df(sample(2, 1, 8), sample(2, 48, 9)))
    assert sorted_rows(summary.refresh()) == [
        (1, day(1), 1, 1, 1, 6),
        (2, day(0), 2, 15, 8, 1),
        (2, day(2), 1, 9, 9, 0),
    ]
    assert summary.table.read([day(1)]).inputFiles() == unaffected_files


def test_daily_summary_includes_append_concurrent_with_compaction(spark, store):
    summary = DailySummary(store)
    written_rows = append_hourly_samples(store, range(2), games=1)

    def append_and_refresh() -> None:
        written_rows.extend(append_hourly_samples(store, [2], games=1))
        summary.refresh()

    with meanwhile(store.samples, append_and_refresh):
        compact(store.samples, 2**20)
    expected_total = sum(row[-1] for row in written_rows)
    assert sorted_rows(summary.refresh(), "samples", "total_players") == [
        (3, expected_total)
    ]


def test_daily_summary_handles_out_of_order_commits(store):
    summary = DailySummary(store)
    append_hourly_samples(store, range(2), games=1)
    success_marker = Path(
        store.samples.path, store.samples.begun()[0].folder, SUCCESS_MARKER
    )
    success_marker.unlink()
    assert sorted_rows(summary.refresh(), "samples") == [(1,)]
    append_hourly_samples(store, [2], games=1)
    assert sorted_rows(summary.refresh(), "samples") == [(2,)]
    success_marker.touch()
    for _ in range(2):
        assert sorted_rows(summary.refresh(), "samples") == [(3,)]


def append_hourly_samples(store, hours, games: int) -> list[tuple]:
    rng, written_rows = random.Random(0), []
    for hour in hours:
        rows = [sample(game_id, hour, rng.randrange(10**9)) for game_id in range(games)]
        store.samples.append(make_df(store.spark, "player_samples", rows))
        written_rows += rows
    return sorted(written_rows)


def test_compaction_merges_only_fragmented_partitions(store):
    table = store.samples
    rows = append_hourly_samples(store, [0, 1, 2, 24], games=3)
    unaffected_files = table.read([day(1)]).inputFiles()
    assert sorted_rows(count_files_per_date(table)) == [(day(0), 3), (day(1), 1)]

    compact(table)
    (success_marker,) = Path(table.path).glob("*compacted*/_SUCCESS")
    success_marker.unlink()
    assert sorted_rows(table.read()) == rows

    compact(table)
    assert sorted_rows(count_files_per_date(table)) == [(day(0), 1), (day(1), 1)]
    assert sorted_rows(table.read()) == rows
    assert table.read([day(1)]).inputFiles() == unaffected_files


def test_compaction_preserves_concurrent_append(store):
    table = store.samples
    rows = append_hourly_samples(store, [0, 1], games=1)
    with meanwhile(
        table, lambda: rows.extend(append_hourly_samples(store, [2], games=1))
    ):
        compact(table)
    assert sorted_rows(table.read()) == rows and len(rows) == 3
    assert len(table.superseded_folders()) == 2


def test_compaction_splits_large_partition_and_is_idempotent(store):
    table = store.samples
    rows = append_hourly_samples(store, range(8), games=2000)
    target_bytes = table.files().select(F.sum("length")).first()[0] // 3 + 1
    compact(table, target_bytes)
    files = sorted_rows(table.files(), "length", "path")
    assert len(files) == 3 and max(files)[0] < target_bytes

    compact(table, target_bytes)
    assert sorted_rows(table.files(), "length", "path") == files
    assert sorted_rows(table.read()) == rows
