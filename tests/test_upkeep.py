"""Tests for maintenance jobs that move rows between tables: failure recovery and idempotency."""

import csv
import shutil
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playtally.ingest.batch import ingest
from playtally.ingest.responses import union_with_origin
from playtally.ingest.retry import retry_counts
from playtally.maintenance import rollup
from playtally.maintenance.archive import archive_responses
from playtally.maintenance.backup import export_store, restore_store
from playtally.maintenance.removal import remove_untracked, get_removed_games_store
from playtally.maintenance.samples import reload_dates
from playtally.maintenance.zones import migrate_to_timezone
from playtally.plans.catch_up import catch_up
from playtally.plans.dashboard import combine_chart_points, publish_reports
from playtally.sources.dataset import Dataset
from playtally.store import Store
from playtally.store.layout import TimeZoneMismatchError
from tests.stopping import Stopped, meanwhile, stop_before_writing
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

STOCKHOLM = "Europe/Stockholm"
SUNDAY = date(2024, 10, 27)


def responses(spark, details_rows=(), count_rows=()) -> tuple:
    return make_df(spark, "raw_details", details_rows), make_df(
        spark, "raw_counts", count_rows
    )


def load(store: Store, games=(), genres=(), samples=()) -> None:
    store.load(
        games=make_df(store.spark, "game_information", games),
        genres=make_df(store.spark, "game_genres", genres),
        samples=make_df(store.spark, "player_samples", samples),
    )


def read_store_rows(store: Store) -> list[list[tuple]]:
    return [
        sorted_rows(table.read())
        for table in (store.games, store.genres, store.samples)
    ]


def test_retry_fills_empty_slots_once_and_leaves_unknown_games_pending(spark, store):
    early_counts = [
        count(1, 1, 10, timestamp_at(0, 9)),
        count(2, 1, 0),
        count(3, 1, 30, timestamp_at(1)),
        count(4, 2, 40),
    ]
    ingest(
        store,
        *responses(spark, [], [*early_counts, count(5, 1, "n/a", timestamp_at(2))])
    )
    ingest(
        store,
        *responses(spark, [details(1, 1)], [count(6, 1, 60, timestamp_at(1, 30))])
    )
    quarantined_rows = sorted_rows(store.rejects.read())
    with stop_before_writing(
        store.table("retried_counts", "seq bigint")
    ), pytest.raises(Stopped):
        retry_counts(store)

    outcomes = [(1, "slot_taken"), (2, "added"), (3, "slot_taken"), (4, "unknown_game")]
    assert sorted_rows(retry_counts(store), "seq", "outcome") == outcomes
    assert sorted_rows(retry_counts(store), "seq", "outcome") == outcomes[3:]
    assert sorted_rows(store.samples.read()) == [sample(1, 0, 0), sample(1, 1, 60)]
    assert sorted_rows(store.rejects.read()) == quarantined_rows


def test_timezone_migration_is_idempotent_if_interrupted_before_saving_zone(store):
    load(
        store, [game(1)], samples=[(1, SUNDAY, hour, 10 + hour) for hour in (0, 1, 23)]
    )
    migrate_to_timezone(store, STOCKHOLM)
    shutil.rmtree(store.path("clock"))
    assert store.clock() == STOCKHOLM
    migrate_to_timezone(store, STOCKHOLM)
    assert read_store_rows(store)[2] == [
        (1, SUNDAY, 2, 10),
        (1, SUNDAY + timedelta(days=1), 0, 33),
    ]
    for other_zone in ("UTC", "Asia/Tokyo"):
        with pytest.raises(TimeZoneMismatchError):
            migrate_to_timezone(store, other_zone)


def test_catch_up_matches_ingest_across_dst_transition(spark, store):
    start_time = datetime(2024, 10, 26, 23, 0, 5, tzinfo=timezone.utc)
    counts = [count(n, 1, 10 + n, start_time + timedelta(hours=n)) for n in range(4)]
    response_dfs = responses(spark, [details(1, 1, start_time)], counts)
    reference_store = Store.working_copy(spark)
    ingest(reference_store, *response_dfs, zone=STOCKHOLM)
    store.clock(STOCKHOLM)
    catch_up(store, *response_dfs)
    assert (
        read_store_rows(store) == read_store_rows(reference_store)
        and len(read_store_rows(store)[2]) == 3
    )
    for job in (ingest, catch_up):
        with pytest.raises(TimeZoneMismatchError):
            job(store, *response_dfs, zone="UTC")


def test_archive_recovers_from_interruption_and_preserves_concurrent_appends(
    spark, store
):
    def append_to_landing(*rows) -> None:
        store.land(union_with_origin(*responses(spark, *rows)))

    old = count(1, 1, 5, status=None)
    recent = count(2, 1, 6, timestamp_at(7 * 24))
    late = count(3, 1, 7)
    store.create()
    append_to_landing([details(1, 1)], [old, old, recent, recent])
    with stop_before_writing(store.landing), pytest.raises(Stopped):
        archive_responses(store)
    with meanwhile(store.landing, lambda: append_to_landing([], [late])):
        archive_responses(store)
    assert sorted_rows(store.landing.read(), "seq") == [(2,), (2,), (3,)]

    archive_responses(store)
    versions = store.landing.versions()
    archive_responses(store)
    assert store.landing.versions() == versions
    archived_df = store.archive("counts").read().drop("entry_id", "landing_date")
    assert (
        sorted_rows(archived_df) == [old, late]
        and store.archive("details").read().count() == 1
    )
    assert sorted_rows(Dataset(spark, store.folder).counts) == [
        old,
        recent,
        recent,
        late,
    ]


def test_interrupted_and_repeated_rollups_leave_charts_unchanged(
    spark, store, monkeypatch
):
    rows = [
        sample(n, hour, hour - 9 * n) for n in (1, 2) for hour in range(0, 24 * 20, 11)
    ]
    load(store, [game(1, "A"), game(2, "B")], [(1, 1, "X")], rows)
    job = rollup.Rollup(store)
    expected_charts = sorted_rows(combine_chart_points(publish_reports(store)))
    with monkeypatch.context() as patched, pytest.raises(
        rollup.ReportMismatchError, match="game"
    ):
        original_daily_totals = rollup.daily_totals
        patched.setattr(
            rollup,
            "daily_totals",
            lambda df: original_daily_totals(df.where("sample_hour > 0")),
        )
        job.run(kept_days=1)

    with monkeypatch.context() as patched:
        patched.setattr(job, "_close", lambda label: None)
        job.run(kept_days=10)
    retained_files = store.samples.read([day(19)]).inputFiles()
    job.run(kept_days=3)
    job.run(kept_days=3)
    assert sorted_rows(combine_chart_points(publish_reports(store))) == expected_charts
    assert sorted_rows(store.samples.read()) == [
        row for row in rows if row[1] > day(16)
    ]
    assert store.samples.read([day(19)]).inputFiles() == retained_files
    samples_by_grain = dict(
        sorted_rows(job.rows().groupBy("grain").agg(F.sum("samples")))
    )
    assert (
        samples_by_grain["day"]
        == samples_by_grain["month_hour"]
        == len(rows) - samples_by_grain["sample"]
    )
    with pytest.raises(TimeZoneMismatchError, match="rolled up"):
        migrate_to_timezone(store, STOCKHOLM)


@pytest.fixture
def rolled_up(store) -> Store:
    """Return a store with two games, each sampled on two dates, with the first date rolled up."""
    rows = [sample(n, hour, 5 * n) for n in (1, 2) for hour in (0, 24)]
    load(store, [game(1, "A"), game(2, "B")], samples=rows)
    rollup.Rollup(store).run(kept_days=1)
    return store


@pytest.mark.parametrize("job", [ingest, catch_up])
def test_counts_for_rolled_up_date_are_quarantined(spark, rolled_up, job):
    for _ in range(2):
        job(
            rolled_up,
            *responses(spark, [], [count(1, 1, 5), count(2, 1, 7, timestamp_at(25))])
        )
    assert read_store_rows(rolled_up)[2] == [
        sample(1, 24, 5),
        sample(1, 25, 7),
        sample(2, 24, 10),
    ]
    assert sorted_rows(rolled_up.rejects.read(), "seq", "reason") == [(1, "rolled_up")]


def test_reload_retry_and_restore_do_not_reinsert_rolled_up_samples(
    spark, rolled_up, tmp_path
):
    expected_samples = read_store_rows(rolled_up)[2]
    backup_store = Store.working_copy(spark)
    reload_dates(rolled_up, make_df(spark, "raw_counts", [count(1, 1, 5)]))

    ingest(rolled_up, *responses(spark, [], [count(2, 3, 5)]))
    ingest(rolled_up, *responses(spark, [details(1, 3)]))
    assert sorted_rows(retry_counts(rolled_up), "seq", "outcome") == [(2, "rolled_up")]

    load(backup_store, [game(1, "A")], samples=[sample(1, 0, 5)])
    export_store(backup_store, str(tmp_path / "files"))
    rejected_df = restore_store(rolled_up, str(tmp_path / "files"))
    assert sorted_rows(rejected_df, "reason") == [("rolled_up",)]
    assert read_store_rows(rolled_up)[2] == expected_samples


def test_restore_recovers_rollup_history_after_interruption(spark, rolled_up, tmp_path):
    backup_dir = str(tmp_path / "files")
    restored_store = Store.working_copy(spark)
    export_store(rolled_up, backup_dir)
    job = rollup.Rollup(restored_store)
    with stop_before_writing(job.days), pytest.raises(Stopped):
        restore_store(restored_store, backup_dir)
    for _ in range(2):
        assert restore_store(restored_store, backup_dir).isEmpty()
        assert sorted_rows(job.rows()) == sorted_rows(rollup.Rollup(rolled_up).rows())
    assert job.closed([day(0), day(1)]) == {day(0)}


def test_restore_rejects_rollups_that_overlap_existing_samples(
    spark, rolled_up, tmp_path
):
    backup_dir = str(tmp_path / "files")
    target_store = Store.working_copy(spark)
    export_store(rolled_up, backup_dir)
    load(target_store, [game(1, "A")], samples=[sample(1, 0, 5)])
    assert (
        sorted_rows(restore_store(target_store, backup_dir), "reason")
        == [("month_taken",)] * 4
    )
    assert sorted_rows(rollup.Rollup(target_store).rows(), "grain") == [("sample",)] * 3


def test_removing_game_archives_its_rollups(spark, rolled_up):
    tracked_df = make_df(spark, "tracked_apps", [(1, 1, None)])
    active_rollup = rollup.Rollup(rolled_up)
    archived_rollup = rollup.Rollup(get_removed_games_store(rolled_up))
    original_rows = sorted_rows(active_rollup.rows())
    with stop_before_writing(active_rollup.month_hours), pytest.raises(Stopped):
        remove_untracked(rolled_up, tracked_df)
    remove_untracked(rolled_up, tracked_df)
    assert sorted_rows(active_rollup.rows()) == [
        row for row in original_rows if row[1] == 1
    ]
    assert sorted_rows(archived_rollup.rows()) == [
        row for row in original_rows if row[1] == 2
    ]


@pytest.mark.parametrize("table", ["samples", "games"])
def test_interrupted_removal_leaves_no_orphans_or_archive_duplicates(
    spark, store, table
):
    rows_per_table = (
        [game(1), game(2)],
        [(1, 1, "X"), (2, 2, None)],
        [sample(1, 0, 5), sample(2, 24, 6)],
    )
    load(store, *rows_per_table)
    tracked_df = make_df(
        spark, "tracked_apps", [(1, 1, None), (2, None, None), (3, 9, None)]
    )
    retained_files = store.samples.read([day(0)]).inputFiles()
    with stop_before_writing(getattr(store, table)), pytest.raises(Stopped):
        remove_untracked(store, tracked_df)
    assert read_store_rows(store)[0] == rows_per_table[0]

    remove_untracked(store, tracked_df)
    assert read_store_rows(store) == [rows[:1] for rows in rows_per_table]
    assert read_store_rows(get_removed_games_store(store)) == [
        rows[1:] for rows in rows_per_table
    ]
    assert store.samples.read([day(0)]).inputFiles() == retained_files


def test_export_round_trips_special_strings_and_restore_is_idempotent(
    spark, store, tmp_path
):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        'a "b", c\\',
        "\\N",
        "\r\n",
        "a\rb\nc\t",
        "#é😀",
        "null",
    ]
    games = [
        game(n, text, text or "", "", day(n), "9999.99") for n, text in enumerate(texts)
    ]
    load(
        store,
        games,
        [(n, 0, text) for n, text in enumerate(texts)],
        [sample(1, 23, -5)],
    )
    export_store(store, str(tmp_path / "files"))
    restored_store = Store.working_copy(spark)
    for _ in range(2):
        assert restore_store(restored_store, str(tmp_path / "files")).isEmpty()
        assert read_store_rows(restored_store) == read_store_rows(store)
    first_file = next(Path(tmp_path, "files", "samples").glob("*.csv"))
    assert next(csv.reader(first_file.open())) == [
        "game_id",
        "hour",
        "date",
        "playercount",
    ]


def test_restore_rejects_invalid_records(store, tmp_path):
    # Handwritten CSV files with reordered columns and invalid records.
    csv_by_table = {
        "games": "name,game_id,developer,publisher,release_date,price\n"
        "A,1,,,,5\nB,1,,,,6\nC,x,,,,7",
        "genres": "genre_id,game_id,genre\n1,1,X\n2,2,Y\n3,1",
        "samples": "game_id,hour,date,playercount\n1,0,2024-12-16,5\n1,24,2024-12-16,6\n1,1,soon,7",
    }
    for name, text in csv_by_table.items():
        (tmp_path / name).write_text(text)
    assert sorted_rows(restore_store(store, str(tmp_path)), "table_name", "reason") == [
        ("games", "repeated_key"),
        ("games", "unreadable"),
        ("genres", "orphan"),
        ("genres", "unreadable"),
        *[("samples", "unreadable")] * 2,
    ]
    assert read_store_rows(store) == [
        [game(1, "A", price="5.00")],
        [(1, 1, "X")],
        [sample(1, 0, 5)],
    ]
