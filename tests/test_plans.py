"""Tests for the end-to-end jobs."""

import time
from datetime import timedelta
from pathlib import Path

import pytest

from playtally.definitions import get_definition_sql
from playtally.ingest.responses import union_with_origin
from playtally.plans.catch_up import catch_up, run_log
from playtally.plans.dashboard import combine_chart_points, publish_reports
from playtally.plans.list_cleaning import clean_list
from playtally.plans.polling import Poller, poll_log, summarize_polling
from playtally.plans.recheck import recheck_details
from playtally.plans.tracked_run import run_tracked_list
from playtally.sources import services
from playtally.sources.dataset import Dataset
from playtally.sources.transport import Reply
from playtally.streaming.feeds import PriceChanges
from tests.awkward_data import START
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.stopping import Stopped, stop_before_writing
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


def make_replay_services(
    spark, details_rows, count_rows
) -> tuple[services.Service, ...]:
    return (
        services.details_service("").replaying(
            make_df(spark, "raw_details", details_rows)
        ),
        services.count_service("", "made-up key").replaying(
            make_df(spark, "raw_counts", count_rows)
        ),
    )


def write_list(tmp_path, *appids) -> str:
    (tmp_path / "list.csv").write_text("\n".join(["appid", *map(str, appids)]))
    return str(tmp_path / "list.csv")


def test_resumed_run_reports_every_appid(spark, store, tmp_path):
    store.load(
        games=make_df(spark, "game_information", [game(1), game(2), game(3)]),
        samples=make_df(spark, "player_samples", [sample(2, 0, 5)]),
    )
    api_services = make_replay_services(
        spark,
        [
            details(1, 1, status=500),
            details(2, 4, genres=["X"]),
            details(3, 5, cents=10**6),
        ],
        [
            count(1, 1, 10),
            count(2, 2, 20),
            count(3, 3, "n/a"),
            count(4, 4, 0),
            count(5, 5, 50),
        ],
    )
    run_args = (
        spark,
        write_list(tmp_path, 1, 2, 3, 4, 4, 5, 6, "tbd"),
        store.folder,
        *api_services,
    )
    with stop_before_writing(store.samples), pytest.raises(Stopped):
        run_tracked_list(*run_args, run="monday")

    null_sample = (None, None, None)
    assert sorted_rows(run_tracked_list(*run_args, run="monday")) == [
        (1, "known", "added", day(0), 0, 10, "fetch_failed", None),
        (2, "known", "slot_taken", *null_sample, "fetch_failed", None),
        (3, "known", "failed", *null_sample, "fetch_failed", "no_count"),
        (4, "added", "added", day(0), 0, 0, None, None),
        (5, "failed", "unknown_game", *null_sample, "out_of_range", "unknown_game"),
        (6, "failed", "unknown_game", *null_sample, "fetch_failed", "fetch_failed"),
    ]
    assert sorted_rows(store.genres.read(), "game_id", "genre") == [(4, "X")]
    assert store.landing.read().count() == 6 + 6
    assert sorted_rows(store.table("bad_list_entries", "appid_text string").read()) == [
        ("tbd",)
    ]


def test_poll_uses_current_list_and_can_skip_stored_details(spark, store, tmp_path):
    for hour, appids in [(0, [1]), (0, [1]), (1, [1, 2, 3])]:
        count_rows = [
            count(0, appid, 10 * appid + hour, timestamp_at(hour)) for appid in (1, 2)
        ]
        api_services = make_replay_services(
            spark, [details(0, 1), details(0, 2)], count_rows
        )
        Poller(
            store,
            write_list(tmp_path, *appids),
            *api_services,
            skip_stored_details=True,
        ).poll(hour)
    assert sorted_rows(store.samples.read(), "player_count") == [(10,), (11,), (21,)]
    summary = sorted_rows(summarize_polling(store))
    assert summary == [(1, 1, 2, 0, 2), (2, 1, 1, 0, 1), (3, 1, 1, 2, 0)]


def test_running_poller_detects_price_change_and_logs_missed_polls(
    spark, store, tmp_path
):
    price_file = tmp_path / "cents"
    clock_times = [0, 0, 7300, 7300, 7300, 7400]

    def fake_clock() -> float:
        """Simulate a first poll that takes two hours, during which the price is halved."""
        price_file.write_text("500" if clock_times[0] else "1000")
        return clock_times.pop(0) if len(clock_times) > 1 else clock_times[0]

    def transport(request):
        body_template = '{"1":{"success":true,"data":{"price_overview":{"final":%s}}}}'
        return Reply(200, body_template % price_file.read_text())

    options = {"transport": transport, "requests_per_second": 100}
    api_services = services.details_service("", **options), services.count_service(
        "", "made-up", **options
    )
    poller = Poller(
        store,
        write_list(tmp_path, 1),
        *api_services,
        now=fake_clock,
        every="100 milliseconds",
    )
    query = poller.start()
    deadline = time.monotonic() + 180
    try:
        while not poller.has_polled(2) and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    log_rows = [row[1:] for row in sorted_rows(poll_log(store).read())]
    assert log_rows == [("overran", 7300), ("missed", None), ("done", 100)]
    feed = PriceChanges(store, store.games.read())
    feed.drain()
    assert sorted_rows(feed.result(), "old_price", "new_price") == [(10, 5)]


def test_poller_polls_immediately_then_waits(spark, store, tmp_path):
    api_services = make_replay_services(spark, [details(0, 1)], [count(0, 1, 7)])
    query = Poller(store, write_list(tmp_path, 1), *api_services).start()
    try:
        deadline = time.monotonic() + 120
        while not query.lastProgress and time.monotonic() < deadline:
            query.awaitTermination(1)
        assert query.isActive and query.lastProgress
    finally:
        query.stop()
    assert sorted_rows(store.samples.read()) == [sample(1, 0, 7)]


def test_incremental_and_interrupted_catch_up_produces_same_log(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    store = dataset.copy_of_store()

    def catch_up_until(hours: float):
        return catch_up(
            store, dataset.details, dataset.counts, START + timedelta(hours=hours)
        )

    assert max(sorted_rows(catch_up_until(2.9), "run_at")) == (
        START + timedelta(hours=2),
    )
    with stop_before_writing(run_log(store)), pytest.raises(Stopped):
        catch_up_until(20)
    reference_sql = get_definition_sql("hourly_runs_catch_up")
    num_active_runs = len(connect_duckdb(awkward_dir).sql(reference_sql))
    for _ in range(2):
        log_df = catch_up_until(1000).orderBy("run_at")
        assert_matches_sql(log_df.limit(num_active_runs), reference_sql, awkward_dir)
    idle_runs = sorted_rows(log_df)[num_active_runs:]
    assert idle_runs[-1][0] == START + timedelta(hours=1000) and not any(
        any(row[1:]) for row in idle_runs
    )
    samples_added = run_log(store).read().groupBy().sum("samples_added").first()[0]
    assert store.samples.read().count() == dataset.samples.count() + samples_added


def test_late_committed_response_is_processed_by_next_run(spark, store):
    def land_counts(*rows) -> None:
        store.land(
            union_with_origin(
                make_df(spark, "raw_details"), make_df(spark, "raw_counts", rows)
            )
        )

    store.load(games=make_df(spark, "game_information", [game(1), game(2)]))
    land_counts(count(1, 2, 20, timestamp_at(0, 50)))
    (success_marker,) = Path(store.landing.path).glob("version=*/_SUCCESS")
    success_marker.unlink()
    land_counts(
        count(2, 1, 10, timestamp_at(0, 40)), count(3, 1, 30, timestamp_at(2, 30))
    )
    catch_up(store, until=timestamp_at(1, 5))
    success_marker.touch()
    catch_up(store, until=timestamp_at(2, 5))
    log_rows = sorted_rows(
        catch_up(store, until=timestamp_at(4)), "run_at", "responses", "players_added"
    )
    assert log_rows == [
        (timestamp_at(1), 1, 10),
        (timestamp_at(2), 1, 20),
        (timestamp_at(3), 1, 30),
        (timestamp_at(4), 0, 0),
    ]


def test_recheck_always_refetches_and_leaves_games_unchanged(spark, store):
    stored_games = [game(1, "A", price="5.00"), game(2)]
    store.load(games=make_df(spark, "game_information", stored_games))
    details_rows = [
        details(1, 1, name="a", genres=["X"]),
        details(2, 2, genres=[None]),
        details(3, 3),
    ]
    service, _ = make_replay_services(spark, details_rows, [])
    entries_df = make_df(
        spark, "tracked_apps", [(n, n % 4 + 1, None) for n in range(6)]
    )
    for _ in range(2):
        assert sorted_rows(recheck_details(store, service, entries_df)) == [
            (1, "changed", ["game_name", "price", "genres"], 5, 0, None),
            (2, "unchanged", [], 0, 0, None),
            (3, "new", [], None, 0, None),
            (4, "failed", [], None, None, "fetch_failed"),
        ]
    assert (
        store.landing.read().count() == 8
        and sorted_rows(store.games.read()) == stored_games
    )


def test_clean_list_drops_only_invalid_duplicate_and_rejected_ids(spark, tmp_path):
    list_path = write_list(tmp_path, 4, "tbd", 4, 1, 2, 3)
    failed_details = [
        details(n, n, status=status) for n, status in [(1, 404), (3, 429), (4, 404)]
    ]
    input_dfs = (
        make_df(spark, "raw_details", failed_details),
        make_df(
            spark, "raw_counts", [count(1, 2, None), count(2, 3, 5, status=503)] * 2
        ),
        make_df(spark, "game_information", [game(4)]),
    )
    findings = sorted_rows(clean_list(list_path, *input_dfs, str(tmp_path / "out")))
    assert findings[0] == (1, 4, "ok", 1, 1) and findings[-1] == (6, 3, "ok", 2, 2)
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/dropped").drop("description")
    ) == [
        (2, "tbd", "bad_id"),
        (3, "4", "repeated"),
        (4, "1", "no_details"),
        (5, "2", "no_counts"),
    ]
    (cleaned_csv,) = tmp_path.glob("out/cleaned/*.csv")
    assert cleaned_csv.read_text() == "appid,description\n4,\n3,\n"


def test_refresh_overwrites_published_reports(spark, store):
    store.load(
        games=make_df(spark, "game_information", [game(1, "A")]),
        genres=make_df(spark, "game_genres", [(1, 1, "X")]),
        samples=make_df(spark, "player_samples", [sample(1, 0, 10)]),
    )
    initial_points = sorted_rows(combine_chart_points(publish_reports(store)))
    assert sorted_rows(combine_chart_points(publish_reports(store))) == initial_points

    store.samples.append(make_df(spark, "player_samples", [sample(1, 7 * 24, 30)]))
    assert sorted_rows(combine_chart_points(publish_reports(store)).dropna()) == [
        ("game", "A", 20),
        ("genre", "X", 40),
        ("hour", "0", 20),
        ("weekday", "Monday", 20),
    ]
