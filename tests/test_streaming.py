"""Tests for streaming jobs with late data, cross-batch duplicates and replayed batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playtally.ingest.responses import union_with_origin
from playtally.streaming.boards import GameDailyShare, LiveGameBoard
from playtally.streaming.feeds import PriceChanges, RecordAlerts
from playtally.streaming.ingest import StreamIngest
from playtally.streaming.job import StreamJob
from playtally.streaming.outages import OutageSessions
from playtally.streaming.replay import replay
from playtally.streaming.windows import (
    FirstSamplePerHour,
    GenreHourlyTotals,
    SlidingDayAverage,
)
from tests.stopping import Stopped, stop_before_writing
from tests.tables import (
    timestamp_at,
    count,
    details,
    make_df,
    game,
    sample,
    sorted_rows,
)


def land(job: StreamJob, count_rows=(), details_rows=()) -> None:
    response_dfs = (
        make_df(job.store.spark, "raw_counts", rows)
        for rows in (details_rows, count_rows)
    )
    job.store.land(union_with_origin(*response_dfs).coalesce(1))


def deliver(job: StreamJob, *rows) -> None:
    land(job, *rows)
    job.drain()


def deliver_with_failures(job: StreamJob, last_table, *rows) -> None:
    """Land the rows, fail the batch before and then after its last write, and retry to success."""
    land(job, *rows)
    with stop_before_writing(last_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.drain()

    def apply_then_fail(batch, label):
        type(job).apply(job, batch, label)
        raise Stopped

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.drain()
    del job.apply
    job.drain()


def test_ingest_rejects_count_that_lands_before_game_details(store):
    job = StreamIngest(store)
    count_rows = [
        count(1, 1, 10, timestamp_at(0)),
        count(2, 1, 11, timestamp_at(0, 30)),
        count(3, 1, 12, timestamp_at(0, 1), timestamp_at(5)),
    ]
    deliver_with_failures(
        job,
        store.samples,
        count_rows,
        [details(1, 1, timestamp_at(0, 30), genres=["X"])],
    )
    deliver(job, [count_rows[2], count(4, 1, 13, timestamp_at(-70), timestamp_at(6))])
    assert sorted_rows(store.samples.read()) == [sample(1, -70, 13), sample(1, 0, 11)]
    assert sorted_rows(store.rejects.read(), "seq", "reason") == [(1, "unknown_game")]
    assert store.games.read().count() == store.genres.read().count() == 1


def test_late_event_updates_its_hourly_window_in_running_query(store):
    job = FirstSamplePerHour(store)
    query = job.start(every="100 milliseconds")
    try:
        for rows in (
            [count(1, 1, 10, timestamp_at(0, 30)), count(2, 1, 20, timestamp_at(30))],
            [
                count(3, 1, 30, timestamp_at(0, 5), timestamp_at(900)),
                count(4, 1, 40, timestamp_at(0, 45), timestamp_at(900)),
            ],
        ):
            land(job, rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.result()) == [
        (1, timestamp_at(0), 3, 30),
        (1, timestamp_at(30), 2, 20),
    ]
    assert sorted_rows(job.firsts.read(), "seq") == [(1,), (2,), (3,)]


def test_genre_totals_deduplicate_by_game_and_hour(spark, store):
    store.load(
        genres=make_df(spark, "game_genres", [(1, 1, "X"), (2, 2, "X"), (3, 2, None)])
    )
    job = GenreHourlyTotals(store)
    deliver(job, [count(1, 1, 10, timestamp_at(0, 30))])
    second_batch = [
        count(1, 1, 10, timestamp_at(0, 30)),
        count(2, 1, 99),
        count(3, 2, 5),
        count(4, 3, 7),
    ]
    deliver_with_failures(job, job.totals, second_batch)
    assert sorted_rows(job.result()) == [("X", timestamp_at(0), 2, 15)]


def test_daily_share_counts_distinct_dates_per_game_name(spark, store):
    store.load(
        games=make_df(
            spark, "game_information", [game(1, "A"), game(2, "A"), game(3, "B")]
        )
    )
    job = GameDailyShare(store, make_df(spark, "player_samples", [sample(1, 0, 10)]))
    deliver(job, [count(1, 1, 999), count(2, 2, 20), count(3, 1, 10, timestamp_at(24))])
    second_batch = [
        count(3, 1, 10, timestamp_at(24)),
        count(4, 2, 20, timestamp_at(25)),
        count(5, 3, 10),
        count(6, 4, 1),
    ]
    deliver_with_failures(job, job.report, second_batch)
    assert sorted_rows(job.result()) == [("A", 60, 2, 30, 0.75), ("B", 10, 1, 10, 0.25)]


def test_out_of_order_count_updates_board_peak_but_not_latest_count(spark, store):
    job = LiveGameBoard(store, fold_after=2)
    deliver(job, [count(1, 1, 10, timestamp_at(5)), count(2, 2, 20, timestamp_at(5))])
    second_batch = [
        count(3, 1, 99, timestamp_at(1)),
        count(4, 1, 500, timestamp_at(6), status=503),
        count(5, 3, None),
    ]
    deliver_with_failures(job, job.board, second_batch)
    assert sorted_rows(
        job.result(make_df(spark, "game_information", [game(1, "A")]))
    ) == [
        (1, "A", 10, timestamp_at(5), 99, False),
        (2, None, 20, timestamp_at(5), 20, True),
        (3, None, None, None, None, False),
    ]


def test_sliding_windows_quarantine_events_over_one_day_late(store):
    job = SlidingDayAverage(store)
    first_event = count(1, 1, 10, timestamp_at(5))
    deliver(job, [first_event])
    second_batch = [
        first_event,
        count(2, 1, 30, timestamp_at(6), timestamp_at(30)),
        count(3, 1, 99, timestamp_at(6), timestamp_at(30, 0.001)),
    ]
    deliver_with_failures(job, job.windows, second_batch)
    assert sorted_rows(job.result()) == [
        (1, timestamp_at(-18), 1, 10, 10),
        *((1, timestamp_at(start), 2, 20, 30) for start in (-12, -6, 0)),
        (1, timestamp_at(6), 1, 30, 30),
    ]
    assert sorted_rows(job.too_late.read().drop("landed_on")) == second_batch[2:]


def test_very_late_failure_merges_outage_sessions_across_midnight(store):
    job = OutageSessions(store)
    event_times = [
        timestamp_at(-1, -30),
        timestamp_at(1, 30),
        timestamp_at(3, 0.001),
        timestamp_at(-200),
    ]
    failures = [
        count(seq, 1, 0, event_time, status=429)
        for seq, event_time in enumerate(event_times)
    ]
    deliver(job, failures, [details(0, 1, status=500)])
    deliver_with_failures(
        job,
        job.incidents,
        [failures[0], count(9, 1, 0, timestamp_at(0), timestamp_at(999), None)],
    )
    assert sorted_rows(job.result()) == [
        ("counts", 1, timestamp_at(-200), timestamp_at(-200), 1, 1),
        ("counts", 1, event_times[0], event_times[1], 3, 2),
        ("counts", 1, event_times[2], event_times[2], 1, 1),
        ("details", 1, timestamp_at(0), timestamp_at(0), 1, 0),
    ]


def test_each_record_high_emits_exactly_one_alert(spark, store):
    job = RecordAlerts(store, make_df(spark, "player_samples", [sample(1, -5, 10)]))
    deliver(job, [count(1, 1, 10), count(2, 2, 5), count(3, 1, 11)])
    second_batch = [
        count(3, 1, 11),
        count(4, 2, 7),
        count(5, 2, 6),
        count(6, 2, 7),
        count(7, 2, 8),
    ]
    deliver_with_failures(job, job.records, second_batch)
    alerts = sorted_rows(job.result(), "seq", "player_count", "previous_record")
    assert alerts == [(3, 11, 10), (4, 7, 5), (7, 8, 7)]


def test_price_changes_ignore_stale_details(spark, store):
    job = PriceChanges(
        store, make_df(spark, "game_information", [game(1, price="10.00")])
    )
    initial_rows = [
        details(1, 1, timestamp_at(5), cents=500),
        details(2, 2, timestamp_at(5), cents=100),
    ]
    deliver(job, [], initial_rows)
    new_rows = [
        details(3, 1, timestamp_at(4), cents=9900),
        details(4, 1, timestamp_at(5)),
    ]
    new_rows.append(details(5, 2, timestamp_at(6), cents=200))
    deliver_with_failures(job, job.prices, [], initial_rows + new_rows)
    changes = sorted_rows(job.result(), "seq", "old_price", "new_price")
    assert changes == [(1, 10, 5), (4, 5, 0), (5, 1, 2)]


def test_landing_write_is_ignored_until_committed(spark, store):
    job = FirstSamplePerHour(store)
    responses_df = make_df(spark, "raw_counts", [count(1, 1, 10)]).selectExpr(
        "*", "'counts' AS origin"
    )
    store.landing.append(
        responses_df.selectExpr("*", "0 AS entry_id", "date(landed_at) AS landing_date")
    )
    (success_marker,) = Path(store.landing.path).glob("version=*/_SUCCESS")
    success_marker.unlink()
    deliver(job, [count(2, 2, 20)])
    assert sorted_rows(job.result(), "seq") == [(2,)]
    success_marker.touch()
    job.drain()
    assert sorted_rows(job.result(), "seq") == [(1,), (2,)]


def test_single_drain_processes_backlog_in_order_in_bounded_batches(store):
    job = StreamIngest(store)
    land(job, [count(1, 1, 10, timestamp_at(0))])
    land(
        job,
        [count(2, 1, 20, timestamp_at(0, 30))],
        [details(1, 1, timestamp_at(0, 20))],
    )
    land(job, [count(3, 1, 30, timestamp_at(0, 10), timestamp_at(2))])
    job.drain(batch_bytes=1)
    assert len(store.samples.versions()) == 3
    assert sorted_rows(store.samples.read()) == [sample(1, 0, 20)]


def test_restarted_backfill_is_idempotent(spark, store):
    job = FirstSamplePerHour(store)
    rows = [count(seq, 1, seq, timestamp_at(seq)) for seq in range(20)]
    archive_df = union_with_origin(
        make_df(spark, "raw_details"), make_df(spark, "raw_counts", rows)
    )
    with stop_before_writing(job.firsts), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        replay(job, archive_df, "landed_at", deliveries=5)
    for _ in range(2):
        replay(job, archive_df, "landed_at", deliveries=5)
    assert sorted_rows(store.landing.read(), *archive_df.drop("origin").columns) == rows
    # Five batches wrote to the same date partition, but each hourly slot was written only once.
    assert len(job.firsts.versions()) == 5
    assert spark.read.parquet(job.firsts.path).count() == job.result().count() == 20
