"""Tests for batch ingest: deduplication, rejected records, idempotency and failure recovery."""

from datetime import date, datetime, timedelta, timezone

import pytest

from playtally.ingest.batch import ingest
from playtally.quality.constraints import audit_constraints
from playtally.sources.dataset import Dataset
from playtally.store import Store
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


def run(store: Store, details_rows=(), count_rows=(), **options) -> str:
    raw_dfs = (
        make_df(store.spark, "raw_counts", rows) for rows in (details_rows, count_rows)
    )
    return ingest(store, *raw_dfs, **options)


def read_store_rows(store: Store) -> list[list[tuple]]:
    tables = (store.games, store.genres, store.samples, store.rejects)
    return [sorted_rows(table.read()) for table in tables]


def test_first_valid_response_is_kept_and_never_overwritten(store):
    run(
        store,
        [
            details(1, 1, timestamp_at(2), name="Later", genres=["Z"]),
            details(2, 1, timestamp_at(0), name="Failed", status=500),
            details(
                3,
                1,
                timestamp_at(1),
                name="First",
                cents=999,
                genres=["X", None, "Y", "X"],
            ),
        ],
        [
            count(1, 1, 99, timestamp_at(9, 40)),
            count(2, 1, 0, timestamp_at(9, 5)),
            count(3, 1, 77, timestamp_at(10), status=429),
            count(4, 1, 20, timestamp_at(10, 59)),
            count(5, 2, 30, timestamp_at(9)),
        ],
    )
    run(
        store,
        [details(4, 1, timestamp_at(-5), name="Earlier", genres=["W"])],
        [count(6, 1, 55, timestamp_at(9)), count(7, 1, 8, timestamp_at(8))],
    )
    assert sorted_rows(store.games.read()) == [game(1, "First", price="9.99")]
    assert sorted_rows(store.genres.read(), "genre") == [("X",), ("Y",)]
    samples = sorted_rows(store.samples.read())
    assert samples == [sample(1, 8, 8), sample(1, 9, 0), sample(1, 10, 20)]
    assert sorted_rows(
        store.rejects.read(), "origin", "seq", "reason", "status", "body"
    ) == [
        ("counts", 3, "fetch_failed", 429, count(3, 1, 77)[-1]),
        ("counts", 5, "unknown_game", 200, count(5, 2, 30)[-1]),
        ("details", 2, "fetch_failed", 500, details(2, 1, name="Failed")[-1]),
    ]


def test_genre_key_collision_keeps_the_earlier_games_genre(store):
    run(
        store,
        [
            details(1, 58738, timestamp_at(1), genres=["Action"]),
            details(2, 71248, genres=["Action"]),
        ],
    )
    assert sorted_rows(store.genres.read()) == [(103277221, 71248, "Action")]
    assert store.games.read().count() == 2


def test_time_zone_option_buckets_samples_by_local_hour(store):
    start_time = datetime(2024, 10, 26, 23, 0, 5, tzinfo=timezone.utc)
    counts = [count(n, 1, 10 + n, start_time + timedelta(hours=n)) for n in range(3)]
    for batch in (counts, counts[:1]):
        run(store, [details(1, 1)], batch, zone="Europe/Stockholm")
    sunday = date(2024, 10, 27)
    assert sorted_rows(store.samples.read()) == [(1, sunday, 1, 10), (1, sunday, 2, 11)]


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir) -> Store:
    dataset = Dataset(spark, awkward_dir)
    store = Store.working_copy(spark)
    ingest(store, dataset.details, dataset.counts)
    return store


def test_ingest_is_idempotent_and_satisfies_key_constraints(
    spark, awkward_dir, unbroken
):
    rows_before = read_store_rows(unbroken)
    dataset = Dataset(spark, awkward_dir)
    ingest(unbroken, dataset.details, dataset.counts)
    assert read_store_rows(unbroken) == rows_before and all(rows_before)
    audit_df = audit_constraints(
        unbroken.games.read(), unbroken.genres.read(), unbroken.samples.read()
    )
    assert sorted_rows(audit_df, "bad_rows") == [(0,)] * 5


@pytest.mark.parametrize("table", ["genres", "games", "samples", "rejects"])
def test_rerun_completes_an_interrupted_ingest(
    spark, awkward_dir, unbroken, store, table
):
    dataset = Dataset(spark, awkward_dir)
    with stop_before_writing(getattr(store, table)), pytest.raises(Stopped):
        ingest(store, dataset.details, dataset.counts)
    ingest(Store(spark, store.folder), dataset.details, dataset.counts)
    assert read_store_rows(store) == read_store_rows(unbroken)
