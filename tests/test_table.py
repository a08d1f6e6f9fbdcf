"""Tests for atomic writes to plain Parquet tables."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from playtally import folders
from playtally.store import Store, Table
from playtally.store.table import APPEND, REPLACE_DATES, ConcurrentWriteError, Version
from tests.stopping import meanwhile
from tests.tables import day, make_df, game, sample, sorted_rows


def samples(spark, *rows):
    return make_df(spark, "player_samples", rows)


def test_unwritten_table_is_empty(store):
    assert store.samples.read().dtypes == make_df(store.spark, "player_samples").dtypes
    assert store.samples.read().isEmpty() and store.samples.files().isEmpty()


def test_create_is_idempotent_and_validates_schema(spark, store):
    store.create()
    store.games.append(make_df(spark, "game_information", [game(1, "A")]))
    Store(spark, store.folder).create()
    assert sorted_rows(store.games.read()) == [game(1, "A")]
    with pytest.raises(ValueError, match="another schema"):
        Table(spark, store.games.path, "game_id int").create()


def test_columns_are_matched_by_name(spark, store):
    df = samples(spark, sample(1, 30, 7))
    store.samples.append(df.select(*reversed(df.columns), F.lit(0).alias("extra")))
    assert sorted_rows(store.samples.read()) == [sample(1, 30, 7)]


def test_read_returns_snapshot_unaffected_by_later_writes(spark, store):
    store.samples.append(samples(spark, sample(1, 0, 1)))
    snapshot_df = store.samples.read()
    store.samples.replace(snapshot_df.withColumn("player_count", F.lit(2)))
    store.samples.append(samples(spark, sample(2, 0, 3)), "last")
    assert sorted_rows(snapshot_df) == [sample(1, 0, 1)]
    assert sorted_rows(store.samples.read()) == [sample(1, 0, 2), sample(2, 0, 3)]
    assert sorted_rows(store.samples.read(without="last")) == [sample(1, 0, 2)]
    assert sorted_rows(store.samples.written_by("last")) == [sample(2, 0, 3)]


def test_append_new_skips_existing_keys(spark, store):
    store.samples.append(samples(spark, sample(1, 0, 1)))
    store.samples.append_new(
        samples(spark, sample(1, 0, 9), sample(1, 1, 9)), "again", [day(0)]
    )
    assert sorted_rows(store.samples.read()) == [sample(1, 0, 1), sample(1, 1, 9)]


def test_replace_dates_supersedes_partitions_without_deleting_files(spark, store):
    table = store.samples
    table.append(samples(spark, sample(1, 0, 1), sample(1, 24, 2), sample(2, 25, 3)))
    untouched_files = table.read([day(0)]).inputFiles()
    table.replace_dates(samples(spark, sample(3, 24, 4), sample(3, 48, 5)))
    assert sorted_rows(table.read(), "player_count") == [(1,), (4,), (5,)]
    assert (
        table.read([day(0)]).inputFiles() == untouched_files
        and len(untouched_files) == 1
    )
    (superseded_folder,) = table.superseded_folders()
    assert (
        superseded_folder.endswith(f"={day(1)}")
        and Path(superseded_folder.removeprefix("file:")).exists()
    )


def test_merge_is_idempotent_per_label_and_can_empty_a_partition(spark, store):
    def aggregate_into_tuesday(df):
        total = F.sum("player_count").alias("player_count")
        return df.groupBy("game_id", "sample_hour").agg(
            total, F.lit(day(1)).alias("sample_date")
        )

    store.samples.append(samples(spark, sample(1, 0, 1), sample(1, 48, 100)))
    for _ in range(2):
        store.samples.merge(
            samples(spark, sample(1, 24, 2)),
            aggregate_into_tuesday,
            "x",
            [day(0), day(1)],
        )
    assert sorted_rows(store.samples.read()) == [sample(1, 24, 3), sample(1, 48, 100)]


@pytest.mark.parametrize("write", [Table.append, Table.replace, Table.replace_dates])
def test_write_without_success_marker_is_ignored(spark, store, write):
    store.samples.append(samples(spark, sample(1, 0, 1)))
    write(store.samples, samples(spark, sample(2, 0, 2)), "stopped")
    (success_marker,) = Path(store.samples.path).glob("*-stopped/_SUCCESS")
    success_marker.unlink()
    assert sorted_rows(store.samples.read()) == [sample(1, 0, 1)]

    write(store.samples, samples(spark, sample(2, 0, 2)), "stopped")
    assert sorted_rows(store.samples.read().where("game_id = 2")) == [sample(2, 0, 2)]


def test_failed_replace_leaves_table_unchanged(spark, store):
    store.games.append(make_df(spark, "game_information", [game(1, "A")]))
    with pytest.raises(Exception, match="lost"):
        store.games.replace(
            store.games.read().withColumn("game_name", F.raise_error("lost"))
        )
    assert sorted_rows(store.games.read()) == [game(1, "A")]


def test_label_with_path_traversal_is_rejected(spark, store):
    with pytest.raises(ValueError, match="label"):
        store.samples.append(samples(spark), "../elsewhere")


def test_load_rejects_previously_written_table(spark, store):
    store.load(samples=samples(spark, sample(1, 0, 1)))
    with pytest.raises(ValueError, match="unused"):
        store.load(samples=samples(spark, sample(1, 0, 1)))


@pytest.mark.parametrize("write", [Table.replace, Table.replace_dates])
def test_replace_does_not_supersede_earlier_append_that_commits_later(
    spark, store, write
):
    store.samples.append(samples(spark, sample(1, 0, 1)))
    store.samples.append(samples(spark, sample(2, 0, 2)), "slow")
    (success_marker,) = Path(store.samples.path).glob("*-slow/_SUCCESS")
    success_marker.unlink()
    write(store.samples, samples(spark, sample(3, 0, 3)))
    assert not any("slow" in folder for folder in store.samples.superseded_folders())
    success_marker.touch()
    assert sorted_rows(store.samples.read()) == [sample(2, 0, 2), sample(3, 0, 3)]
    assert len(store.samples.superseded_folders()) == 1


def test_merge_fails_cleanly_on_concurrent_write(spark, store):
    table = store.samples
    concurrent_df = samples(spark, sample(1, 0, 1))
    with meanwhile(table, lambda: table.append(concurrent_df)), pytest.raises(
        ConcurrentWriteError
    ):
        table.merge(samples(spark, sample(2, 0, 2)), lambda df: df, "merge")
    assert sorted_rows(table.read()) == [sample(1, 0, 1)] and not table.has("merge")


def test_concurrent_writers_never_insert_duplicate_keys(spark, store):
    table = store.samples
    incoming_df = samples(spark, sample(1, 0, 2), sample(2, 0, 2))
    with meanwhile(
        table, lambda: table.append_new(samples(spark, sample(1, 0, 1)), "other")
    ):
        with pytest.raises(ConcurrentWriteError):
            table.append_new(incoming_df, "own", [day(0)])
    assert sorted_rows(table.read()) == [sample(1, 0, 1)]

    def append_other_key_and_compact() -> None:
        table.append_new(samples(spark, sample(3, 0, 3)), "harmless")
        table.replace_dates(table.read(), keep_appends=True)

    for _ in range(2):
        with meanwhile(table, append_other_key_and_compact):
            table.append_new(incoming_df, "own", [day(0)])
    assert sorted_rows(table.read()) == [sample(n, 0, n) for n in (1, 2, 3)]


def test_append_rejects_rows_outside_declared_dates(spark, store):
    with pytest.raises(ValueError, match="promised"):
        store.samples.append(samples(spark, sample(1, 24, 1)), dates=[day(0)])
    assert store.samples.read().isEmpty()


def test_read_prunes_file_listing_by_date_after_year_of_hourly_writes(spark, store):
    table, version_number = store.samples, 0
    for partition_date in map(day, range(-365, 0)):
        for mode in [*[APPEND] * 24, REPLACE_DATES]:
            version_number += 1
            folder = Path(
                table.path,
                Version(
                    version_number, mode, "x", f"{partition_date}_{partition_date}"
                ).folder,
            )
            (folder / f"sample_date={partition_date}").mkdir(parents=True)
            (folder / "_SUCCESS").touch()
    table.append_new(samples(spark, sample(1, -1, 5)), "late", [day(-1)])

    with mock.patch.object(folders, "matching", wraps=folders.matching) as listing_spy:
        result_df = table.read([day(-1)])
    assert [call.args[1].count("version=") for call in listing_spy.call_args_list] == [
        1,
        26,
    ]
    assert sorted_rows(result_df) == [sample(1, -1, 5)]
