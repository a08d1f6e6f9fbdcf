"""Export and restore a store as CSV files, for backups or to import single-machine history."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playtally import folders
from playtally.maintenance.rollup import ROLLED_UP, Rollup
from playtally.operators.joins import find_hot_keys, skew_join
from playtally.runtime import portioned, staging, run_concurrently
from playtally.sources.tracked_list import CSV_DIALECT
from playtally.store import Store, Table
from playtally.store.table import distinct_dates, new_label, publish

# ``nullValue`` is an unused sentinel, so an empty field reads as null and "" as an empty string.
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "nullValue": "\0no value\0",
    "columnNameOfCorruptRecord": "malformed",
}


class CsvLayout(NamedTuple):
    """A table's CSV layout: the column-to-header mapping and the nullable columns."""

    headers: dict[str, str]
    optional: tuple[str, ...] = ()


CSV_LAYOUTS = {
    "games": CsvLayout(
        {
            "game_id": "game_id",
            "game_name": "name",
            "developer": "developer",
            "publisher": "publisher",
            "release_date": "release_date",
            "price": "price",
        },
        optional=("game_name", "developer", "publisher", "release_date"),
    ),
    "genres": CsvLayout(
        {"genre_id": "genre_id", "game_id": "game_id", "genre": "genre"}, ("genre",)
    ),
    "samples": CsvLayout(
        {
            "game_id": "game_id",
            "sample_hour": "hour",
            "sample_date": "date",
            "player_count": "playercount",
        },
    ),
}

# The rollup summary tables use their column names as CSV headers.
OLD_DAYS = "old_sample_days"
OLD_HOURS = "old_sample_hours"


def export_store(store: Store, folder: str) -> None:
    """Export games, genres, samples and any rollup summaries as folders of UTF-8 CSV files.

    Tables are read in the reverse of ingest's write order to preserve referential integrity: every
    exported sample has its game, and every game its genres. Samples stay in the store's time zone.
    """
    samples = store.samples.snapshot()
    rollup = Rollup(store)
    tables = {"samples": samples.read()}
    if rollup.days.versions():
        tables[OLD_DAYS], tables[OLD_HOURS] = rollup.summaries(samples)
    tables |= {"games": store.games.read(), "genres": store.genres.read()}

    def export_table(name: str) -> None:
        layout = _get_csv_layout(name, tables[name].columns)
        df = tables[name].select(*layout.headers).toDF(*layout.headers.values())
        df.write.options(**CSV_DIALECT, lineSep="\n").csv(f"{folder}/{name}")

    run_concurrently(store.spark, *(partial(export_table, name) for name in tables))


def restore_store(store: Store, folder: str, zone: str | None = None) -> DataFrame:
    """Insert exported rows whose keys are not in ``store``. ``zone`` is the samples' time zone.

    Returns the rejected records, which are also saved as ``last_restore_rejects``. Their ``reason``
    is ``unreadable``, ``repeated_key`` for duplicates after a key's first record, ``orphan``,
    ``rolled_up`` for a sample whose date is already rolled up, or ``month_taken`` for a summary
    that might double-count samples already in ``store``.
    """
    spark = store.spark
    label = new_label()
    rollup = Rollup(store)
    store.create()
    store.clock(zone)
    tables = {name: getattr(store, name) for name in CSV_LAYOUTS}
    if folders.exists(spark, f"{folder}/{OLD_DAYS}"):
        tables |= {OLD_DAYS: rollup.days, OLD_HOURS: rollup.month_hours}
    with staging(spark) as stage:

        def load_and_validate(name: str) -> DataFrame:
            table = tables[name]
            records = stage(
                _records(
                    table, _get_csv_layout(name, table.schema.names), f"{folder}/{name}"
                )
            )
            return _flag_duplicates(records, table.key, stage)

        validated = dict(
            zip(
                tables,
                run_concurrently(
                    spark, *(partial(load_and_validate, name) for name in tables)
                ),
            )
        )
        is_valid = F.col("reason").isNull()
        known_games = store.games.read().unionByName(
            validated["games"].where(is_valid), True
        )
        for name in tables.keys() - {"games"}:
            validated[name] = _flag_orphans(validated[name], known_games, stage)

        store.genres.append_new(validated["genres"].where(is_valid), label)
        fill_values = dict.fromkeys(("developer", "publisher"), "")
        store.games.append_new(
            validated["games"].where(is_valid).fillna(fill_values), label
        )
        if OLD_DAYS in tables:
            validated |= _restore_summaries(rollup, validated, label)

        dates = distinct_dates(validated["samples"].where(is_valid), "sample_date")
        rollup_reason = F.when(
            F.col("sample_date").isin(rollup.closed(dates)), ROLLED_UP
        )
        validated["samples"] = validated["samples"].withColumn(
            "reason", F.coalesce("reason", rollup_reason)
        )
        store.samples.append_new(validated["samples"].where(is_valid), label, dates)
        rejects = [
            df.where(~is_valid).select(
                F.lit(name).alias("table_name"), "record", "reason"
            )
            for name, df in validated.items()
        ]
        return publish(
            reduce(DataFrame.union, rejects), store.path("last_restore_rejects")
        )


def _get_csv_layout(name: str, columns: list[str]) -> CsvLayout:
    return CSV_LAYOUTS.get(name) or CsvLayout({column: column for column in columns})


def _restore_summaries(
    rollup: Rollup, validated: dict[str, DataFrame], label: str
) -> dict[str, DataFrame]:
    """Restore summaries of non-conflicting months and return records with final reject reasons.

    A month's hourly summaries cannot be split by date, so each month is all-or-nothing. Daily
    summaries are written last, so retrying an interrupted restore does not cause a conflict.
    """
    is_valid, results = F.col("reason").isNull(), {}
    conflicting_months = rollup.taken_months(
        distinct_dates(validated[OLD_DAYS].where(is_valid), "sample_date")
    )
    for name, table in ((OLD_HOURS, rollup.month_hours), (OLD_DAYS, rollup.days)):
        conflict_reason = F.when(
            F.trunc(table.by_date, "month").isin(conflicting_months), "month_taken"
        )
        new_rows = (
            validated[name].where(is_valid).join(table.read(), table.key, "left_anti")
        )
        new_rows = new_rows.withColumn("reason", conflict_reason)
        valid_rows = new_rows.where(is_valid)
        table.append_new(valid_rows, label, distinct_dates(valid_rows, table.by_date))
        results[name] = validated[name].where(~is_valid).unionByName(new_rows)
    return results


def _records(table: Table, layout: CsvLayout, path: str) -> DataFrame:
    """Read typed records with their source position (``place``) and, if invalid, raw ``text``."""
    # Only tables with free text need multiline parsing; other files stay splittable.
    options = {**CSV_READ_OPTIONS, "multiLine": bool(layout.optional)}
    header = table.spark.read.csv(path, **options).columns
    if missing := [name for name in layout.headers.values() if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing}; its header is {header}")
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, "malformed")]
    )
    raw_df = table.spark.read.csv(path, schema, enforceSchema=False, **options)

    typed_cols = {}
    is_invalid = F.col("malformed").isNotNull()
    for column, name in layout.headers.items():
        typed_cols[column] = F.col(name).try_cast(table.schema[column].dataType)
        is_allowed_null = F.col(name).isNull() & F.lit(column in layout.optional)
        is_invalid |= typed_cols[column].isNull() & ~is_allowed_null
    if "sample_hour" in typed_cols:
        is_invalid |= ~typed_cols["sample_hour"].between(0, 23)
    return raw_df.select(
        *(value.alias(column) for column, value in typed_cols.items()),
        F.struct(F.input_file_name(), F.monotonically_increasing_id()).alias("place"),
        F.when(is_invalid, F.coalesce("malformed", F.to_json(F.struct(*header)))).alias(
            "text"
        ),
    )


def _flag_duplicates(
    records: DataFrame, key_cols: list[str], stage: Callable
) -> DataFrame:
    """Add ``record`` and ``reason`` columns. Only duplicate keys (normally none) are joined."""
    keyed = records.withColumn("key", F.concat_ws(" ", *key_cols))
    readable = keyed.where(F.col("text").isNull())
    key_counts = portioned(readable, "key", size=records.count()).groupBy("key")
    key_counts = key_counts.agg(
        F.count("*").alias("count"), F.min("place").alias("first")
    )
    duplicate_keys = stage(key_counts.where(F.col("count") > 1))
    reason = F.when(F.col("text").isNotNull(), "unreadable")
    reason = reason.when(F.col("place") != F.col("first"), "repeated_key")
    data_cols = records.drop("place", "text").columns
    record = F.coalesce("text", F.to_json(F.struct(*data_cols))).alias("record")
    joined = skew_join(
        keyed, duplicate_keys, "key", find_hot_keys(duplicate_keys, "key")
    )
    return joined.select(*data_cols, record, reason.alias("reason"))


def _flag_orphans(df: DataFrame, games: DataFrame, stage: Callable) -> DataFrame:
    """Flag rows of unknown games as orphans. Only unknown game ids (normally none) are joined."""
    orphan_keys = stage(
        df.groupBy("game_id").count().join(games, "game_id", "left_anti")
    )
    joined = skew_join(
        df, orphan_keys, "game_id", find_hot_keys(orphan_keys, "game_id")
    )
    return joined.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("count") > 0, "orphan"))
    )
