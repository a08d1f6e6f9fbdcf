"""Build small input tables. All games, studios and responses in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

MONDAY = date(2024, 12, 16)
MIDNIGHT = datetime(2024, 12, 16, tzinfo=timezone.utc)

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
RESPONSE_SCHEMA = dict(
    seq=LONG, appid=LONG, fetched_at=TIME, landed_at=TIME, status=INT, body=TEXT
)
TABLE_SCHEMAS = {
    "raw_counts": RESPONSE_SCHEMA,
    "raw_details": RESPONSE_SCHEMA,
    "game_information": dict(
        game_id=LONG,
        game_name=TEXT,
        developer=TEXT,
        publisher=TEXT,
        release_date=pa.date32(),
        price=pa.decimal128(6, 2),
    ),
    "game_genres": dict(genre_id=LONG, game_id=LONG, genre=TEXT),
    "player_samples": dict(
        game_id=LONG, sample_date=pa.date32(), sample_hour=INT, player_count=INT
    ),
    "tracked_apps": dict(entry_id=LONG, appid=LONG, description=TEXT),
    "list_files": dict(file_id=LONG, csv_text=TEXT),
    "dashboard_selections": dict(
        selection_id=LONG, picked_names=pa.list_(TEXT), picked_genres=pa.list_(TEXT)
    ),
}


def make_arrow_table(name: str, rows) -> pa.Table:
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows=()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, preserving their order."""
    table = df.select(*columns or "*").toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(x is None, x) for x in row]
    )


def timestamp_at(hours: float = 0, minutes: float = 0) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on ``MONDAY``."""
    return MIDNIGHT + timedelta(hours=hours, minutes=minutes)


def day(number: int) -> date:
    return MONDAY + timedelta(days=number)


def game(
    game_id, name=None, developer="", publisher="", released=None, price="0.00"
) -> tuple:
    return game_id, name, developer, publisher, released, Decimal(price)


def sample(game_id: int, hour_offset: int, player_count: int) -> tuple:
    """Build a ``player_samples`` row ``hour_offset`` hours after the start of ``MONDAY``."""
    return game_id, day(hour_offset // 24), hour_offset % 24, player_count


def response(
    seq, appid, body, fetched_at=MIDNIGHT, landed_at=None, status=200
) -> tuple:
    return seq, appid, fetched_at, landed_at or fetched_at, status, body


def count_body(player_count) -> str:
    return json.dumps(
        {"response": {"player_count": player_count, "result": 1}}, separators=(",", ":")
    )


def details_body(appid: int, genres=None, cents=None, **data) -> str:
    if genres is not None:
        data["genres"] = [{"description": genre} for genre in genres]
    if cents is not None:
        data["price_overview"] = {"final": cents}
    return json.dumps({appid: {"success": True, "data": {"type": "game", **data}}})


def count(
    seq, appid, player_count, fetched_at=MIDNIGHT, landed_at=None, status=200
) -> tuple:
    return response(seq, appid, count_body(player_count), fetched_at, landed_at, status)


def details(
    seq, appid, fetched_at=MIDNIGHT, landed_at=None, status=200, **data
) -> tuple:
    return response(
        seq, appid, details_body(appid, **data), fetched_at, landed_at, status
    )
