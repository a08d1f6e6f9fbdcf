"""Tests for column expressions."""

import hashlib
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from playtally.functions import catalogue, clock
from playtally.functions.numbers import earliest_peak_hour, divide_and_round
from tests.tables import collect_rows


def assert_maps_to_expected(spark, data_type: str, function, cases: dict) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    results = [
        result for (result,) in collect_rows(input_df.select(function(F.col("value"))))
    ]
    assert dict(zip(cases, results)) == cases


def test_release_date(spark):
    valid_dates = ["9 Jul, 2013", "09 Jul, 2013", "9 JUL, 2013", "  9   jul,  2013 "]
    invalid_dates = [
        *(
            "Aug 21, 2012",
            "9 July, 2013",
            "9 Jul., 2013",
            "9 Jul 2013",
            "9 Jul,2013",
            "9 Jul, 13",
        ),
        *("31 Feb, 2020", "29 Feb, 2021", "0 Jul, 2013", "9 Xyz, 2013", "9 Jul, 0000"),
        *("9 Jul, 2013\n", "109 Jul, 2013", "Q1 2025", "Coming soon", "", None),
    ]
    cases = {
        "29 Feb, 2020": date(2020, 2, 29),
        **dict.fromkeys(valid_dates, date(2013, 7, 9)),
        **dict.fromkeys(invalid_dates),
    }
    assert_maps_to_expected(spark, "string", catalogue.release_date, cases)


def test_price(spark):
    valid_prices = {"5999": "59.99", None: "0.00", "999999": "9999.99", "-1": "-0.01"}
    cases = {cents: Decimal(price) for cents, price in valid_prices.items()}
    cases |= dict.fromkeys(["1000000", "-1000000", "9" * 40, "free"])
    assert_maps_to_expected(spark, "string", catalogue.price, cases)


def test_app_id(spark):
    cases = {"730": 730, " 007 ": 7, str(2**63 - 1): 2**63 - 1, "0" * 30 + "5": 5}
    cases |= dict.fromkeys(
        [str(2**63), "-5", "+5", "5.0", "5x", "\t5", "5\n", "٥", "", None]
    )
    assert_maps_to_expected(spark, "string", catalogue.app_id, cases)


def test_genre_key_is_full_sha256_modulo_one_billion(spark):
    pairs = [(n, genre) for n in range(-3, 300) for genre in ("Action", "", "パズル")]
    keys_df = spark.createDataFrame(pairs).select(catalogue.genre_key("_1", "_2"))
    digests = (hashlib.sha256(f"{n}:{genre}".encode()).digest() for n, genre in pairs)
    assert collect_rows(keys_df) == [
        (int.from_bytes(digest, "big") % 10**9,) for digest in digests
    ]


def test_epoch_hours_at_boundaries_and_before_1970(harsh):
    cases = {
        datetime(1970, 1, 1, 1, tzinfo=timezone.utc): [1, 1],
        datetime(1970, 1, 1, 1, 0, 0, 1, tzinfo=timezone.utc): [1, 2],
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc): [-1, 0],
    }

    def floor_and_ceil_hour(timestamp):
        return F.array(clock.to_epoch_hour(timestamp), clock.ceil_epoch_hour(timestamp))

    assert_maps_to_expected(harsh, "timestamp", floor_and_ceil_hour, cases)
    assert_maps_to_expected(
        harsh, "bigint", clock.date_of, {-1: date(1969, 12, 31), 24: date(1970, 1, 2)}
    )
    assert_maps_to_expected(harsh, "bigint", clock.hour_of_day, {-1: 23, 24: 0})


def test_weekdays(spark):
    sunday = date(2024, 12, 15)
    monday = date(2024, 12, 16)
    assert_maps_to_expected(spark, "date", clock.weekday_number, {sunday: 0, monday: 1})
    assert_maps_to_expected(
        spark, "date", clock.weekday_position, {sunday: 7, monday: 1}
    )
    assert_maps_to_expected(
        spark, "int", clock.weekday_name, {7: "Sunday", 1: "Monday"}
    )


def test_divide_and_round_rounds_half_away_from_zero_without_float_error(spark):
    fractions_df = spark.createDataFrame([(201, 200), (-201, 200), (2**62 + 1, 8)])
    assert collect_rows(fractions_df.select(divide_and_round("_1", "_2", 2))) == [
        (Decimal("1.01"),),
        (Decimal("-1.01"),),
        (Decimal(2**59) + Decimal("0.13"),),
    ]


def test_earliest_peak_hour_with_extreme_counts(spark):
    df = spark.createDataFrame(
        [(-9, 2**31 - 2), (70_000_000, 2**31 - 1), (500_000, 2**31 - 1)]
    )
    assert collect_rows(df.select(earliest_peak_hour(F.col("_1"), F.col("_2")))) == [
        (500_000,)
    ]
