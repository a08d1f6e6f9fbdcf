"""Tests for the chart reports, using seven samples with hand-calculated expected values."""

from decimal import Decimal

import pytest

from playtally.reports import charts, frames
from tests.tables import day, make_df, game, collect_rows


@pytest.fixture(scope="module")
def games(spark):
    names = ["Alpha", "Beta", "Alpha", None, "Idle"]
    return make_df(
        spark, "game_information", [game(n, name) for n, name in enumerate(names, 1)]
    )


@pytest.fixture(scope="module")
def genres(spark):
    genres_by_game = {
        1: ["Strategy", "RPG", "Action"],
        2: ["Action", None],
        4: ["Indie"],
        5: ["Puzzle"],
    }
    rows = [
        (10 * game_id + i, game_id, genre)
        for game_id in genres_by_game
        for i, genre in enumerate(genres_by_game[game_id])
    ]
    return make_df(spark, "game_genres", rows)


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (1, day(0), 10, 100),
        (1, day(0), 11, 200),
        (1, day(7), 10, 300),
        (2, day(0), 10, 50),
        (2, day(6), 11, 0),
        (3, day(1), 11, 60),
        (4, day(6), 10, 30),
    ]
    return make_df(spark, "player_samples", rows)


def test_hourly_profile_includes_games_with_null_names(games, samples):
    assert collect_rows(charts.hourly_profile(games, samples)) == [
        (10, 4, 120),
        (11, 3, 260 / 3),
    ]


@pytest.mark.parametrize(
    "names, expected",
    [
        (["Beta", "beta"], [(10, 1, 50), (11, 1, 0)]),
        ([None], [(10, 1, 30)]),
        ([None, "Beta"], [(10, 2, 40), (11, 1, 0)]),
        ([], []),
    ],
)
def test_hourly_profile_filters_by_game_name(games, samples, names, expected):
    assert collect_rows(charts.hourly_profile(games, samples, names)) == expected


def test_game_daily_share_groups_games_with_same_name(games, samples):
    assert collect_rows(charts.game_daily_share(games, samples)) == [
        ("Alpha", 660, 3, 220, 220, 220 / 245),
        ("Beta", 50, 2, 25, 25, 25 / 245),
    ]
    assert collect_rows(charts.game_daily_share(games, samples, ["Beta"]), "share") == [
        (1,)
    ]


def test_weekday_profile_always_has_seven_days(games, samples):
    assert collect_rows(charts.weekday_profile(games, samples)) == [
        (1, "Monday", 650, 2, 325, Decimal("325.00")),
        (2, "Tuesday", 60, 1, 60, Decimal("60.00")),
        (3, "Wednesday", None, None, None, None),
        (4, "Thursday", None, None, None, None),
        (5, "Friday", None, None, None, None),
        (6, "Saturday", None, None, None, None),
        (7, "Sunday", 30, 1, 30, Decimal("30.00")),
    ]


def test_genre_totals_count_game_in_full_under_each_genre(games, genres, samples):
    assert collect_rows(charts.genre_totals(games, genres, samples)) == [
        ("Action", 650, 1),
        ("RPG", 600, 2),
        ("Strategy", 600, 3),
        ("Indie", 30, 4),
    ]
    filtered_df = charts.genre_totals(games, genres, samples, ["Indie", "Puzzle", None])
    assert collect_rows(filtered_df) == [("Indie", 30, 1)]


def test_filter_options_include_only_values_with_samples(games, genres, samples):
    options_df = frames.filter_options(games, genres, samples).orderBy("kind", "place")
    choices = [choice for (choice,) in collect_rows(options_df, "choice")]
    assert choices == [
        "Action",
        "Indie",
        "RPG",
        "Strategy",
        None,
        "Alpha",
        "Beta",
        None,
    ]


def test_genre_samples_are_sorted_across_partitions(harsh, games, genres, samples):
    result_df = frames.genre_samples(games, genres, samples)
    keys = collect_rows(result_df, "genre", "sample_date", "sample_hour")
    assert len(keys) == 14
    assert keys == sorted(keys, key=lambda key: (key[0] is None, key))
