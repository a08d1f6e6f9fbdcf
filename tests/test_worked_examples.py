"""Edge-case tests for the analysis and audit queries, with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

import pytest

from playtally.registry import all_queries
from tests.tables import (
    timestamp_at,
    count,
    day,
    details,
    game,
    collect_rows,
    sample,
    write_tables,
)

# These two game IDs hash to the same key when paired with the genre "Action".
TWINS, SHARED_KEY = (58738, 71248), 103277221

# The last minute of European daylight saving time in 2024 and the first minute of standard time.
SUMMER, WINTER = (
    datetime(2024, 10, 27, *time, tzinfo=timezone.utc) for time in [(0, 59), (1, 0)]
)

NAMED_GAMES = [game(1, "A"), game(2, "A"), game(3), game(4, "a")]
NAMED_SAMPLES = [sample(1, 0, 10), sample(1, 24, 20), sample(2, 0, 60), sample(3, 0, 2)]


def tags(**games: list[int]) -> list[tuple]:
    pairs = [
        (game_id, genre) for genre, game_ids in games.items() for game_id in game_ids
    ]
    return [(genre_id, *pair) for genre_id, pair in enumerate(pairs)]


def example(
    expected: list[tuple], games=(), genres=(), samples=(), **extra_tables
) -> tuple:
    tables = dict(
        game_information=games,
        game_genres=genres,
        player_samples=samples,
        **extra_tables
    )
    return tables, expected


EXAMPLES = {
    # Ties share a rank, the earliest peak is reported, and the last-day window is 24 clock hours.
    "game_leaderboard": example(
        [
            (1, "A", 2, 2, 9, day(0), 0, 1),
            (2, "A", 9, 9, 9, day(0), 7, 1),
            (3, None, 5, None, 5, day(0), 6, 3),
        ],
        games=NAMED_GAMES,
        samples=[
            *(sample(1, h, n) for h, n in [(0, 9), (6, 9), (30, 2)]),
            sample(2, 7, 9),
        ]
        + [sample(3, 6, 5)],
    ),
    # Ties break by lowest ID. The previous day's rank can exceed 10 and is null after a gap.
    "daily_top_games": example(
        [(day(0), n, n, None, 5, None) for n in range(1, 11)]
        + [(day(1), 1, 11, None, 1, 11), (day(3), 1, 11, None, 1, None)],
        games=map(game, range(1, 12)),
        samples=[
            *(sample(n, 0, 5) for n in range(1, 12)),
            sample(11, 24, 1),
            sample(11, 72, 1),
        ],
    ),
    # The share is relative to the full genre total and is null when that total is zero.
    "top_games_per_genre": example(
        [("X", n, n, None, 10, 1 / 6) for n in range(1, 6)]
        + [("Y", 1, 7, None, 0, None)],
        games=map(game, range(1, 8)),
        genres=tags(X=range(1, 7), Y=[7]),
        samples=[*(sample(n, 0, 10) for n in range(1, 7)), sample(7, 0, 0)],
    ),
    # The 90% threshold is inclusive, and games without a positive weight are excluded.
    "audience_concentration": example(
        [(day(0), 2, 10, 1.0, 1, 0.4)],
        samples=[sample(1, 0, 9), sample(2, 0, 1), sample(3, 0, 0), sample(1, 24, -1)],
    ),
    # Weeks end on Sunday. Growth is null if the immediately preceding week is zero or missing.
    "weekly_game_growth": example(
        [
            (1, day(0), 1, 0.0, None, None),
            (1, day(7), 2, 4.0, 0.0, None),
            (1, day(14), 1, 6.0, 4.0, 1.5),
            (1, day(28), 1, 9.0, None, None),
        ],
        samples=[
            sample(1, h, n)
            for h, n in [(167, 0), (168, 3), (335, 5), (336, 6), (672, 9)]
        ],
    ),
    # The window frames are range-based (24 and 168 clock hours), not row-based.
    "rolling_player_averages": example(
        [
            (1, day(0), 0, 9.0, 9.0, 9, 1),
            (1, day(0), 23, 5.0, 5.0, 9, 2),
            (1, day(1), 0, 1.5, 4.0, 9, 3),
            (1, day(7), 0, 3.0, 2.0, 3, 3),
        ],
        samples=[sample(1, h, n) for h, n in [(0, 9), (23, 1), (24, 2), (168, 3)]],
    ),
    # The slope accounts for date gaps, R-squared is null for a flat series, and a fit needs 7 points.
    "game_trend_lines": example(
        [(1, 7, 1.5, 4.0, 1.0), (2, 7, 0.0, 5.0, None)],
        samples=[sample(1, 48 * n, 4 + 3 * n) for n in range(7)]
        + [
            sample(game_id, 24 * n, 5) for game_id in (2, 3) for n in range(9 - game_id)
        ],
    ),
    # Pre-release samples and games with zero players at launch are excluded.
    "launch_retention": example(
        [(date(2024, 12, 1), 0, 2, 1.0), (date(2024, 12, 1), 1, 1, 0.25)],
        games=[game(n, released=day(1)) for n in (1, 2, 3)],
        samples=[sample(1, 24 * d, n) for d, n in [(0, 99), (1, 10), (7, 30), (8, 5)]]
        + [sample(2, 24, 7), sample(3, 24, 0), sample(3, 24 * 8, 9)],
    ),
    # Grouping sets without genre count each sample once, whether its game has two genres or none.
    "genre_weekday_hour_cube": example(
        [
            (genre_bit + time_bits, genre, weekday, hour, *metrics)
            for genre_bit, genre, metrics in [
                (0, "X", (1, 1, 6, 6.0)),
                (0, "Y", (1, 1, 6, 6.0)),
            ]
            + [(4, None, (2, 2, 8, 4.0))]
            for time_bits, weekday, hour in [
                (0, 1, 5),
                (1, 1, None),
                (2, None, 5),
                (3, None, None),
            ]
        ],
        games=[game(1), game(2)],
        genres=tags(X=[1], Y=[1]),
        samples=[sample(1, 5, 6), sample(2, 5, 2), sample(9, 5, 99)],
    ),
    # Players are split across a game's genres, and shares are null when the daily total is zero.
    "genre_share_by_day": example(
        [
            (day(0), "X", 6, 3.0, 0.375),
            (day(0), "Y", 6, 3.0, 0.375),
            (day(0), None, 2, 2.0, 0.25),
            (day(1), None, 0, 0.0, None),
        ],
        genres=[*tags(X=[1], Y=[1]), (8, 1, None), (9, 2, None)],
        samples=[sample(1, 0, 6), sample(2, 0, 2), sample(2, 24, 0)],
    ),
    # Uppercase sorts before lowercase, and games without samples have zero weight.
    "genre_overlap": example(
        [("P", "Q", 1, 0, 1.0, None), ("Z", "a", 1, 6, 1 / 3, 0.75)],
        genres=tags(a=[1, 2], Z=[1, 3], P=[4], Q=[4]),
        samples=[sample(1, 0, 6), sample(2, 0, 2)],
    ),
    # Three of 300 games meet the 1% minimum support, but two do not.
    "frequent_genre_sets": example(
        [(list(names), len(names), 3, 4) for names in ("AB", "ABC", "AC", "BC")],
        genres=tags(A=range(300), B=range(3), C=range(3), D=range(2)),
        samples=[sample(0, 0, 4)],
    ),
    # The peak is the highest hourly total across a publisher's games. Ties break by ID and by name.
    "publisher_totals": example(
        [
            ("N, Ltd.", 3, 2, 10, 8, 1),
            ("a", 1, 1, 10, 10, 4),
            ("", 1, 0, 0, None, None),
            ("B", 1, 1, -1, -1, 6),
        ],
        games=[
            game(n, publisher=p)
            for n, p in enumerate([*["N, Ltd."] * 3, "a", "", "B"], 1)
        ],
        samples=[sample(1, 0, 5), sample(2, 0, 3), sample(2, 24, 2), sample(4, 0, 10)]
        + [sample(6, 0, -1)],
    ),
    # Two games link three studios into one connected component; each game's players count once.
    "studio_groups": example(
        [("B", 2, "B", 3, 2, 7), ("C", 1, "B", 3, 2, 7), ("D", 1, "D", 1, 1, 0)]
        + [("a", 1, "B", 3, 2, 7)],
        samples=[sample(1, 0, 3), sample(2, 0, 4)],
        raw_details=[
            details(1, 1, developers=["a", ""], publishers=["B"]),
            details(2, 2, developers=["B"], publishers=["B"]),
            details(3, 2, developers=["C"]),
            details(4, 3, developers=["D", ""]),
            details(5, 3, developers=["a"], status=500),
        ],
    ),
    # An even-sized group's median averages the middle two values, and under_10 excludes 10.00.
    "audience_by_price_and_year": example(
        [("under_10", None, 5, 4, 26.75, 3.0), ("under_30", 2024, 1, 0, None, None)],
        games=[
            *(game(n, price="9.99") for n in range(5)),
            game(5, None, "", "", day(0), "10.00"),
        ],
        samples=[sample(n, 0, players) for n, players in enumerate([100, 1, 4, 2])],
    ),
    # A price is effective from its details timestamp (inclusive); periods at the same price merge.
    "players_by_price_in_force": example(
        [(1, 5, 1, 60.0, 3.0), (1, 10, 2, 20.0, 1.0)],
        raw_details=[
            details(h, 1, timestamp_at(h), cents=c)
            for h, c in [(1, 1000), (2, 500), (3, 1000)]
        ],
        raw_counts=[
            count(h, 1, n, timestamp_at(h)) for h, n in enumerate([99, 10, 60, 30])
        ]
        + [count(9, 1, 99, timestamp_at(2, 1))],
    ),
    # Appending duplicates a game, a genre and a sample; redelivered responses are deduplicated.
    "store_constraint_audit": example(
        [
            ("appended", "game_key", 2, 1, 1),
            ("appended", "genre_game", 3, 1, 1),
            ("appended", "genre_key", 3, 1, 1),
            ("appended", "sample_game", 4, 1, 2),
            ("appended", "sample_key", 4, 1, 1),
            ("stored", "genre_game", 1, 1, 1),
        ]
        + [("stored", rule, 1, 0, 0) for rule in ("game_key", "genre_key")]
        + [("stored", rule, 1, 0, 0) for rule in ("sample_game", "sample_key")],
        games=[game(1)],
        genres=tags(X=[9]),
        samples=[sample(1, 0, 5)],
        raw_details=[details(1, 1, genres=["Y", "Y", None])],
        raw_counts=[
            count(1, 1, 6),
            count(1, 1, 6),
            count(2, 8, 6),
            count(3, 8, 6, timestamp_at(1)),
        ],
    ),
    # A duplicate (game, genre) pair is not a hash collision.
    "genre_key_collisions": example(
        [
            (SHARED_KEY, TWINS[0], "Action", True, 2),
            (SHARED_KEY, TWINS[1], "Action", False, 2),
        ],
        genres=[(SHARED_KEY, TWINS[0], "Action")],
        raw_details=[details(n, n, genres=["Action", "Action"]) for n in (*TWINS, 5)],
    ),
    # An app is still ok after 24 hours without a sample and stale after 25.
    "tracked_app_coverage": example(
        [
            (1, 2, 2, 0.5, 24, "ok"),
            (2, 1, 1, 1.0, 25, "stale"),
            (3, 0, 1, 1.0, 0, "not_tracked"),
            (4, 1, 0, None, None, "no_samples"),
            (5, 1, 0, None, None, "not_stored"),
        ],
        games=NAMED_GAMES,
        samples=[sample(1, 0, 0), sample(1, 3, 0), sample(2, 2, 0), sample(3, 27, 0)],
        tracked_apps=[
            (n, appid, None) for n, appid in enumerate([1, 1, 2, 4, 5, None])
        ],
    ),
    # A delay of exactly one hour is not late, and HTTP status 399 is not an error.
    "fetch_health_by_hour": example(
        [("counts", timestamp_at(0), 4, 2, 1, 1, 2, 1, 1, 0.75)],
        raw_counts=[
            *[count(1, 1, 0, timestamp_at(0), timestamp_at(1), 399)] * 2,
            count(2, 1, 0, timestamp_at(0), timestamp_at(1, 0.001), 400),
            count(3, 2, 0, timestamp_at(0, 59), status=429),
            count(4, 2, 0, status=None),
        ],
    ),
    # Streaks can span days, are ordered by request time rather than seq, and need three failures.
    "count_failure_streaks": example(
        [
            (1, 9, timestamp_at(0), timestamp_at(50), 3, timestamp_at(100)),
            (1, 2, timestamp_at(104), timestamp_at(200), 3, None),
        ],
        raw_counts=[
            count(9 - n, 1, 5 if hour in (100, 103) else None, timestamp_at(hour))
            for n, hour in enumerate([0, 23, 50, 100, 101, 102, 103, 104, 105, 200])
        ]
        * 2,
    ),
    # A gap can span midnight, and an hour is idle only if no game has a sample for it.
    "sample_gaps": example(
        [(1, day(0), 23, 3, 2)],
        samples=[
            sample(1, 21, 0),
            sample(1, 22, 0),
            sample(1, 26, 0),
            sample(2, 24, 0),
        ],
    ),
    # A six-hour gap is interpolated, but a seven-hour gap is not.
    "fill_short_sample_gaps": example(
        [(*sample(1, 20 + n, n / 7), 0 < n < 7) for n in range(8)]
        + [(*sample(1, 35, 9.0), False)],
        samples=[sample(1, 20, 0), sample(1, 27, 1), sample(1, 35, 9)],
    ),
    # The eight samples have median 11 and MAD 1. A score of exactly 6 is not an anomaly.
    "player_count_anomalies": example(
        [(1, day(0), 0, 4, 11.0, 1.0, -7.0)],
        samples=[
            sample(1, 24 * d, n) for d, n in enumerate([4, 10, 10, 10, 12, 12, 12, 17])
        ]
        + [sample(2, 24 * d, n) for d, n in enumerate([0, 0, 0, 0, 0, 999])],
    ),
    # A null list selects all games, an empty list selects none, and a null entry matches null names.
    "hourly_profile_selected": example(
        [(0, 0, 4, 23.0), (2, 0, 3, 30.0), (3, 0, 1, 2.0)],
        games=NAMED_GAMES,
        samples=NAMED_SAMPLES,
        dashboard_selections=[
            (n, names, [])
            for n, names in enumerate([None, [], ["A", "A", "a"], [None]])
        ],
    ),
    # Distinct dates are counted across games with the same name; a zero total gives a null share.
    "game_daily_share_selected": example(
        [
            (1, "A", 90, 2, 45.0, 1.0),
            (1, "a", 0, 1, 0.0, 0.0),
            (2, "a", 0, 1, 0.0, None),
        ],
        games=NAMED_GAMES,
        samples=[*NAMED_SAMPLES, sample(4, 0, 0)],
        dashboard_selections=[
            (0, None, None),
            (1, ["A", "a", None, "A"], None),
            (2, ["a"], None),
        ],
    ),
    # Genres are ranked within each selection, with ties broken by code point order.
    "genre_totals_selected": example(
        [
            (0, "Z", 30, 1),
            (0, "a", 30, 2),
            (0, "B", 2, 3),
            (1, "a", 30, 1),
            (1, "B", 2, 2),
        ],
        games=NAMED_GAMES,
        genres=tags(a=[1], Z=[1], B=[3], Unsampled=[4]),
        samples=NAMED_SAMPLES,
        dashboard_selections=[
            (0, [], None),
            (1, [], ["B", "a", "z", None]),
            (2, None, []),
        ],
    ),
    "game_samples": example(
        [(1, day(6), 23, "A", 0, "Sunday", 5), (3, day(5), 0, None, 6, "Saturday", 6)],
        games=NAMED_GAMES,
        samples=[sample(1, 167, 5), sample(3, 120, 6), sample(9, 0, 7)],
    ),
    # When DST ends, 02:59 daylight saving time precedes 02:00 standard time.
    "local_time_samples": example(
        [(1, SUMMER.date(), 2, 10, 2, 2)],
        raw_counts=[
            count(2, 1, 10, SUMMER),
            count(1, 1, 20, WINTER),
            count(1, 1, 20, WINTER),
        ],
    ),
    # The highest seq wins timestamp ties, and reverting to an earlier value starts a new version.
    "game_details_history": example(
        [
            (1, 1, None, "", 0, timestamp_at(0), timestamp_at(2)),
            (1, 2, "B", "", 0, timestamp_at(2), timestamp_at(3)),
            (1, 3, None, "", 0, timestamp_at(3), None),
        ],
        raw_details=[
            details(seq, 1, timestamp_at(hour), name=name)
            for seq, (hour, name) in enumerate(
                zip([0, 1, 1, 2, 3], [None, "X", None, "B", None])
            )
        ],
    ),
    # Each component of the change is a distinct power of two, so its contribution is identifiable.
    "audience_change_breakdown": example(
        [(day(7), 107, 124, 1, 1, 4, 2, 16, 8)],
        samples=[
            sample(1, 0, 100),
            sample(1, 168, 101),
            sample(1, 169, 2),
            sample(2, 168, 4),
        ]
        + [sample(1, 2, 8), sample(3, 0, 16), sample(1, 24, 999)],
    ),
}

# Queries whose output must also match the expected row order.
ORDERED_QUERIES = {"publisher_totals"}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name: str, data_dir: str) -> list[tuple]:
        return collect_rows(all_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                run_query, name, write_tables(tmp_path_factory.mktemp(name), **tables)
            )
            for name, (tables, _) in EXAMPLES.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    def normalize_rows(rows: list[tuple]) -> list[tuple]:
        rows = [
            [round(x, 9) if isinstance(x, float) else x for x in row] for row in rows
        ]
        sorted_by_value = sorted(rows, key=lambda row: [(x is None, x) for x in row])
        return rows if name in ORDERED_QUERIES else sorted_by_value

    assert normalize_rows(results[name].result()) == normalize_rows(EXAMPLES[name][1])
