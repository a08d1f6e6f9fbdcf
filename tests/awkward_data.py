"""A small synthetic dataset of edge cases: ties, duplicates, orphans, extreme values and malformed bodies."""

import json
import random
from datetime import date, datetime, timedelta, timezone

from tests.tables import count_body, details_body, game

# Start just before the end of daylight saving time in Europe.
START = datetime(2024, 10, 26, 18, tzinfo=timezone.utc)

HOT_APP = 1
# Key collisions for the genre "Action": 58738 with 71248, and 26306 with 53475.
STORED_APP_IDS = [HOT_APP, *range(2, 15), -7, 2**40, 26306]
UNSTORED_APP_IDS = [*range(20, 26), 58738, 71248, 53475]
ORPHAN_APP_ID = 99

NAMES = ["Alpha", "Alpha", "alpha", "Alpha ", "", None, "Ärger", "\N{GAME DIE}", "Ａ"]
GENRES = ["Action", "Action ", "action", "Indie", "", None, "パズル", "Card, Board"]
STUDIOS = ["North", "South, Ltd.", "East", "", *(f"Studio {n}" for n in range(160))]
RELEASE_DATES = [
    "9 Jul, 2013",
    " 09  JUL, 2013 ",
    "31 Feb, 2020",
    "Jul 9, 2013",
    "Soon",
    "",
    None,
]
PLAYER_COUNTS = [0, 0, 1, 5, 5, 5, 40, 41, 900, -3]

# Response bodies that are deliberately corrupt or do not match the expected schema.
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "[]",
    "7",
    '{"response":',
    '{"a":1} and more',
    "1,2",
]
INVALID_COUNTS = [None, "12", 12.0, 1.5, True, [1], 2**31, -(2**31) - 1, 10**30]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tracked_app_ids = [
        *STORED_APP_IDS[:-3],
        *UNSTORED_APP_IDS,
        *[HOT_APP] * 15,
        None,
        404,
    ]
    return {
        "game_information": [_random_game(rng, game_id) for game_id in STORED_APP_IDS],
        "game_genres": _random_genres(rng),
        "player_samples": _samples(rng),
        "raw_details": _responses(rng, 170, _random_details_body),
        "raw_counts": _responses(rng, 900, _random_count_body),
        "tracked_apps": [
            (n, appid, 'a "note",\nin two lines')
            for n, appid in enumerate(tracked_app_ids)
        ],
        "list_files": [(1, "appid\n1\n77\nx"), (2, None)],
        "dashboard_selections": [
            (n, _random_selection(rng, NAMES), _random_selection(rng, GENRES))
            for n in range(25)
        ],
    }


def _random_game(rng: random.Random, game_id: int) -> tuple:
    release_date = rng.choice(
        [None, date(2013, 7, 9), date(2024, 10, 8), date(2024, 10, 15)]
    )
    price = rng.choice(["0.00", "0.00", "-1.00", "9.99", "10.00", "30.00", "9999.99"])
    return game(
        game_id, rng.choice(NAMES), *rng.choices(STUDIOS[:4], k=2), release_date, price
    )


def _random_genres(rng: random.Random) -> list[tuple]:
    game_ids = [*STORED_APP_IDS[:-1], ORPHAN_APP_ID]
    pairs = [
        (game_id, genre)
        for game_id in game_ids
        for genre in rng.sample(GENRES, rng.randrange(6))
    ]
    return [(410031033, 26306, "Action"), *((n, *pair) for n, pair in enumerate(pairs))]


def _samples(rng: random.Random) -> list[tuple]:
    polled_hours = [hour for hour in range(-20 * 24, 8) if rng.random() > 0.1]
    samples = []
    for game_id in [*STORED_APP_IDS[:-1], ORPHAN_APP_ID]:
        density = rng.choice([0.005, 0.3, 0.95, 1])
        counts = rng.choice([[0], [7], *[PLAYER_COUNTS] * 3])
        for hour in polled_hours[
            rng.choice([0, 0, 200]) : rng.choice([None, None, -30])
        ]:
            if rng.random() < density:
                sampled_at = START + timedelta(hours=hour)
                player_count = (
                    2**31 - 1 if game_id == 2 and hour % 5 == 0 else rng.choice(counts)
                )
                samples.append(
                    (game_id, sampled_at.date(), sampled_at.hour, player_count)
                )
    return samples


def _responses(rng: random.Random, num_requests: int, make_body) -> list[tuple]:
    requests = []
    for _ in range(num_requests):
        appid = (
            HOT_APP
            if rng.random() < 1 / 3
            else rng.choice([*STORED_APP_IDS, *UNSTORED_APP_IDS * 2, ORPHAN_APP_ID])
        )
        fetched_at = START + timedelta(
            minutes=30 * rng.randrange(70), microseconds=rng.randrange(2)
        )
        delay = timedelta(
            hours=rng.choice([0, 0, 0.5, 1, 24, 60]), microseconds=rng.randrange(2)
        )
        status = rng.choice([*[200] * 9, 304, 399, 400, 429, 503, None])
        body = (
            rng.choice(MALFORMED_BODIES)
            if rng.random() < 0.1
            else make_body(rng, appid)
        )
        requests.append((appid, fetched_at, fetched_at + delay, status, body))
    requests.sort(key=lambda request: request[2])
    responses = [(10**15 + 3 * n, *request) for n, request in enumerate(requests)]
    responses += rng.choices(responses, k=num_requests // 10) + responses[5:6] * 20
    rng.shuffle(responses)
    return responses


def _random_count_body(rng: random.Random, appid: int) -> str:
    edge_case_count = rng.choice([2**31 - 1, -(2**31)] if appid == 3 else PLAYER_COUNTS)
    player_count = rng.choice(
        [rng.choice(INVALID_COUNTS), edge_case_count, *[rng.randrange(2000)] * 5]
    )
    body = count_body(player_count)
    return json.dumps(json.loads(body), indent=1) if appid % 3 else body


def _random_details_body(rng: random.Random, appid: int) -> str:
    if rng.random() < 0.12:
        success = rng.choice([True, True, False, "true", 1])
        entry = {"success": success, "data": rng.choice([{}, []])}
        return json.dumps({rng.choice([appid, appid, appid + 1]): entry})
    return details_body(
        appid,
        name=rng.choice(NAMES[:6]),
        developers=rng.choice(
            [None, [], rng.sample(STUDIOS, 1), rng.sample(STUDIOS, 2)]
        ),
        publishers=rng.choice([None, [STUDIOS[appid % 20]]]),
        release_date={"date": rng.choice(RELEASE_DATES)},
        cents=rng.choice([None, 0, 999, 999, 1999, 999999, 1000000]),
        genres=["Action"] * (appid > 9999) + rng.choices(GENRES, k=rng.randrange(4)),
    )


def _random_selection(rng: random.Random, values: list) -> list | None:
    return rng.choice(
        [None, [], *[rng.choices([*values, "no such"], k=rng.randrange(1, 7))] * 4]
    )
