"""Tests for generic operators against brute-force results, with groups spanning partitions."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playtally.operators import neighbours
from playtally.operators.components import connected_components
from playtally.operators.joins import as_of_join, skew_join
from playtally.operators.picking import first_per_group, last_per_group
from playtally.operators.ranking import (
    with_row_number,
    with_global_rank,
    with_median_flag,
)
from playtally.operators.running import (
    max_before,
    min_before,
    next_value,
    sum_before,
    with_running_metrics,
)
from playtally.quality.names import lookalikes
from tests.tables import make_df, game, collect_rows, sorted_rows

SCHEMA = "id int, key string, value int"


def make_skewed_rows(size: int = 300) -> list[tuple]:
    rng = random.Random(3)
    keys = [*["hot"] * 20, *[None] * 10, *"abcdefghij"]
    return [
        (n, rng.choice(keys), rng.choice([None, 0, 0, rng.randint(-9, 99)]))
        for n in range(size)
    ]


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().select(F.max("count")).first()[0]


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("session", ["spark", "harsh"])
def test_running_metrics_match_window_functions(request, session, group):
    df = request.getfixturevalue(session).createDataFrame(make_skewed_rows(), SCHEMA)
    value = F.col("value")
    window = Window.partitionBy(*group).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.min(value).over(preceding_window),
        F.lead("id").over(window),
    )
    metrics = {
        "total": sum_before(value),
        "highest": max_before(value),
        "lowest": min_before(value),
        "next_id": next_value(F.col("id")),
    }
    assert sorted_rows(
        with_running_metrics(df, group, ["id"], **metrics)
    ) == sorted_rows(expected_df)


def test_row_number_spreads_hot_key_across_partitions(harsh):
    numbered_df = with_row_number(
        harsh.range(5000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    assert numbered_df.where(F.col("place") != F.col("id") + 1).isEmpty()
    assert max_partition_size(numbered_df.where("place > 0")) < 1500


def test_global_rank_assigns_equal_rank_to_ties(harsh):
    df = harsh.createDataFrame(make_skewed_rows(), SCHEMA).dropna(subset="value")
    expected_df = df.select("*", F.rank().over(Window.orderBy(F.desc("value"))))
    assert sorted_rows(with_global_rank(df, "value")) == sorted_rows(expected_df)


def test_median_flagged_rows_average_to_the_median(harsh):
    rows = [*make_skewed_rows(), (900, "single", 4), (901, "pair", 1), (902, "pair", 2)]
    rows.append((903, "no values", None))
    flagged_df = with_median_flag(
        harsh.createDataFrame(rows, SCHEMA), ["key"], "value", "id"
    )
    values_by_key = {}
    for _, key, value in rows:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    medians = dict(
        collect_rows(flagged_df.where("is_middle").groupBy("key").avg("value"))
    )
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }
    assert sorted_rows(flagged_df.drop("is_middle")) == rows


def test_first_and_last_per_group_remove_duplicates(spark):
    df = spark.createDataFrame(
        [(2, "a", 0), (1, "a", 9), (1, "a", 9), (3, None, 1)], SCHEMA
    )
    assert sorted_rows(first_per_group(df, ["key"], ["id"])) == [
        (1, "a", 9),
        (3, None, 1),
    ]
    assert sorted_rows(last_per_group(df, ["key"], ["id"])) == [
        (2, "a", 0),
        (3, None, 1),
    ]


def test_skew_join_matches_left_join(harsh):
    df = harsh.createDataFrame(make_skewed_rows(), SCHEMA)
    lookup_df = harsh.createDataFrame(
        [("hot", 1), ("a", 2), (None, 3), ("x", 4)], "key string, n int"
    )
    assert sorted_rows(skew_join(df, lookup_df, "key")) == sorted_rows(
        df.join(lookup_df, "key", "left")
    )


def test_skew_join_spreads_hot_key_across_partitions(harsh):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    lookup_df = harsh.range(8000).select(
        F.col("id").alias("key"), F.col("id").alias("n")
    )
    assert (
        max_partition_size(
            skew_join(harsh.range(0, 8000, 1, 8).select(skewed_key), lookup_df, "key")
        )
        < 1500
    )


def test_as_of_join(harsh):
    rows = make_skewed_rows()
    changes = [(n, key, n * 10) for n, key, _ in rows[20::7]]
    joined_df = as_of_join(
        harsh.createDataFrame(rows, SCHEMA),
        harsh.createDataFrame(changes, "id int, key string, state int"),
        key=["key"],
        time="id",
    )
    expected = []
    for row in rows:
        if states := [
            state for n, key, state in changes if key == row[1] and n <= row[0]
        ]:
            expected.append((*row, states[-1]))
    assert sorted_rows(joined_df) == expected


def test_connected_components_with_long_chain_star_and_loops(harsh):
    chain = list(range(200))
    leaves = range(1001, 1100)
    random.Random(1).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in leaves),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    components_df = connected_components(harsh.createDataFrame(edges))
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted_rows(members_df, "nodes") == [
        ([-2, -1],),
        (sorted(chain),),
        ([1000, *leaves],),
    ]


def make_unit_vectors(size: int) -> np.ndarray:
    """Return unit vectors around five centroids with varying noise; a third are identical."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(5, 24))[rng.integers(5, size=size)]
    vectors = centroids + rng.normal(size=(size, 24)) * rng.lognormal(
        -1, 1, size=(size, 1)
    )
    vectors[: size // 3] = vectors[0]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("size", [1, 4, 4000])
def test_nearest_neighbours_approximate_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "ROWS_PER_TASK", 1000)
    vectors = make_unit_vectors(size)
    k = min(5, size - 1)
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    result = sorted_rows(neighbours.nearest_neighbours(vectors_df, 5))
    assert [row[:2] for row in result] == [
        (n, p + 1) for n in range(size) for p in range(k)
    ]
    if not result:
        return

    neighbour_ids = np.array([row[2] for row in result]).reshape(size, k)
    similarity = np.array([row[3] for row in result]).reshape(size, k)
    exact_similarity = vectors @ vectors.T
    np.fill_diagonal(exact_similarity, -np.inf)
    assert np.allclose(
        similarity,
        np.take_along_axis(exact_similarity, neighbour_ids, axis=1),
        atol=1e-9,
    )
    assert all(len(set(row)) == k for row in neighbour_ids)
    assert (np.diff(similarity) <= 0).all()
    assert (similarity >= -np.sort(-exact_similarity)[:, :k] - 0.01).mean() >= 0.97


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_fuzzy_name_matching_equals_brute_force(harsh, limit):
    rng = random.Random(limit)

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *"aBÉ 😀\t"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    base_names = [
        "",
        "a",
        "abab",
        "Sky War",
        "The Long  Way Home",
        "Été sur la lune, deuxième partie",
    ]
    names = [
        apply_random_edits(base_name) for base_name in base_names for _ in range(25)
    ]
    normalised = {
        n: " ".join(name.lower().split())
        for n, name in enumerate(names)
        if name.strip()
    }
    expected = []
    for game_id, text in normalised.items():
        matches = [
            (reference_edit_distance(text, normalised[other_id]), other_id)
            for other_id in normalised
            if other_id != game_id
        ]
        if matches := sorted(pair for pair in matches if pair[0] <= limit):
            exact_match_count = names.count(names[game_id]) - 1
            expected.append(
                (
                    game_id,
                    names[game_id],
                    len(matches),
                    exact_match_count,
                    *matches[0][::-1],
                )
            )
    games_df = make_df(
        harsh, "game_information", [game(*row) for row in enumerate([*names, None])]
    )
    assert sorted_rows(lookalikes(games_df, limit)) == expected
