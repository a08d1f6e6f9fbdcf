"""Test sketches against their theoretical guarantees, and clusters against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from playtally.llm import components, near_duplicates
from playtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from playtally.llm.ragged import Ragged
from playtally.llm.setsketch import SetSketch
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    perturb_words,
    ascii_lower,
    with_conflicting_columns,
    make_df,
    random_words,
)
from tests.tables import sorted_rows


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return SetSketch().of(
        Ragged.of_sizes(np.concatenate(sets), [len(values) for values in sets])
    )


def elements(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold_percent: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_id, max_id = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), clusters[doc_id], clusters[doc_id] == doc_id)
        for doc_id in shingles
    )


def make_edge_case_corpus() -> list[tuple]:
    """Build a large loose cluster, a transitive chain with dissimilar ends, exact duplicates and edge-case texts."""
    rng = random.Random(1)
    base_words = random_words(rng, 90)
    chain_words = random_words(rng, 400)
    long_words = random_words(rng, 30_000)
    texts = [perturb_words(rng, base_words, rng.randint(1, 10)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += ["The same text again"] * 40 + ["the  SAME\ttext\nagain ", "Éa b", "éa b"]
    texts += [
        perturb_words(rng, long_words, 300),
        perturb_words(rng, long_words, 300),
        " ".join(long_words[:20_000]),
    ]
    texts += ["a b c d e", "a b c d e f", "a b c d e f g", "one", "ONE", "one one"]
    texts += [None, None, "", "", " \n"]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("sizes", [(1, 1), (3, 40), (700, 900), (20_000, 5)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    left = elements(sizes[0], 1)
    right = elements(sizes[1], 2)
    left_sketch, right_sketch, union_sketch, empty_sketch = build_sketches(
        left, right, np.concatenate([right, left]), left[:0]
    )
    assert (
        np.array_equal(SetSketch.merge(left_sketch, right_sketch), union_sketch)
        and not empty_sketch.any()
    )


@pytest.mark.parametrize(
    "own, shared, other", [(1, 4, 0), (50, 400, 50), (900, 100, 0), (9, 0, 9)]
)
def test_jaccard_estimate_is_within_minhash_error(own, shared, other):
    true_jaccard = shared / (own + shared + other)
    errors = []
    for seed in range(60):
        union = elements(own + shared + other, seed)
        sketches = build_sketches(union[: own + shared], union[own:])
        estimate = SetSketch().jaccard(
            sketches[0], own + shared, sketches[1:], np.array([shared + other])
        )
        errors.append(estimate[0] - true_jaccard)
    assert abs(np.mean(errors)) < 0.008 and np.std(errors) < 0.022


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_pairs_at_threshold_have_expected_lsh_band_collision_rate(size):
    sets = [elements(size, seed) for seed in range(150)]
    full_sketches = build_sketches(*sets)
    subset_sketches = build_sketches(*(values[size // 5 :] for values in sets))
    config = SimilarityConfig()
    band_matches = (
        (full_sketches == subset_sketches)
        .reshape(len(sets), config.bands, config.band_width)
        .all(axis=2)
    )
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() >= 0.9 * config.threshold**config.band_width


@pytest.mark.parametrize("width, percent", [(2, 80), (5, 55)])
def test_clusters_match_brute_force(spark, width, percent):
    rows = make_edge_case_corpus()
    docs = with_conflicting_columns(make_df(spark, "documents", rows))
    result_df = find_near_duplicate_groups(docs, SimilarityConfig(width, percent / 100))
    assert sorted_rows(result_df) == brute_force_clusters(rows, width, percent)


def test_small_blocks_and_edge_partitions_do_not_change_clusters(at_scale, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 6_000)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    rows = make_edge_case_corpus()
    result_df = find_near_duplicate_groups(
        make_df(at_scale, "documents", rows), SimilarityConfig(2)
    )
    assert sorted_rows(result_df) == brute_force_clusters(rows, 2)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = "six words make two long shingles"
    rows = [
        (3, text),
        (1, text),
        (1, text),
        (None, text),
        (4, None),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(make_df(spark, "documents", rows)).select(
        *CONFLICTING_COLUMNS, "text", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, text),
        (4, None),
        (5, None),
        (None, text),
    ]
