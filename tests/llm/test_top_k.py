"""Compare the pruned top-k search with a brute-force inner product search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.top_k import VerticalBlock, quantize_embeddings, search_top_k
from tests.llm.texts import with_conflicting_columns, make_df
from tests.tables import sorted_rows


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return rows


@pytest.mark.parametrize("spread, k", [(1, 5), (200, 1), (200, 700), (2**27, 3)])
def test_pruning_does_not_change_results(spread, k):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (500, 37))
    block = VerticalBlock(np.arange(500), vectors, step=8)
    query_ids = np.arange(0, 500, 50)
    expected = brute_force_top_k(
        dict(enumerate(vectors.tolist())), query_ids.tolist(), k
    )
    actual = block.search(vectors[query_ids], query_ids, k).T.tolist()
    assert actual == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]


@settings(deadline=None, max_examples=300)
@given(
    seed=st.integers(0, 2**32),
    size=st.integers(0, 400),
    spread=st.sampled_from([1, 300, 2**29]),
    decay=st.sampled_from([1.0, 0.7]),
    k=st.integers(1, 6),
)
def test_block_search_matches_brute_force_on_random_inputs(
    seed, size, spread, decay, k
):
    rng = np.random.default_rng(seed)
    samples = rng.integers(-spread, spread + 1, (size + 3, 11)) * decay ** np.arange(11)
    # At the largest spread, float64 cannot distinguish the scores of vectors that differ by one.
    samples = rng.choice(samples.astype(np.int64), size + 3) + rng.integers(
        0, 2, samples.shape
    )
    queries = samples[:3]
    vectors = samples[3:]
    ids = rng.integers(0, size + 1, size)
    expected = [
        [query_id, vec_id, -score]
        for query_id, query in enumerate(queries)
        for score, vec_id in sorted(
            zip(-vectors[ids != query_id] @ query, ids[ids != query_id])
        )[:k]
    ]
    actual = VerticalBlock(ids, vectors, step=3).search(queries, np.arange(3), k)
    assert actual.T.tolist() == expected


def test_pruning_skips_most_products_when_few_dimensions_dominate():
    rng = np.random.default_rng(0)
    scales = rng.permutation(300 * 0.93 ** np.arange(128))
    vectors = (rng.normal(size=(4000, 128)) * scales).astype(np.int64)
    block = VerticalBlock(np.arange(4000), vectors, step=16)
    block.search(vectors[:1], np.arange(1), 5)
    assert block.products < vectors.size / 4


def test_handles_multiple_blocks_ties_and_invalid_vectors(at_scale):
    values = np.random.default_rng(1).normal(size=(120, 6)).astype(np.float32).tolist()
    valid = [*values, *[values[0]] * 60, [0.0] * 6, [], [9.0], [-0.001] * 8]
    invalid = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf], [3e38]]
    rows = [*enumerate(valid + invalid), (None, [9.0] * 6)]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(make_df(at_scale, "embeddings", rows))
    )
    queries_df = vectors_df.where("vec_id % 10 = 0 OR vec_id > 180")
    result_df = search_top_k(
        queries_df.union(queries_df), vectors_df, 5, 8, 50, dimensions_per_step=2
    )

    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(valid)
    }
    assert sorted_rows(result_df) == brute_force_top_k(
        quantized, [*range(0, 181, 10), 181, 182, 183], 5
    )


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = quantize_embeddings(
        make_df(spark, "embeddings", [(0, [1.0]), (1, [-1.0])])
    )
    assert sorted_rows(search_top_k(vectors_df, vectors_df.where("vec_id = 1"))) == [
        (0, 1, 1, -65536)
    ]
