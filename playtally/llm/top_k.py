"""Exact top-k inner-product search using columnar branch and bound (de Vries et al., 2002).

Queries and vectors are partitioned into blocks, and each tile pairs one block of each. Vectors are
stored by dimension, and scores are accumulated a few dimensions at a time. The contribution of the
remaining dimensions is bounded by the product of the two residual norms, so after each step the
query-vector pairs that can no longer reach the top k are pruned.

Queries are processed in batches. While many of a batch's pairs remain, each step is one dense
matrix product. After that, the candidates are compacted into a list that is pruned at every step.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.ragged import Ragged
from playtally.operators.picking import top_n_per_group

# Inner products cannot overflow int64 as long as squared norms stay below this limit.
MAX_SQUARED_NORM = 2.0**62

# Below this limit, float64 sums of integers are exact and much faster than integer arithmetic.
MAX_EXACT_DOUBLE = 2.0**52

# Query batch size, chosen so that a batch's scores against one block fit in the CPU cache.
QUERIES_PER_GROUP = 16

# Scoring a pair from a list costs several times more than in a dense matrix, so compact only once
# the fraction of remaining pairs drops to this ratio.
COMPACTION_RATIO = 1 / 8

# Number of promising vectors scored in full, per requested result, to set the pruning threshold.
TOP_CANDIDATES_PER_RESULT = 6


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value to ``floor(scale * x)``.

    Drops rows with a null id or embedding, embeddings with a null or non-finite component, and
    embeddings whose norm is large enough for scores to overflow int64.
    """
    components = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM / scale**2)
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    queries_per_block: int = 8_192,
    vectors_per_block: int = 8_192,
    dimensions_per_step: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must have the schema returned by ``quantize_embeddings``. Ties are broken by the
    smaller id, and a query never matches its own id. Missing trailing components count as zero.
    Duplicate vectors are separate candidates. Queries are deduplicated by id, keeping the vector
    that sorts first.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_vector_blocks = max(1, math.ceil(vectors.count() / vectors_per_block))
    # Round-robin partitioning avoids skewed blocks, however often an id or vector is repeated.
    partitioned_df = vectors.select("vec_id", "vector").repartition(num_vector_blocks)
    query_df = queries.withColumn(
        "query_block", F.pmod(F.hash("vec_id"), F.lit(num_query_blocks))
    )
    query_df = query_df.withColumn(
        "vector_block", _explode_block_ids(num_vector_blocks)
    )
    vector_df = partitioned_df.withColumn("vector_block", F.spark_partition_id())
    vector_df = vector_df.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    )

    search = partial(_search_tile, k=k, step=dimensions_per_step)
    tile_keys = ("query_block", "vector_block")
    tiles = query_df.groupBy(*tile_keys).cogroup(vector_df.groupBy(*tile_keys))
    candidates_df = tiles.applyInArrow(
        lambda a, b: search(a, b), "query_id long, vec_id long, score long"
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


class VerticalBlock:
    """A block of vectors stored as one row per dimension, ordered by descending sum of squares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, step: int):
        squares = np.square(vectors, dtype=np.float64)
        self.ids = ids
        self.longest = np.sqrt(squares.sum(axis=1).max(initial=0))
        self.order = np.argsort(-squares.sum(axis=0), kind="stable")
        self.columns = np.ascontiguousarray(vectors.T[self.order])
        self.doubles = self.columns.astype(np.float64)
        self.steps = [
            slice(start, start + step) for start in range(0, len(self.order), step)
        ]
        self.unread_norms = self._unread_norms(self.columns)
        self.products = 0

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` vectors per query as three rows: query ids, vector ids and scores.

        Adds the number of multiplications performed to ``self.products``.
        """
        query_columns = np.ascontiguousarray(queries.T[self.order])
        max_scores = np.linalg.norm(query_columns, axis=0) * self.longest
        columns = self.doubles if max_scores.max() < MAX_EXACT_DOUBLE else self.columns
        steps = zip(self.steps, self._unread_norms(query_columns), self.unread_norms)

        partial_scores = np.zeros((len(queries), len(self.ids)), columns.dtype)
        is_candidate = self.ids != query_ids[:, None]
        thresholds = np.full(len(queries), -np.inf)
        for step, query_norms, vector_norms in steps:
            partial_scores += (
                query_columns[step].T.astype(columns.dtype) @ columns[step]
            )
            self.products += len(queries) * columns[step].size
            # Bounds are compared as doubles, so lower the threshold by more than the rounding error.
            thresholds = np.maximum(
                thresholds,
                self._bars(query_columns, partial_scores, is_candidate, k)
                - max_scores * 1e-9,
            )
            is_candidate &= (
                partial_scores + np.outer(query_norms, vector_norms)
                >= thresholds[:, None]
            )
            if np.count_nonzero(is_candidate) <= COMPACTION_RATIO * is_candidate.size:
                break

        query_idx, vector_idx = np.divmod(np.flatnonzero(is_candidate), len(self.ids))
        scores = partial_scores[query_idx, vector_idx].astype(np.int64)
        for step, query_norms, vector_norms in steps:
            scores += self._pair_scores(query_columns, step, query_idx, vector_idx)
            keep = (
                scores + query_norms[query_idx] * vector_norms[vector_idx]
                >= thresholds[query_idx]
            )
            query_idx = query_idx[keep]
            vector_idx = vector_idx[keep]
            scores = scores[keep]

        ranked = np.lexsort((self.ids[vector_idx], -scores, query_idx))
        top_k = ranked[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return np.stack(
            [query_ids[query_idx[top_k]], self.ids[vector_idx[top_k]], scores[top_k]]
        )

    def _bars(
        self,
        query_columns: np.ndarray,
        partial_scores: np.ndarray,
        is_candidate: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th highest score, used as its pruning threshold.

        Splits the vectors into buckets and fully scores the highest partial scorer in each bucket.
        """
        num_buckets = min(TOP_CANDIDATES_PER_RESULT * k, len(self.ids))
        if num_buckets < k:
            return np.full(len(partial_scores), -np.inf)
        width = len(self.ids) // num_buckets
        best_in_bucket = (
            partial_scores[:, : num_buckets * width]
            .reshape(-1, num_buckets, width)
            .argmax(axis=2)
        )
        vector_idx = (best_in_bucket + width * np.arange(num_buckets)).ravel()
        query_idx = np.repeat(np.arange(len(partial_scores)), num_buckets)
        scores = self._pair_scores(query_columns, slice(None), query_idx, vector_idx)
        return np.sort(
            np.where(is_candidate[query_idx, vector_idx], scores, -np.inf).reshape(
                -1, num_buckets
            )
        )[:, -k]

    def _pair_scores(
        self,
        query_columns: np.ndarray,
        dimensions: slice,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
    ) -> np.ndarray:
        values = self.columns[dimensions].take(vector_idx, axis=1)
        self.products += values.size
        return np.einsum(
            "dn,dn->n", query_columns[dimensions].take(query_idx, axis=1), values
        )

    def _unread_norms(self, columns: np.ndarray) -> np.ndarray:
        """Return the residual norms: for each step, the norm of the dimensions that follow it."""
        squared_norms = [np.square(columns[step]).sum(axis=0) for step in self.steps]
        return np.sqrt(np.sum(squared_norms, axis=0) - np.cumsum(squared_norms, axis=0))


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int, step: int) -> pa.Table:
    query_rows, vector_rows = (
        Ragged.of_lists(table["vector"].combine_chunks())
        for table in (queries, vectors)
    )
    width = max(query_rows.sizes.max(initial=1), vector_rows.sizes.max(initial=1))
    block = VerticalBlock(
        vectors["vec_id"].to_numpy(), _to_padded_matrix(vector_rows, width), step
    )
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_padded_matrix(query_rows, width)
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_ids), QUERIES_PER_GROUP):
        batch = slice(start, start + QUERIES_PER_GROUP)
        results.append(block.search(query_matrix[batch], query_ids[batch], k))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: Ragged, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.sizes[:, None]] = vectors.values
    return matrix
