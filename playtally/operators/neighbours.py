"""Approximate nearest neighbour search over unit vectors, without an all-pairs comparison.

The search runs in passes, each with a new random seed, and has two levels. Spark range-partitions
the points by a locality-sensitive hash (Charikar, 2002). Each task then splits its partition with
random projection trees (Dasgupta and Freund, 2008) and compares the points in each leaf exactly.
Every point can be found as a neighbour, and large groups of duplicates are split like other data.

Each pass costs a fixed number of comparisons per point. Passes repeat until the target recall is
reached on a sample whose exact neighbours are known. These are used for evaluation only and are
not added to the result.
"""

import logging
import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.picking import top_n_per_group
from playtally.runtime import checkpoint_to_shared_folder, empty_dataframe

logger = logging.getLogger(__name__)

ROWS_PER_TASK = 100_000
# A pass compares each point with at most ``TREES * BLOCK_ROWS`` others.
TREES, BLOCK_ROWS = 4, 128
AUDIT_POINTS = 500
CODE_BITS = 60

NEIGHBOUR_SCHEMA = "id bigint, other_id bigint, similarity double"


def nearest_neighbours(
    points: DataFrame, k: int, tolerance: float = 0.01, target_recall: float = 0.98
) -> DataFrame:
    """Return the top ``k`` neighbours (``other_id``) of each ``id``, ranked by ``place``.

    ``similarity`` is the exact dot product of the pair's unit ``vector`` values. On the evaluation
    sample, at least a ``target_recall`` fraction of the similarities are within ``tolerance`` of
    the exact result for their rank.
    """
    points = checkpoint_to_shared_folder(points.select("id", "vector"))
    num_points = points.count()
    neighbours = empty_dataframe(points.sparkSession, f"{NEIGHBOUR_SCHEMA}, place int")
    if num_points < 2:
        return neighbours.select("id", "place", "other_id", "similarity")
    ids, vectors = zip(*points.orderBy(F.xxhash64("id")).take(AUDIT_POINTS))
    sample = np.array(vectors)
    ground_truth = _collect_similarities(
        _top_k_neighbours(_brute_force_search(points, np.array(ids), sample, k), k)
    )

    for num_passes in count(1):
        candidates = _approximate_search(
            points, sample, k, math.ceil(num_points / ROWS_PER_TASK), seed=num_passes
        )
        neighbours = checkpoint_to_shared_folder(
            _top_k_neighbours(neighbours.drop("place").unionByName(candidates), k)
        )
        retrieved = _collect_similarities(neighbours.where(F.col("id").isin(*ids)))
        hits = [
            retrieved.get(key, -math.inf) >= exact - tolerance
            for key, exact in ground_truth.items()
        ]
        if np.mean(hits) >= target_recall:
            logger.info(
                "%d passes over %d points gave %.3f recall.",
                num_passes,
                num_points,
                np.mean(hits),
            )
            return neighbours.select("id", "place", "other_id", "similarity")


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.repartition("id").dropDuplicates(["id", "other_id"])
    return top_n_per_group(deduplicated, ["id"], [F.desc("similarity"), "other_id"], k)


def _collect_similarities(neighbours: DataFrame) -> dict[tuple[int, int], float]:
    return {(row.id, row.place): row.similarity for row in neighbours.collect()}


def _brute_force_search(
    points: DataFrame, ids: np.ndarray, sample: np.ndarray, k: int
) -> DataFrame:
    """Return the exact top ``k`` neighbours of each sample point within each partition."""

    def search_partition(batches):
        top_scores = np.full((len(ids), k), -np.inf)
        top_ids = np.zeros((len(ids), k), np.int64)
        for batch in batches:
            other_ids = batch["id"].to_numpy()
            similarity = (
                sample @ batch["vector"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            similarity[ids[:, None] == other_ids] = -np.inf
            top_scores = np.hstack([top_scores, similarity])
            top_ids = np.hstack([top_ids, np.broadcast_to(other_ids, similarity.shape)])
            top_k = np.argpartition(top_scores, -k, axis=1)[:, -k:]
            top_scores = np.take_along_axis(top_scores, top_k, 1)
            top_ids = np.take_along_axis(top_ids, top_k, 1)
        columns = {
            "id": ids.repeat(k),
            "other_id": top_ids.ravel(),
            "similarity": top_scores.ravel(),
        }
        yield pa.record_batch(columns).filter(pa.array(np.isfinite(top_scores.ravel())))

    return points.mapInArrow(search_partition, NEIGHBOUR_SCHEMA)


def _approximate_search(
    points: DataFrame, sample: np.ndarray, k: int, num_partitions: int, seed: int
) -> DataFrame:
    """Run one search pass, returning each point's top ``k`` among points that share a leaf."""
    # Hyperplanes through the median split the data evenly even if it lies in a narrow cone.
    hyperplanes = np.random.default_rng(seed).normal(size=(sample.shape[1], CODE_BITS))
    medians = np.median(sample @ hyperplanes, axis=0)
    num_trees = TREES
    leaf_size = max(BLOCK_ROWS, 2 * k + 2)

    def add_lsh_codes(batches):
        for batch in batches:
            bits = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                @ hyperplanes
                > medians
            )
            yield batch.append_column(
                "code", pa.array(bits @ (1 << np.arange(len(medians))))
            )

    def iter_leaves(vectors, rng):
        stack = [np.arange(len(vectors))]
        while stack:
            if len(indices := stack.pop()) <= leaf_size:
                yield indices
            else:
                pivot_a, pivot_b = vectors[rng.choice(indices, 2, replace=False)]
                direction = pivot_a - pivot_b + rng.normal(0, 1e-9, len(pivot_a))
                stack += np.array_split(
                    indices[np.argsort(vectors[indices] @ direction)], 2
                )

    def search_partition(batches):
        if not (batches := list(batches)):
            return
        table = pa.concat_batches(batches)
        ids = table["id"].to_numpy()
        rng = np.random.default_rng(seed)
        vectors = table["vector"].flatten().to_numpy().reshape(len(ids), -1)
        top_scores = np.full((len(ids), k), -np.inf)
        top_indices = np.full((len(ids), k), -1)
        for indices in (
            leaf for _ in range(num_trees) for leaf in iter_leaves(vectors, rng)
        ):
            similarity = np.clip(vectors[indices] @ vectors[indices].T, -1, 1)
            np.fill_diagonal(similarity, -np.inf)
            # Mask previous neighbours that are also in this leaf to avoid duplicate candidates.
            previous_scores = np.where(
                np.isin(top_indices[indices], indices), -np.inf, top_scores[indices]
            )
            candidates = np.hstack(
                [top_indices[indices], np.broadcast_to(indices, similarity.shape)]
            )
            similarity = np.hstack([previous_scores, similarity])
            top_k = np.argpartition(similarity, -k, axis=1)[:, -k:]
            top_scores[indices] = np.take_along_axis(similarity, top_k, 1)
            top_indices[indices] = np.take_along_axis(candidates, top_k, 1)
        columns = {
            "id": ids.repeat(k),
            "other_id": ids[top_indices.ravel()],
            "similarity": top_scores.ravel(),
        }
        yield pa.record_batch(columns).filter(pa.array(np.isfinite(top_scores.ravel())))

    hashed = points.mapInArrow(
        add_lsh_codes, "id bigint, vector array<double>, code bigint"
    )
    return hashed.repartitionByRange(num_partitions, "code", "id").mapInArrow(
        search_partition, NEIGHBOUR_SCHEMA
    )
