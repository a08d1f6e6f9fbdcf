"""Label each connected component of linked documents with its smallest document id."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.components import connected_components
from playtally.operators.joins import skew_join

# Contracting this many edges takes about 100 MB of memory per task.
LINKS_PER_TASK = 1_000_000

StageFn = Callable[[DataFrame], DataFrame]


def compute_component_ids(edges: DataFrame, stage: StageFn) -> DataFrame:
    """Compute the ``component_id`` of every ``doc_id`` in the materialized two-column ``edges`` table.

    Each task contracts a bounded partition of the edges into star graphs. If there is more than
    one partition, the stars are then merged with distributed connected components.
    """
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    partitioned_edges = edges.toDF("left", "right").repartition(num_partitions)
    star_edges = stage(
        partitioned_edges.mapInArrow(
            _contract_to_stars, "doc_id long, component_id long"
        )
    )
    if num_partitions == 1:
        return star_edges
    node_components = connected_components(star_edges)
    component_ids = node_components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labeled_nodes = skew_join(node_components, component_ids, "component")
    return stage(labeled_nodes.select(F.col("node").alias("doc_id"), "component_id"))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find, attaching each edge's larger root to the smaller until no edge spans two trees."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"doc_id": nodes, "component_id": nodes[roots]})
