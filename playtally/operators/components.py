"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration labels every node with a low-hash node at most two hops away, then merges nodes with
the same label. This removes a constant fraction of the nodes regardless of graph topology: a star
contracts in one iteration, and a long path in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import find_hot_keys, skew_join
from playtally.runtime import checkpoint_to_shared_folder, staging


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the two-column ``edges`` to a representative of its ``component``.

    Nodes whose only edge is a self-loop are singleton components and are omitted.
    """
    # Stage each iteration as a table because a checkpoint inherits the size estimate of its plan.
    # Joins multiply these estimates, and after a dozen iterations they have millions of digits.
    with staging(edges.sparkSession) as stage:
        current_edges = stage(_symmetrize_edges(edges.toDF("node", "neighbour")))
        label_maps = []
        while not current_edges.isEmpty():
            neighbour_stats = stage(
                _summarize_neighbours(current_edges, seed=len(label_maps))
            )
            hot_keys = find_hot_keys(neighbour_stats, "node")
            labels = neighbour_stats.select(
                F.col("node").alias("via"), F.col("best").alias("component")
            )
            label_map = stage(
                skew_join(neighbour_stats, labels, "via", hot_keys).select(
                    "node", "component"
                )
            )
            label_maps.append(label_map)
            # Relabel one endpoint and reverse the edge; two rounds cover both endpoints.
            for _ in range(2):
                current_edges = skew_join(
                    current_edges, label_map, "node", hot_keys
                ).select("neighbour", "component")
                current_edges = current_edges.toDF("node", "neighbour")
            current_edges = stage(_symmetrize_edges(current_edges))

        # Propagate the final labels from the most contracted graph back to the original.
        components = (
            label_maps.pop() if label_maps else current_edges.toDF("node", "component")
        )
        for label_map in reversed(label_maps):
            joined = skew_join(
                label_map, components.toDF("component", "final"), "component"
            )
            final_label = F.coalesce("final", "component").alias("component")
            components = stage(joined.select("node", final_label))
        return checkpoint_to_shared_folder(components)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return each remaining edge once in each direction."""
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    non_loop_edges = edges.where(F.col("node") != F.col("neighbour"))
    return non_loop_edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reversed_edge))
    ).distinct()


def _summarize_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree (``count``), lowest-hash neighbour (``via``) and label (``best``).

    ``best`` is whichever of ``via`` and the node itself has the lower hash.
    """
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "neighbour")
    )
    min_neighbour = F.min_by("neighbour", neighbour_hash)
    label = F.when(F.min(neighbour_hash) < node_hash, min_neighbour).otherwise(
        F.col("node")
    )
    per_node = edges.groupBy("node")
    return per_node.agg(
        F.count("*").alias("count"), min_neighbour.alias("via"), label.alias("best")
    )
