"""Similarity self-join on edit distance, without an all-pairs comparison.

Each text is split into evenly sized segments. Up to ``max_distance`` edits affect at most that many
segments; the rest appear unchanged in the other text, offset by the preceding insertions and
deletions (Li, Deng, Wang and Feng, 2011). Each text is therefore indexed by one signature per
combination of omitted segments, and probes the index for texts of equal or shorter length. Two
texts become candidates only if most of their characters match, and the cost per text is linear in
its length.
"""

from functools import partial
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.runtime import portioned

# Number of segments retained in each signature, regardless of the maximum distance.
MIN_MATCHING_SEGMENTS = 5


def find_pairs_within_distance(texts: DataFrame, max_distance: int) -> DataFrame:
    """Return ``id``, ``other_id`` and ``distance`` once for each pair within ``max_distance``.

    ``texts`` must be a materialized table with a unique ``id`` and a ``text``. Deduplicate identical
    texts first. All joins are forced to shuffle: each text has well over a hundred signatures, but
    Spark estimates them at no more than the size of ``texts`` and would try to broadcast them.
    """
    num_segments = max_distance + MIN_MATCHING_SEGMENTS
    omitted_segments = [
        list(combo) for combo in combinations(range(num_segments), max_distance)
    ]
    variants = texts.select("id", "text").withColumn(
        "left_out", F.explode(F.lit(omitted_segments))
    )

    def build_signatures(length_deltas: list[list[int]]) -> DataFrame:
        exploded = variants.withColumn("growth", F.explode(F.lit(length_deltas)))
        return exploded.select(
            "id", _segment_signature(max_distance, num_segments).alias("signature")
        )

    length_deltas = [
        list(deltas)
        for deltas in product(
            range(-max_distance, max_distance + 1), repeat=max_distance
        )
        if sum(map(abs, deltas)) <= max_distance and sum(deltas) >= 0
    ]
    partition_by = partial(
        portioned, size=texts.count() * len(omitted_segments) * len(length_deltas)
    )
    index = partition_by(
        build_signatures([[0] * max_distance]).toDF("other_id", "signature"),
        "signature",
    )
    candidates = partition_by(build_signatures(length_deltas), "signature").join(
        index.hint("shuffle_hash"), "signature"
    )
    candidates = candidates.where(F.col("id") != F.col("other_id"))
    pairs = candidates.select(F.least("id", "other_id"), F.greatest("id", "other_id"))
    pairs = partition_by(pairs.toDF("id", "other_id"), "id").distinct()

    text_lookup = texts.select("id", "text").hint("shuffle_hash")
    text_pairs = pairs.join(text_lookup, "id")
    text_pairs = text_pairs.join(text_lookup.toDF("other_id", "other_text"), "other_id")
    distance = F.levenshtein("text", "other_text", max_distance).alias("distance")
    return text_pairs.select("id", "other_id", distance).where(F.col("distance") >= 0)


def _segment_signature(max_distance: int, num_segments: int) -> Column:
    """Hash the segments that remain after omitting those in ``left_out``.

    Boundaries are those of a source text whose omitted segments changed in length by ``growth``.
    """
    length_deltas = [F.col("growth")[i] for i in range(max_distance)]
    source_length = F.length("text") - sum(length_deltas, F.lit(0))

    def segment_start(segment: Column) -> Column:
        return F.floor(segment.cast("long") * source_length / num_segments).cast("int")

    omitted_segments = [F.col("left_out")[i] for i in range(max_distance)]
    starts = [F.lit(0), *(segment_start(segment + 1) for segment in omitted_segments)]
    ends = [*map(segment_start, omitted_segments), source_length]
    substrings = [
        F.substring("text", start + sum(length_deltas[:i], F.lit(1)), end - start)
        for i, (start, end) in enumerate(zip(starts, ends))
    ]
    return F.xxhash64(source_length, *omitted_segments, *substrings)
