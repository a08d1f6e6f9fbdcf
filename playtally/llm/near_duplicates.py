"""Find groups of near-duplicate documents with LSH banding over SetSketch registers.

1. Sketch each text once, and deduplicate texts with identical shingle sets.
2. Assign the remaining documents to the same bucket if they match on a band of registers.
3. Compare each bucket member with the bucket's pivot, the member with the largest total size over
   all its buckets. This connects a cluster of near duplicates of any size in linear time.
4. Compare bucket members that are still in different components in bounded tiles, which recovers
   the edges that step 3 misses without capping the bucket size.

Each comparison estimates the similarity from the sketches, then verifies it on the full sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.components import StageFn, compute_component_ids
from playtally.llm.documents import (
    broadcast_if_small,
    inner_join_staged,
    anti_join_staged,
)
from playtally.llm.ragged import Ragged
from playtally.llm.setsketch import SetSketch
from playtally.llm.words import (
    LOWERCASE_TABLE,
    hash_strings,
    hash_ngrams,
    apply_text_udf,
    split_words,
)
from playtally.operators.joins import find_hot_keys, skew_join
from playtally.operators.picking import first_per_group
from playtally.runtime import checkpoint_to_shared_folder, spread, staging

# Target false negative rate: the probability that a pair exactly at the threshold shares no band.
# The rate drops steeply above the threshold.
MISS_RATE = 1e-5

# Skip verification if a pair's estimate is more than this many standard errors below the threshold.
STANDARD_ERRORS = 5

# Target number of blocks per pivot group, and the minimum and maximum block weight (shingles plus
# registers), which take precedence. A task holds two blocks at a time.
BLOCKS = 64
MIN_BLOCK_WEIGHT = 32_000
BLOCK_WEIGHT = 2_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings and the executor-side functions that apply them."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketch: SetSketch = SetSketch()

    @property
    def band_width(self) -> int:
        """The largest number of registers per band, up to eight, that satisfies ``MISS_RATE``."""
        for width in range(8, 1, -1):
            if (1 - self.threshold**width) ** (
                self.sketch.registers // width
            ) <= MISS_RATE:
                return width
        return 1

    @property
    def bands(self) -> int:
        return self.sketch.registers // self.band_width

    def shingles(self, texts: pa.StringArray) -> Ragged:
        words = split_words(texts, LOWERCASE_TABLE)
        return hash_ngrams(
            words.mapped(hash_strings(words.vocabulary)), self.shingle_words
        ).distinct()

    def summaries(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the size, 128-bit digest and sketch of each text's shingle set."""
        sets = self.shingles(texts)
        digests = pa.array([xxhash.xxh3_128_digest(row) for row in sets], pa.binary())
        columns = [pa.array(sets.sizes), digests, self._registers(sets)]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "registers"]
        )

    def evidence(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the full shingle set and the sketch of each text."""
        sets = self.shingles(texts)
        columns = [
            sets.holding(sets.values.view(np.int64)).to_lists(),
            self._registers(sets),
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "registers"])

    def links_in(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's probe rows with its partner rows; return edges that merge components.

        A pair can occur in several pivot groups. To avoid repeated work, it is compared only if
        its first shared band is among the probe's ``bands`` in this tile.
        """
        ids, sides, is_minority = (
            tile[name].to_numpy() for name in ("doc_id", "side", "is_stray")
        )
        components = tile["component_id"].to_numpy().copy()
        sets = Ragged.of_lists(tile["shingles"].combine_chunks())
        sets = sets.holding(sets.values.view(np.uint64))
        registers = np.frombuffer(b"".join(tile["registers"].to_numpy()), np.uint8)
        registers = registers.reshape(len(ids), -1)
        keys = self._band_keys(registers)
        bands = Ragged.of_lists(tile["bands"].combine_chunks())
        partners = np.flatnonzero(tile["is_partner"].to_numpy())
        edges = []
        for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
            disjoint = (sides[partners] != sides[probe]) & (
                components[partners] != components[probe]
            )
            # A pair of minority rows occurs twice, with roles swapped, so keep only one ordering.
            candidates = partners[
                disjoint & (~is_minority[partners] | (ids[partners] > ids[probe]))
            ]
            shared = keys[candidates] == keys[probe]
            candidates = candidates[
                shared.any(axis=1) & np.isin(shared.argmax(axis=1), bands[probe])
            ]
            for neighbor in self._resembling(probe, candidates, registers, sets):
                if components[neighbor] != components[probe]:
                    components[components == components[neighbor]] = components[probe]
                    edges.append((ids[probe], ids[neighbor]))
        left, right = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"left": left, "right": right})

    def _resembling(
        self, probe: int, candidates: np.ndarray, registers: np.ndarray, sets: Ragged
    ) -> np.ndarray:
        if not len(candidates):
            return candidates
        probe_set = sets[probe]
        estimates = self.sketch.jaccard(
            registers[probe],
            len(probe_set),
            registers[candidates],
            sets.sizes[candidates],
        )
        variance = (
            max(self.threshold * (1 - self.threshold), 0.05) / self.sketch.registers
        )
        candidates = candidates[
            estimates >= self.threshold - STANDARD_ERRORS * math.sqrt(variance)
        ]
        candidate_sets = sets.take(candidates)
        nearest = probe_set.take(
            np.searchsorted(probe_set, candidate_sets.values), mode="clip"
        )
        intersection = candidate_sets.holding(nearest == candidate_sets.values).reduce(
            np.add
        )
        min_jaccard = Fraction(self.threshold).limit_denominator(1_000_000)
        union = len(probe_set) + candidate_sets.sizes - intersection
        return candidates[
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator
        ]

    def _registers(self, sets: Ragged) -> pa.BinaryArray:
        sizes = np.full(len(sets), self.sketch.registers)
        return Ragged.of_sizes(self.sketch.of(sets).reshape(-1), sizes).to_binary()

    def _band_keys(self, registers: np.ndarray) -> np.ndarray:
        bands, width = self.bands, self.band_width
        band_bytes = registers[:, : bands * width].reshape(len(registers), bands, width)
        return band_bytes @ (np.uint64(256) ** np.arange(width, dtype=np.uint64))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each text is represented by its
    distinct shingles, or by its whole word sequence if it is shorter than one shingle. Two
    documents share an edge if the Jaccard similarity of their sets is at least the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null or blank texts match nothing. Rows with a null id match nothing, have a null component and
    are kept. Rows that share an id are treated as one document with the union of their edges.
    """
    texts = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    summary = apply_text_udf(
        config.summaries, "n_shingles long, digest binary, registers binary"
    )
    with staging(docs.sparkSession) as stage:
        sketches = stage(
            texts.select("doc_id", summary.alias("set")).select("doc_id", "set.*")
        )
        valid_sketches = sketches.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        unique_docs = stage(first_per_group(valid_sketches, ["digest"], ["doc_id"]))
        components = _assign_components(
            _build_lsh_buckets(unique_docs, config, stage), texts, config, stage
        )

        digest_components = unique_docs.join(components, "doc_id", "left").select(
            "digest", F.coalesce("component_id", "doc_id").alias("smallest")
        )
        assigned = skew_join(sketches.drop("registers"), digest_components, "digest")
        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")
        )
        is_kept = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
        return checkpoint_to_shared_folder(
            assigned.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first.
    """
    groups = find_near_duplicate_groups(docs, config).where(F.col("doc_id").isNotNull())
    id_stats = groups.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = checkpoint_to_shared_folder(
        id_stats.where(~F.col("kept") | (F.col("rows") > 1))
    )
    doc_id = F.col("doc_id").cast("long")
    unaffected_docs = anti_join_staged(docs, doc_id, affected.select("doc_id"))
    duplicate_ids = affected.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("first")
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    duplicate_rows = docs.join(
        broadcast_if_small(duplicate_ids), join_condition, "left_semi"
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(first_row)
    return unaffected_docs.union(deduplicated.select("first.*"))


def _build_lsh_buckets(
    unique_docs: DataFrame, config: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Return one row per document per non-singleton bucket, with the bucket size as ``count``."""
    band_bytes = F.substring(
        "registers", F.col("band") * config.band_width + 1, config.band_width
    )
    banded = unique_docs.withColumn("band", F.explode(_all_band_indices(config)))
    entries = banded.select(
        F.xxhash64("band", band_bytes).alias("bucket"),
        "band",
        "doc_id",
        (F.col("n_shingles") + config.sketch.registers).alias("weight"),
    )
    shared_buckets = stage(entries.groupBy("bucket").count().where(F.col("count") > 1))
    return stage(_filter_by_groups(entries, shared_buckets, "bucket"))


def _assign_components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Return the ``component_id`` of every bucket member that has at least one edge."""
    candidates = stage(members.groupBy("doc_id").agg(F.sum("count").alias("company")))
    feature_col = apply_text_udf(
        config.evidence, "shingles array<long>, registers binary"
    ).alias("found")
    candidate_texts = inner_join_staged(
        texts, candidates.select("doc_id"), "doc_id"
    ).distinct()
    features = stage(
        candidate_texts.select("doc_id", feature_col).select("doc_id", "found.*")
    )
    pivot_groups = stage(
        _group_by_pivot(members, broadcast_if_small(candidates), stage)
    )

    is_pivot = F.col("doc_id") == F.col("group")
    split_by_pivot = pivot_groups.withColumns(
        {
            "side": is_pivot.cast("long"),
            "component_id": F.col("doc_id"),
            "bands": _all_band_indices(config),
        }
    )
    pivot_components = compute_component_ids(
        _find_cross_component_edges(split_by_pivot, features, config, stage), stage
    )

    component_id = F.coalesce("component_id", "doc_id")
    non_pivots = pivot_groups.where(~is_pivot).join(
        broadcast_if_small(pivot_components), "doc_id", "left"
    )
    non_pivots = non_pivots.withColumns(
        {"side": component_id, "component_id": component_id}
    )
    edges = _find_cross_component_edges(non_pivots, features, config, stage)
    return compute_component_ids(pivot_components.union(edges), stage)


def _all_band_indices(config: SimilarityConfig) -> Column:
    return F.sequence(F.lit(0), F.lit(config.bands - 1))


def _group_by_pivot(
    members: DataFrame, candidates: DataFrame, stage: StageFn
) -> DataFrame:
    """Return one row per document and pivot (``group``), with the ``bands`` that use that pivot.

    The most central document of a large cluster is the pivot of nearly all its buckets, so each
    document and its shingle set are shuffled about once rather than once per band.
    """
    pivot = F.max(F.struct("company", "doc_id"))["doc_id"].alias("group")
    pivots = stage(
        members.join(candidates, "doc_id").groupBy("bucket", "count").agg(pivot)
    )
    with_pivots = _filter_by_groups(members.drop("count"), pivots, "bucket")
    return with_pivots.groupBy("group", "doc_id", "weight").agg(
        F.collect_set("band").alias("bands")
    )


def _find_cross_component_edges(
    members: DataFrame, features: DataFrame, config: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Return edges between similar members of a ``group`` that have different ``side`` values.

    Members outside the side with the largest total weight are minority rows (``is_stray``). Each
    tile pairs one block of a group's minority rows (probes) with one block of all its members
    (partners).
    """
    total_weight = F.sum("weight")
    sides = members.groupBy("group", "side").agg(
        F.count("*").alias("count"), total_weight.alias("weight")
    )
    block_weight = F.least(
        F.greatest(total_weight / BLOCKS, F.lit(MIN_BLOCK_WEIGHT)), F.lit(BLOCK_WEIGHT)
    )
    layout = sides.groupBy("group").agg(
        F.sum("count").alias("count"),
        F.max(F.struct("weight", "side"))["side"].alias("main"),
        F.least(F.ceil(total_weight / block_weight), F.sum("count")).alias(
            "partner_blocks"
        ),
        F.least(
            F.ceil((total_weight - F.max("weight")) / block_weight), F.sum("count")
        ).alias("probe_blocks"),
    )
    mixed_groups = _filter_by_groups(
        members, stage(layout.where(F.col("probe_blocks") > 0)), "group"
    )

    def tile_key(probe_index: Column, partner_index: Column) -> Column:
        return F.struct(probe_index.alias("probes"), partner_index.alias("partners"))

    def block_indices(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    is_minority = F.col("side") != F.col("main")
    probe_block = F.pmod(F.xxhash64("doc_id"), "probe_blocks")
    partner_block = F.pmod(F.xxhash64("doc_id"), "partner_blocks")
    partner_tiles = F.transform(
        block_indices("probe_blocks"), lambda i: tile_key(i, partner_block)
    )
    probe_tiles = F.transform(
        block_indices("partner_blocks"), lambda i: tile_key(probe_block, i)
    )
    tile_keys = F.when(
        is_minority, F.array_union(partner_tiles, probe_tiles)
    ).otherwise(partner_tiles)
    exploded = mixed_groups.join(features, "doc_id").withColumn(
        "tile", F.explode(tile_keys)
    )
    tiles = exploded.select(
        *(
            "group",
            "tile",
            "bands",
            "doc_id",
            "side",
            "component_id",
            "shingles",
            "registers",
        ),
        is_minority.alias("is_stray"),
        (is_minority & (F.col("tile.probes") == probe_block)).alias("is_probe"),
        (F.col("tile.partners") == partner_block).alias("is_partner"),
    ).groupBy("group", "tile")
    return stage(
        tiles.applyInArrow(lambda rows: config.links_in(rows), "left long, right long")
    )


def _filter_by_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``groups`` on ``key``, handling skewed keys.

    ``groups`` must be materialized and have a ``count`` column with the number of rows per key.
    """
    joined = skew_join(
        rows, broadcast_if_small(groups), key, find_hot_keys(groups, key)
    )
    return joined.where(F.col("count").isNotNull())
