"""Pack pieces into training sequences by minimum bin slack (Gupta and Ho, 1999).

Sequences are filled one at a time. Each is seeded with the longest remaining piece, since that
piece must be placed anyway (Fleszar and Hindi, 2002). A bitset subset-sum search over the other
lengths then finds the combination that leaves the least slack.

Pieces are hash-partitioned into shards that are packed independently. Each shard has about the
same length distribution, and wastes little space outside its last sequence.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.documents import broadcast_if_small
from playtally.runtime import checkpoint_to_shared_folder


def pack(pieces: DataFrame, capacity: int, pieces_per_shard: int = 50_000) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, so that no sequence exceeds ``capacity``.

    ``pieces`` must have a ``length`` column. Pieces are laid out contiguously from offset 0, and
    duplicate rows are placed separately. Rows whose length is null, below 1 or above ``capacity``
    get nulls. Only lengths are shuffled to plan the sequences.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    # Checkpoint the generated row ids so that recomputation after executor loss cannot change them.
    indexed = checkpoint_to_shared_folder(
        wrapped.withColumn("number", F.monotonically_increasing_id())
    )
    lengths = indexed.select(
        "number", F.col("piece.length").cast("long").alias("length")
    )
    lengths = checkpoint_to_shared_folder(
        lengths.where(F.col("length").between(1, capacity))
    )
    num_shards = max(1, math.ceil(lengths.count() / pieces_per_shard))
    assignments = lengths.groupBy(
        F.pmod(F.xxhash64("number"), F.lit(num_shards))
    ).applyInArrow(
        lambda shard: _place(shard, capacity),
        "number long, sequence_id long, offset long",
    )
    packed = indexed.join(
        broadcast_if_small(checkpoint_to_shared_folder(assignments)), "number", "left"
    )
    return packed.select("piece.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``length``, ``ids`` and ``segments`` per ``sequence_id``."""
    segment = F.struct("offset", "length", "doc_id", "piece")
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)).alias(
            "ids"
        ),
        F.sort_array(F.collect_list(segment)).alias("segments"),
    )


def generate_bin_patterns(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield ``(pattern, repeats)`` pairs that cover ``length_counts``, the pieces per length."""
    length_counts, lengths = dict(length_counts), sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        pattern = [
            longest,
            *_solve_subset_sum(lengths, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        # Removing pieces cannot enable a better pattern, so repeat this one as often as possible.
        pattern_counts = Counter(pattern)
        repeats = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def _solve_subset_sum(
    lengths: list[int], length_counts: dict[int, int], capacity: int
) -> list[int]:
    """Return the piece lengths with the largest sum that does not exceed ``capacity``.

    Bit n of ``reachable`` is set once a subset sums to n. Long pieces are tried first, which saves
    the short ones to fill gaps in later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        # Binary decomposition: batches of 1, 2, 4 and so on can add up to any piece count.
        remaining = min(length_counts[length], capacity // length)
        batch_size = 1
        while remaining:
            count = min(batch_size, remaining)
            steps.append((length, count, reachable))
            reachable |= (reachable << length * count) & capacity_mask
            remaining = remaining - count
            batch_size = batch_size * 2
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected += [length] * count
            total -= length * count
    return selected


def _place(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard. Each sequence's id is the row id (``number``) of its first piece."""
    shard = shard.sort_by([("length", "ascending"), ("number", "ascending")])
    row_ids = shard["number"].to_numpy()
    length_stats = np.unique(
        shard["length"].to_numpy(), return_index=True, return_counts=True
    )
    lengths, first_indices, counts = (column.tolist() for column in length_stats)
    next_index = dict(zip(lengths, first_indices))
    sequence_ids = np.empty_like(row_ids)
    offsets = np.empty_like(row_ids)
    for pattern, repeats in generate_bin_patterns(dict(zip(lengths, counts)), capacity):
        bin_ids = row_ids[next_index[pattern[0]] :][:repeats]
        offset = 0
        for length in pattern:
            rows = slice(next_index[length], next_index[length] + repeats)
            sequence_ids[rows], offsets[rows] = bin_ids, offset
            next_index[length], offset = rows.stop, offset + length
    return pa.table({"number": row_ids, "sequence_id": sequence_ids, "offset": offsets})
