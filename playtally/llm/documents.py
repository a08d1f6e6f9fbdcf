"""Join lookup tables and scan results to documents while shuffling as little text as possible."""

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With a few short values per entry, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ENTRIES = 500_000

# Blocked Bloom filter: the number of 64-bit blocks, and the bits each key sets within one block.
SIEVE_CELLS, SIEVE_BITS = 2**20, 4

# Keys per block at which the Bloom filter saturates, with a false positive rate of about 50%.
FULL_CELL = 28


def document_key() -> Column:
    """Build a join key from the ID and content hash, so null and duplicate IDs join correctly."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("content"))


def is_broadcastable(
    staged_df: DataFrame, entries_per_row: Column | None = None
) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast.

    ``entries_per_row`` gives the size of a row that contains arrays; by default a row counts as 1.
    """
    total_entries = (
        staged_df.agg(
            F.sum(F.lit(1) if entries_per_row is None else entries_per_row)
        ).first()[0]
        or 0
    )
    return total_entries <= MAX_BROADCAST_ENTRIES


def broadcast_if_small(
    staged_df: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Count a materialized DataFrame and hint a broadcast join if small, else a sort-merge join."""
    return (
        F.broadcast(staged_df)
        if is_broadcastable(staged_df, entries_per_row)
        else staged_df.hint("merge")
    )


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``rows``.

    At most ``SIEVE_CELLS`` pairs of integers are broadcast, regardless of the number of keys. The
    false positive rate is under 0.1% with one million keys and about 5% with ten million.
    """
    return rows.join(*_build_bloom_filter(keys_df.select(key), F.col(key)), "left_semi")


def transform_matching_rows(
    rows: DataFrame,
    key: Column,
    keys_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_fn``, a shuffle join that affects only rows with a ``key`` in ``keys_df``.

    ``keys_df`` must be materialized and have one column of the key's type. Rows rejected by its
    Bloom filter bypass the join, so they are read twice but never shuffled. The filter is skipped
    if it would be saturated.
    """
    if keys_df.count() > FULL_CELL * SIEVE_CELLS:
        return transform_fn(rows)
    bloom_filter = _build_bloom_filter(keys_df, key)
    return transform_fn(rows.join(*bloom_filter, "left_semi")).union(
        rows.join(*bloom_filter, "left_anti")
    )


def anti_join_staged(rows: DataFrame, key: Column, staged_df: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in ``staged_df``, which has one column of the key's type."""
    key_col = f"key_{uuid.uuid4().hex}"
    keys_df = staged_df.toDF(key_col)
    join_condition = key == F.col(key_col)
    if is_broadcastable(keys_df):
        return rows.join(F.broadcast(keys_df), join_condition, "left_anti")
    return transform_matching_rows(
        rows,
        key,
        keys_df,
        lambda df: df.join(keys_df.hint("merge"), join_condition, "left_anti"),
    )


def inner_join_staged(
    rows: DataFrame,
    staged_df: DataFrame,
    key: str,
    entries_per_row: Column | None = None,
) -> DataFrame:
    """Inner join large rows to a materialized DataFrame that matches only a few of them.

    ``staged_df`` is broadcast if small. Otherwise only rows that pass a Bloom filter are shuffled.
    """
    if is_broadcastable(staged_df, entries_per_row):
        return rows.join(F.broadcast(staged_df), key)
    return apply_bloom_filter(rows, staged_df, key).join(staged_df.hint("merge"), key)


def join_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    entries_per_row: Column,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join per-document results and add or replace the columns from ``derive_columns``.

    ``results_df`` must be materialized, with at most one row per ``_document`` and its row size
    given by ``entries_per_row``. ``derive_columns`` receives that row as a struct, or null if there
    is none. Other columns of ``docs`` are unchanged. Text is shuffled only if the results are too
    large to broadcast and the text is still needed after the join.
    """
    key_col, result_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "finding")
    )
    struct_df = broadcast_if_small(results_df, entries_per_row).select(
        F.struct("*").alias(result_col)
    )
    keyed_df = docs.withColumn(key_col, document_key())
    joined_df = keyed_df.join(
        struct_df, F.col(key_col) == F.col(result_col)["_document"], "left"
    )
    return joined_df.withColumns(derive_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def _build_bloom_filter(keys_df: DataFrame, key: Column) -> tuple[DataFrame, Column]:
    """Return the Bloom filter blocks for ``keys_df`` and the join condition that probes ``key``."""
    block_index, bitmask = _hash_to_bloom_position(keys_df[0])
    bitmasks_df = keys_df.groupBy(block_index).agg(F.bit_or(bitmask))
    blocks_df = bitmasks_df.toDF(
        *(f"{prefix}_{uuid.uuid4().hex}" for prefix in ("cell", "bits"))
    )
    block_index, bitmask = _hash_to_bloom_position(key)
    return F.broadcast(blocks_df), (block_index == blocks_df[0]) & (
        bitmask.bitwiseAND(F.bitwise_not(blocks_df[1])) == 0
    )


def _hash_to_bloom_position(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(SIEVE_BITS)
    )
    single_bit_masks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = reduce(lambda acc, mask: acc.bitwiseOR(mask), single_bit_masks)
    return F.shiftright(key_hash, 6 * SIEVE_BITS).bitwiseAND(SIEVE_CELLS - 1), bitmask
