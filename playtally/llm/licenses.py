"""Detect license text with an exact set-similarity join between text blocks and templates.

A block is a sliding window with the same word count as the template. The first pass counts template
words across the corpus to order them by ascending frequency. The second pass runs the join using
the filters of Xiao, Wang, Lin and Yu (2008). The filters produce no false negatives, and no text is
shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.license_templates import TEMPLATES, LicenseTemplate
from playtally.llm.ragged import Ragged, build_ranges
from playtally.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    apply_text_udf,
    iter_text_slices,
    split_words,
)
from playtally.runtime import spread

MATCH_SCHEMA = (
    "struct<template: int, label: string, start: long, end: long, containment: double>"
)

# Templates are serialized with every task, so their total size is capped.
MAX_TEMPLATE_WORDS = 2_000_000

# Batch size, in words, for verifying candidate blocks.
WORDS_PER_CHECK = 2**20

OUT_OF_VOCABULARY = -1


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of every block that matches a template.

    Each match has a ``template`` index, a ``label``, zero-based ``start`` and exclusive ``end`` word
    offsets, and a ``containment`` score. Words are runs of digits, letters and non-ASCII characters,
    with ASCII letters lowercased. Text shorter than a template is a single block, and null text is
    treated as empty. All rows are preserved; existing columns with the output names are overwritten.
    """
    template_words = _tokenize_templates(templates)
    docs = spread(docs)
    count_fn = partial(_count_words, vocabulary=template_words.vocabulary)
    counts_df = docs.select("text").mapInArrow(count_fn, "word long, count long")
    frequencies = np.zeros(len(template_words.vocabulary), np.int64)
    for word_id, total in counts_df.groupBy("word").sum("count").collect():
        frequencies[word_id] = total

    index = TemplateIndex(templates, template_words, frequencies)
    scan_result = apply_text_udf(
        index.scan, f"n_words long, licenses array<{MATCH_SCHEMA}>"
    )
    output_columns = {name: F.col("licenses")[name] for name in ("n_words", "licenses")}
    return docs.withColumn("licenses", scan_result).withColumns(output_columns)


def _tokenize_templates(templates: Sequence[LicenseTemplate]) -> Words:
    words = split_words(
        pa.array([template.text for template in templates], pa.string()),
        ALPHANUMERIC_TABLE,
    )
    if not words.codes.sizes.all() or not all(
        0 < template.containment <= 1 for template in templates
    ):
        raise ValueError(
            "Every template needs a word, and a containment above 0 and up to 1."
        )
    if len(words.codes.values) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time."
        )
    return words


def _encode_with_vocabulary(
    texts: pa.StringArray, vocabulary: pa.StringArray
) -> Ragged:
    """Encode each word as its index in ``vocabulary``, or ``OUT_OF_VOCABULARY`` if absent."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    return words.mapped(
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(OUT_OF_VOCABULARY)
        .to_numpy()
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.StringArray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            word_ids = _encode_with_vocabulary(texts, vocabulary).values
            counts += np.bincount(
                word_ids[word_ids != OUT_OF_VOCABULARY], minlength=len(counts)
            )
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"word": seen_ids, "count": counts[seen_ids]})


class TemplateIndex:
    """The template side of the join. Token IDs are word frequency ranks, with 0 for the rarest."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        words: Words,
        frequencies: np.ndarray,
    ):
        frequency_order = np.argsort(frequencies, kind="stable")
        self.templates = list(templates)
        self.vocabulary = words.vocabulary.take(frequency_order)
        self.sequences = words.mapped(np.argsort(frequency_order))

    def scan(self, texts: pa.StringArray) -> pa.StructArray:
        tokens = _encode_with_vocabulary(texts, self.vocabulary)
        in_vocab_positions = np.flatnonzero(tokens.values != OUT_OF_VOCABULARY)
        postings = Ragged.of_sizes(
            in_vocab_positions[
                np.argsort(tokens.values[in_vocab_positions], kind="stable")
            ],
            np.bincount(
                tokens.values[in_vocab_positions], minlength=len(self.vocabulary)
            ),
        )
        matches = [[] for _ in range(len(texts))]
        for template_index, (template, sequence) in enumerate(
            zip(self.templates, self.sequences)
        ):
            template_tokens = np.unique(sequence)
            min_overlap = max(
                1, math.ceil(template.containment * len(template_tokens) - 1e-9)
            )
            blocks = _find_candidate_blocks(
                tokens,
                in_vocab_positions,
                postings,
                template_tokens,
                min_overlap,
                len(sequence),
            )
            batch_size = max(1, WORDS_PER_CHECK // len(sequence))
            for batch in (
                blocks[i : i + batch_size] for i in range(0, len(blocks), batch_size)
            ):
                overlaps = _count_shared_tokens(
                    tokens.values, batch, sequence, template.verbatim
                )
                for text_index, start, end, overlap in np.c_[batch, overlaps][
                    overlaps >= min_overlap
                ].tolist():
                    start = start - tokens.offsets[text_index]
                    end = end - tokens.offsets[text_index]
                    matches[text_index].append(
                        (
                            template_index,
                            template.label,
                            start,
                            end,
                            overlap / len(template_tokens),
                        )
                    )
        field_types = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.float64())
        match_type = pa.struct(
            zip(("template", "label", "start", "end", "containment"), field_types)
        )
        columns = [pa.array(tokens.sizes), pa.array(matches, pa.list_(match_type))]
        return pa.StructArray.from_arrays(columns, ["n_words", "licenses"])


def _find_candidate_blocks(
    tokens: Ragged,
    in_vocab_positions: np.ndarray,
    postings: Ragged,
    template_tokens: np.ndarray,
    min_overlap: int,
    width: int,
) -> np.ndarray:
    """Return (text index, start, end) for each block that could reach ``min_overlap``."""
    # Prefix filter: a block with none of the rarest tokens cannot reach the minimum overlap.
    prefix = template_tokens[: len(template_tokens) - min_overlap + 1]
    prefix_positions = np.sort(postings.take(prefix).values)
    text_indices = np.searchsorted(tokens.offsets, prefix_positions, side="right") - 1
    text_starts = tokens.offsets[text_indices]
    text_ends = tokens.offsets[text_indices + 1]
    stops = np.minimum(prefix_positions, np.maximum(text_ends - width, text_starts)) + 1
    prev_stops = np.concatenate([[0], stops])[:-1]
    start_ranges = build_ranges(
        np.maximum.reduce([prefix_positions - width + 1, text_starts, prev_stops]),
        stops,
    )
    starts = start_ranges.values
    text_indices = text_indices[start_ranges.owners]
    blocks = np.stack(
        [
            text_indices,
            starts,
            np.minimum(starts + width, tokens.offsets[text_indices + 1]),
        ],
        axis=1,
    )

    def count_per_block(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(positions, blocks[:, 2]) - np.searchsorted(
            positions, blocks[:, 1]
        )

    # Length filter: the block must contain enough in-vocabulary tokens.
    blocks = blocks[count_per_block(in_vocab_positions) >= min_overlap]
    if not len(blocks):
        return blocks
    # Positional filter: beyond the prefix, the overlap can grow by at most the length of the
    # shorter of the two suffixes in the global token order.
    suffix_counts = count_per_block(
        in_vocab_positions[tokens.values[in_vocab_positions] > prefix[-1]]
    )
    return blocks[
        count_per_block(prefix_positions)
        + np.minimum(len(template_tokens) - len(prefix), suffix_counts)
        >= min_overlap
    ]


def _count_shared_tokens(
    tokens: np.ndarray, blocks: np.ndarray, sequence: np.ndarray, verbatim: bool
) -> np.ndarray:
    """Count the distinct tokens each block shares with a template.

    If ``verbatim`` is set, the count is 0 for any block that is not an exact match.
    """
    positions = blocks[:, 1:2] + np.arange(len(sequence))
    block_tokens = np.where(
        positions < blocks[:, 2:3],
        tokens.take(positions, mode="clip"),
        OUT_OF_VOCABULARY,
    )
    is_exact_match = (block_tokens == sequence).all(axis=1)
    block_tokens = np.sort(
        np.where(np.isin(block_tokens, sequence), block_tokens, OUT_OF_VOCABULARY),
        axis=1,
    )
    overlaps = np.count_nonzero(
        np.diff(block_tokens, axis=1, prepend=OUT_OF_VOCABULARY), axis=1
    )
    return overlaps * is_exact_match if verbatim else overlaps
