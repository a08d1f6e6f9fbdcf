"""Compare token ids with the reference tokenizer, and bin packing with an exhaustive search."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm import queries
from playtally.llm.packing import generate_bin_patterns, pack, sequences
from playtally.llm.tokens import build_encoder, tokenize_documents
from tests.llm.texts import with_conflicting_columns, make_df, random_prose, read_rows
from tests.tables import collect_rows, sorted_rows


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list, name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_tightly_packed(packed_df, capacity: int, spare_sequences: int) -> None:
    rows = sorted_rows(packed_df, "sequence_id", "offset", "length")
    for _, sequence_rows in groupby(rows, key=lambda row: row[0]):
        _, offsets, lengths = zip(*sequence_rows)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    min_sequences = -(-sum(row[2] for row in rows) // capacity)
    assert len({row[0] for row in rows}) <= min_sequences + spare_sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(0)
    encode = build_encoder(Tokenizer.from_file(tokenizer_path(name)))
    fragments = [
        *" \n\t\x0b\x1c\x00\xa0 ́.,`'!",
        *"sSΣİé7😀中",
        "it",
        "'ll",
        "Word",
        "ǅ",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    for size in (0, 1, 300, 300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(size)
        ]
        texts += [random_prose(rng, size)]
        assert [row.tolist() for row in encode(pa.array(texts))] == reference_token_ids(
            texts, name
        )


@given(st.lists(st.integers(1, 30), max_size=25))
@settings(deadline=None, database=None)
def test_each_bin_maximizes_fill_and_includes_longest_piece(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in generate_bin_patterns(Counter(lengths), 30):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in others:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert pattern[0] == longest and sum(pattern) == max(subset_sums)
            remaining.subtract(pattern)
    assert not any(remaining.values())


def test_sequences_preserve_all_document_tokens(at_scale):
    rng = random.Random(0)
    texts = [None, "", "a " * 62, "a " * 63, "a " * 64, *[random_prose(rng, 2)] * 50]
    texts += [random_prose(rng, rng.choice([1, 1, 2, 3, 40])) for _ in range(150)]
    docs_df = with_conflicting_columns(make_df(at_scale, "documents", enumerate(texts)))
    packed_df = pack(
        tokenize_documents(docs_df, tokenizer_path(), 1, 64), 64, pieces_per_shard=300
    )
    assert_tightly_packed(packed_df, 64, spare_sequences=15)

    pieces = {}
    for ids, segments in collect_rows(sequences(packed_df), "ids", "segments"):
        for segment in segments:
            segment_ids = np.frombuffer(ids, "<u4")[segment["offset"] :][
                : segment["length"]
            ]
            pieces[segment["doc_id"], segment["piece"]] = segment_ids.tolist()
    assert pieces == {
        (doc_id, start // 64): [*ids, 1][start : start + 64]
        for doc_id, ids in enumerate(reference_token_ids(texts))
        for start in range(0, len(ids) + 1, 64)
    }


def test_keeps_unpackable_rows_and_gives_duplicates_distinct_offsets(spark):
    rows = [(length, "extra", "old") for length in (None, 0, 11, 5, 5)]
    packed_df = pack(
        spark.createDataFrame(rows, "length int, number string, offset string"), 10
    )
    assert sorted_rows(packed_df, "length", "number", "offset") == [
        (length, "extra", offset)
        for length, offset in [(0, None), (5, 0), (5, 5), (11, None), (None, None)]
    ]


def test_query_packs_corpus_into_minimum_number_of_sequences(spark, corpus_dir):
    doc_ids, texts = zip(*sorted(read_rows(corpus_dir, "documents")))
    expected = [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
        for start in range(0, len(ids) + 1, 4096)
        for piece in [[*ids, 1][start : start + 4096]]
    ]
    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert (
        sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert_tightly_packed(packed_df, 4096, spare_sequences=0)
