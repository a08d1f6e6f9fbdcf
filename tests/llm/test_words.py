"""Compare executor-side word splitting and hashing with pure Python implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.ragged import Ragged, build_ranges
from playtally.llm.words import (
    ALPHANUMERIC_TABLE,
    WordCache,
    hash_strings,
    hash_ngrams,
    iter_text_slices,
    split_words,
)
from tests.llm.texts import reference_words

TEXTS = st.lists(
    st.none() | st.text("aB \t\n\x0b\x1c\x00\x85\xa0É😀.1", max_size=12), max_size=8
)


def tokenize_to_words(
    texts: list, translation_table: bytes | None = None
) -> list[list[str]]:
    batches = [
        split_words(text_slice, translation_table)
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), 20, least=3)
    ]
    return [
        words.vocabulary.take(row).to_pylist()
        for words in batches
        for row in words.codes
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_reference_regexes(texts):
    assert tokenize_to_words(texts) == [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts
    ]
    assert tokenize_to_words(texts, ALPHANUMERIC_TABLE) == [
        reference_words(text) for text in texts
    ]


@given(st.lists(st.text("ab ", max_size=14), max_size=6), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashes_match_only_for_equal_ngrams(texts, ngram_size):
    words = split_words(pa.array(texts, pa.string()))
    hashes = hash_ngrams(words.mapped(hash_strings(words.vocabulary)), ngram_size)
    ngrams = [
        [
            tuple(row[i : i + ngram_size])
            for i in range(max(len(row) - ngram_size + 1, bool(row)))
        ]
        for row in map(str.split, texts)
    ]
    assert hashes.sizes.tolist() == [len(row) for row in ngrams]
    pairs = set(zip(sum(ngrams, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
    assert hashes.distinct().sizes.tolist() == [len(set(row)) for row in ngrams]


def test_ragged_operations_preserve_empty_rows():
    rows = build_ranges(np.array([5, 0, 2, 9]), np.array([5, 3, 4, 1]))
    assert [row.tolist() for row in rows] == [[], [0, 1, 2], [2, 3], []]
    assert rows.reduce(np.add, empty=-1).tolist() == [-1, 3, 5, -1]
    assert rows.take(np.array([2, 0, 2])).to_lists().to_pylist() == [[2, 3], [], [2, 3]]
    assert rows.where(rows.values < 2).sizes.tolist() == [0, 2, 0, 0]


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words: pa.StringArray) -> Ragged:
        cache_misses.extend(words.to_pylist())
        lengths = np.array([len(word) for word in words.to_pylist()], int)
        return Ragged(lengths, np.arange(len(words) + 1))

    cache = WordCache(compute_lengths, size=100)
    for words in (["a", "bb"], ["ccc", "a"], ["bb"], ["d" * 200], ["a"]):
        assert cache(pa.array(words)).values.tolist() == [len(word) for word in words]
    assert cache_misses == ["a", "bb", "ccc", "d" * 200, "a"]
