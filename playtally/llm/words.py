"""Tokenize Arrow text batches into dictionary-encoded words and hashed n-grams in Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.llm.ragged import Ragged

# Approximate bytes of text a task processes at once. Each row counts as at least ``ROW_BYTES``.
SLICE_BYTES = 2**21
ROW_BYTES = 512

# Byte translation tables for ``split_words``. The first lowercases A-Z; the second also replaces
# every non-alphanumeric ASCII character with a space.
LOWERCASE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TABLE
)


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` holds one row of ``vocabulary`` indices per text."""

    vocabulary: pa.StringArray
    codes: Ragged

    def mapped(self, lookup: np.ndarray) -> Ragged:
        """Return the texts with each word replaced by its entry in ``lookup``."""
        return self.codes.holding(lookup[self.codes.values])


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in size-bounded slices. Nulls become empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch))

    return F.arrow_udf(apply, return_type)("text")


def iter_text_slices(
    texts: pa.Array, size: int = SLICE_BYTES, least: int = ROW_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes. Texts are never split; nulls become empty strings."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(
        np.maximum(pc.binary_length(texts).to_numpy(), least), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    for start, stop in pairwise([*starts, len(texts)]):
        yield pa.concat_arrays([texts[start:stop]]).cast(pa.string())


def to_utf8_bytes(strings: pa.StringArray) -> Ragged:
    """Return the UTF-8 bytes of each string as a ragged array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def split_words(texts: pa.StringArray, translation_table: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace, after applying ``translation_table`` to each byte."""
    if translation_table:
        text_bytes = to_utf8_bytes(texts)
        translated = np.frombuffer(
            text_bytes.values.tobytes().translate(translation_table), np.uint8
        )
        texts = text_bytes.holding(translated).to_binary().view(pa.string())
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = Ragged.of_sizes(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    empty_code = encoded.dictionary.index("").as_py()
    return Words(
        encoded.dictionary,
        codes.where(codes.values != empty_code) if empty_code >= 0 else codes,
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hash_ngrams(hashes: Ragged, ngram_size: int) -> Ragged:
    """Hash every word n-gram. A non-empty text shorter than ``ngram_size`` yields one n-gram."""
    num_words = len(hashes.values)
    words_left = np.repeat(hashes.offsets[1:], hashes.sizes) - np.arange(num_words)
    ngram_hashes = hashes.values.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes[:-shift] += hashes.values[shift:] * (words_left[:-shift] > shift)
    is_ngram_start = np.append(words_left >= ngram_size, False)
    is_ngram_start[hashes.offsets] = True
    return hashes.holding(mix_hashes(ngram_hashes)).where(is_ngram_start[:-1])


class WordCache:
    """Task-scoped cache of expensive per-word results, reset once its words exceed ``size`` bytes.

    ``compute`` takes distinct words and returns one row per word.
    """

    def __init__(self, compute: Callable[[pa.StringArray], Ragged], size: int = 2**24):
        self.compute = compute
        self.size = size
        self.words = None
        self.results = None

    def __call__(self, vocabulary: pa.StringArray) -> Ragged:
        if self.words is None or self.words.nbytes > self.size:
            self.words, self.results = vocabulary, self.compute(vocabulary)
            return self.results
        # Arrow rehashes the second argument on every call, so pass the shorter array there.
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = vocabulary.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(cache_misses)
        )
        self.words = pa.concat_arrays([self.words, cache_misses])
        self.results = self.results.followed_by(self.compute(cache_misses))
        return self.results.take(cache_indices)
