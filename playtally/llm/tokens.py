"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playtally.llm.ragged import Ragged, build_ranges
from playtally.llm.words import WordCache, iter_text_slices, split_words
from playtally.runtime import spread

TOKEN_ID_DTYPE = np.dtype("<u4")

# Batch size in bytes for encoding distinct words, and the rare word used to separate them.
RUN_BYTES, DIVIDER = 2**12, "`"


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split into chunks of at most ``max_length`` tokens.

    Returns one row per ``doc_id`` and ``piece`` (the chunk index), with its ``start`` token offset
    in the document, its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. A
    null or blank text yields only ``end_id``. Every row of ``docs`` is encoded regardless of its
    id; other columns are dropped.

    ``tokenizer_path`` points to a JSON file from the ``tokenizers`` library. It is read on the
    driver and broadcast to the executors.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or build_encoder(Tokenizer.from_str(tokenizer_json.value))
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                doc_ids = batch["doc_id"].slice(offset, len(texts))
                offset = offset + len(texts)
                yield _pieces(doc_ids, encode(texts), end_id, max_length)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return spread(docs.select("doc_id", "text")).mapInArrow(tokenize_partition, schema)


def build_encoder(tokenizer: Tokenizer) -> Callable[[pa.StringArray], Ragged]:
    """Return a function that encodes texts as token ids.

    A tokenizer with an end-of-word suffix drops whitespace and never merges across it. In that
    case a text's ids are the concatenated ids of its words, so each distinct word can be encoded
    once and cached.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return lambda texts: _encode_texts(tokenizer, texts.to_pylist())
    token_cache = WordCache(lambda words: _encode_words(tokenizer, words))

    def encode_by_word(texts: pa.StringArray) -> Ragged:
        words = split_words(texts)
        ids = token_cache(words.vocabulary).take(words.codes.values)
        return Ragged(ids.values, ids.offsets[words.codes.offsets])

    return encode_by_word


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    rows = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )
        for text in texts
    ]
    return Ragged.of_sizes(
        np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *rows]), [len(row) for row in rows]
    )


def _encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> Ragged:
    """Encode each batch of words as one text, since per-word call overhead would dominate."""
    separator_ids = _encode_texts(tokenizer, [DIVIDER]).values
    values = [np.empty(0, TOKEN_ID_DTYPE)]
    sizes = [np.empty(0, np.int64)]
    for batch in iter_text_slices(words, RUN_BYTES, least=1):
        batch = batch.to_numpy(zero_copy_only=False).tolist()
        ids = _encode_texts(tokenizer, [f" {DIVIDER} ".join(batch)]).values
        boundaries = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else []
        )
        if len(boundaries) == len(batch) - 1:
            values.append(np.delete(ids, boundaries))
            sizes.append(
                np.diff(boundaries, prepend=-1, append=len(ids)).astype(np.int64) - 1
            )
        else:
            # A word contains the separator itself, so fall back to encoding each word separately.
            word_tokens = _encode_texts(tokenizer, batch)
            values.append(word_tokens.values)
            sizes.append(word_tokens.sizes)
    return Ragged.of_sizes(np.concatenate(values), np.concatenate(sizes))


def _pieces(
    doc_ids: pa.Array, ids: Ragged, end_id: int, max_length: int
) -> pa.RecordBatch:
    doc_lengths = ids.sizes + 1
    chunks = build_ranges(np.zeros_like(doc_lengths), -(-doc_lengths // max_length))
    starts = chunks.values * max_length
    lengths = np.minimum(doc_lengths[chunks.owners] - starts, max_length)
    terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(chunks.owners),
            "piece": chunks.values.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": Ragged.of_sizes(terminated_ids, lengths).to_binary(),
        }
    )
