"""Score toxicity with a string-kernel support vector machine (SVM) trained on sentences.

Training uses multiple-instance learning (Andrews et al., 2002): each sentence is represented by
its highest-scoring word, known as the witness. The SVM must score the witness of each toxic
sentence above the margin and every word of a clean sentence below it. Words are compared by their
subsequences, so obfuscated spellings of an insult remain similar to known ones.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtally.llm.ragged import Ragged
from playtally.llm.string_kernel import KernelSum, NystroemMap, SubsequenceKernel
from playtally.llm.training import (
    Calibration,
    SampleLimits,
    fit_linear_svm,
    collect_labelled_sample,
    get_valid_labels,
)
from playtally.llm.words import (
    ALPHANUMERIC_TABLE,
    WordCache,
    Words,
    apply_text_udf,
    split_words,
    to_utf8_bytes,
)
from playtally.runtime import spread

# A text's features are the margins of its top ``WORST_WORDS`` distinct words and its fraction of
# words with a positive margin, capped at ``DENSE_SHARE``. The fraction distinguishes abuse from
# incidental matches in very long texts.
WORST_WORDS, DENSE_SHARE = 3, 0.01

# Lower bound on word margins. Also used as the padding value when a text has too few words.
CLEAN_MARGIN = -1.0

# Longer words are split into overlapping windows of this length.
MAX_WORD_LENGTH = 32

# Minimum number of consecutive single letters that are also interpreted as one word.
MIN_SPACED_LETTERS = 4

# A stem indicates a toxic sentence if it is more than ``STEM_LIFT`` times as frequent in toxic
# texts as in clean ones, with a log-likelihood ratio of at least ``STEM_EVIDENCE``.
STEM_LENGTHS = range(3, 10)
STEM_LIFT = 3.0
STEM_EVIDENCE = 7.0

# Number of training rounds, and the number of hard negatives (clean words) mined in each round.
FITS, HARD_WORDS = 3, 1_500


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by the number of landmarks."""

    word_margins: KernelSum
    calibration: Calibration


class TokenizedTexts(NamedTuple):
    """Normalized words of each text, with an ``ends_sentence`` flag for each word."""

    words: Words
    ends_sentence: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(bytes=5_000_000),
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 512,
    cost: float = 1.0,
) -> ToxicityModel:
    """Fit a model from ``labels``, which has a ``doc_id`` and a ``label`` (1 toxic, 0 clean).

    Training texts are sampled within the ``sample`` limits and may be single sentences or whole
    documents. Null or conflicting labels are ignored. With no labels, every text scores 0.5; with
    only one class, every text is assigned that class.
    """
    texts, is_toxic = collect_labelled_sample(docs, get_valid_labels(labels), sample)
    tokenized = read(texts)
    word_margins, margins = _fit_sentence_svm(
        tokenized, is_toxic, kernel, landmarks, cost
    )
    return ToxicityModel(
        word_margins,
        Calibration.fit(_compute_margin_features(tokenized.words, margins), is_toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the text is toxic. Null counts as empty."""
    margin_cache = WordCache(
        lambda new_words: Ragged(
            model.word_margins(new_words), np.arange(len(new_words) + 1)
        )
    )

    def score_batch(texts: pa.StringArray) -> pa.Array:
        words = read(texts).words
        return pa.array(
            model.calibration(
                _compute_margin_features(words, margin_cache(words.vocabulary).values)
            )
        )

    return spread(docs).withColumn("score", apply_text_udf(score_batch, "double"))


def read(texts: pa.StringArray) -> TokenizedTexts:
    """Split into lowercase words without punctuation; "F.o.o.l" and "f o o l" both yield "fool"."""
    raw_words = split_words(texts)
    word_bytes = to_utf8_bytes(pc.utf8_lower(raw_words.vocabulary))
    is_alphanumeric = np.frombuffer(ALPHANUMERIC_TABLE, np.uint8) != ord(" ")
    normalized = (
        word_bytes.where(is_alphanumeric[word_bytes.values])
        .to_binary()
        .view(pa.string())
    )
    has_terminator = np.isin(
        word_bytes.values[word_bytes.offsets[1:][word_bytes.sizes > 0] - 1],
        list(b".!?"),
    )
    sentence_end_codes = np.flatnonzero(word_bytes.sizes)[has_terminator]
    normalized, vocab_windows = _pieces(normalized)
    windows = vocab_windows.take(raw_words.codes.values)
    codes = Ragged(windows.values, windows.offsets[raw_words.codes.offsets])
    ends_sentence = np.repeat(
        np.isin(raw_words.codes.values, sentence_end_codes, kind="table"), windows.sizes
    )

    is_single_char = pc.utf8_length(normalized).to_numpy()[codes.values] == 1
    normalized, codes = _merge_spaced_letters(Words(normalized, codes), is_single_char)
    encoded = normalized.dictionary_encode()
    codes = codes.holding(encoded.indices.to_numpy()[codes.values])
    return TokenizedTexts(Words(encoded.dictionary, codes), ends_sentence)


def _pieces(words: pa.StringArray) -> Words:
    """Split long words into overlapping windows. Short words stay whole; empty words yield none."""
    lengths = pc.utf8_length(words).to_numpy()
    stride = MAX_WORD_LENGTH // 2
    is_long = lengths > MAX_WORD_LENGTH
    counts = np.where(is_long, (lengths - 1) // stride, lengths > 0)
    codes = Ragged.of_sizes(np.repeat(np.arange(len(words)), counts), counts)
    windows = [
        word[start : start + MAX_WORD_LENGTH]
        for word in words.filter(pa.array(is_long)).to_pylist()
        for start in range(0, len(word) - stride, stride)
    ]
    codes.values[is_long[codes.values]] = len(words) + np.arange(len(windows))
    short_words = pc.if_else(pa.array(is_long), "", words)
    return Words(pa.concat_arrays([short_words, pa.array(windows, pa.string())]), codes)


def _merge_spaced_letters(words: Words, is_single_char: np.ndarray) -> Words:
    """Replace the first letter of each long run of single letters with the word the run spells."""
    continues_run = np.zeros(len(is_single_char) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[words.codes.offsets] = False
    starts = np.flatnonzero(is_single_char & ~continues_run[:-1])
    stops = np.flatnonzero(is_single_char & ~continues_run[1:]) + 1
    is_long = stops - starts >= MIN_SPACED_LETTERS
    codes = words.codes.values.copy()
    merged_words = [
        "".join(words.vocabulary.take(codes[start:stop]).to_pylist())
        for start, stop in zip(starts[is_long], stops[is_long])
    ]
    codes[starts[is_long]] = len(words.vocabulary) + np.arange(len(merged_words))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array(merged_words, pa.string())]
    )
    return Words(vocabulary, words.codes.holding(codes))


def _compute_margin_features(words: Words, margins: np.ndarray) -> np.ndarray:
    """Return each text's top margins relative to ``CLEAN_MARGIN``, and its toxic word density."""
    sorted_codes = np.argsort(-margins, kind="stable")
    ranks = words.mapped(np.argsort(sorted_codes))
    ranks = ranks.where(
        ranks.values < np.count_nonzero(margins > CLEAN_MARGIN)
    ).distinct()
    top_margins = np.zeros((len(ranks), WORST_WORDS))
    for position in range(WORST_WORDS):
        rows = np.flatnonzero(ranks.sizes > position)
        codes = sorted_codes[ranks.values[ranks.offsets[rows] + position]]
        top_margins[rows, position] = margins[codes] - CLEAN_MARGIN
    toxic_fraction = words.mapped(margins > 0).reduce(np.add) / np.maximum(
        words.codes.sizes, 1
    )
    return np.c_[top_margins, np.minimum(toxic_fraction / DENSE_SHARE, 1)]


def _fit_sentence_svm(
    tokenized: TokenizedTexts,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: int,
    cost: float,
) -> tuple[KernelSum, np.ndarray]:
    """Fit the SVM and return it together with its margins for the sample's vocabulary."""
    vocabulary = tokenized.words.vocabulary
    clean_counts, toxic_counts = (
        _count_distinct_contexts(tokenized.words, mask)
        for mask in (~is_toxic, is_toxic)
    )
    margins = _compute_stem_scores(vocabulary, clean_counts, toxic_counts)
    sentences = _select_toxic_sentences(tokenized, is_toxic, margins)
    clean_codes = np.flatnonzero(clean_counts)
    negatives = clean_codes[
        np.argsort(-clean_counts[clean_codes], kind="stable")[:HARD_WORDS]
    ]
    for _ in range(FITS):
        witnesses, witness_counts = np.unique(
            sentences.values[_argmax_per_row(sentences, margins)], return_counts=True
        )
        witness_counts = np.minimum(witness_counts, toxic_counts[witnesses])
        hard_negatives = clean_codes[
            np.argsort(-margins[clean_codes], kind="stable")[:HARD_WORDS]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        top_witnesses = witnesses[
            np.argsort(-witness_counts, kind="stable")[: landmarks // 2]
        ]
        landmark_codes = np.union1d(
            top_witnesses, hard_negatives[: landmarks - len(top_witnesses)]
        )
        feature_map = NystroemMap(kernel, vocabulary.take(landmark_codes))
        vectors = feature_map(vocabulary.take(np.concatenate([witnesses, negatives])))
        weights, bias = fit_linear_svm(
            [(slice(None), vector) for vector in vectors],
            np.arange(len(vectors)) < len(witnesses),
            vectors.shape[1],
            cost * np.concatenate([witness_counts, clean_counts[negatives]]),
        )
        svm = feature_map.folded(weights, bias)
        margins = svm(vocabulary)
    return svm, margins


def _count_distinct_contexts(words: Words, text_mask: np.ndarray) -> np.ndarray:
    """Count each word's distinct preceding words in the selected texts. Repeats count once."""
    codes = words.codes.take(np.flatnonzero(text_mask)).values
    vocab_size = len(words.vocabulary)
    bigrams = Ragged.of_sizes(
        np.roll(codes, 1).astype(np.int64) * vocab_size + codes, [len(codes)]
    )
    return np.bincount(bigrams.distinct().values % vocab_size, minlength=vocab_size)


def _compute_stem_scores(
    vocabulary: pa.StringArray, clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return each word's highest signed log-likelihood ratio for toxicity across its stems."""
    scaled_toxic_total = STEM_LIFT * (toxic_counts.sum() + 1)
    expected_rate = scaled_toxic_total / (scaled_toxic_total + clean_counts.sum() + 1)
    terminated_words = pc.binary_join_element_wise(vocabulary, "\n", "")
    scores = np.full(len(vocabulary), -np.inf)
    for length in STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic, clean = (
            np.bincount(stems, counts) + 1e-9 for counts in (toxic_counts, clean_counts)
        )
        total = toxic + clean
        log_ratio = toxic * np.log(toxic / total / expected_rate)
        log_ratio += clean * np.log(clean / total / (1 - expected_rate))
        scores = np.maximum(
            scores, (log_ratio * np.sign(toxic / total - expected_rate))[stems]
        )
    return scores


def _select_toxic_sentences(
    tokenized: TokenizedTexts, is_toxic: np.ndarray, stem_scores: np.ndarray
) -> Ragged:
    """Select each toxic text's top-scoring sentence and any others that reach ``STEM_EVIDENCE``.

    The remaining sentences stay unlabelled, since a long text may be toxic because of one line.
    """
    texts = tokenized.words.codes
    boundaries = np.union1d(texts.offsets, np.flatnonzero(tokenized.ends_sentence) + 1)
    sentences = Ragged(texts.values, boundaries)
    sentence_scores = sentences.holding(stem_scores[texts.values]).reduce(np.maximum)
    sentence_ids = Ragged(
        np.arange(len(sentences)), np.searchsorted(boundaries, texts.offsets)
    )
    sentence_ids = sentence_ids.take(np.flatnonzero(is_toxic))
    confident_ids = sentence_ids.values[
        sentence_scores[sentence_ids.values] >= STEM_EVIDENCE
    ]
    return sentences.take(
        np.union1d(
            confident_ids,
            sentence_ids.values[_argmax_per_row(sentence_ids, sentence_scores)],
        )
    )


def _argmax_per_row(rows: Ragged, scores: np.ndarray) -> np.ndarray:
    """Return the index into ``rows.values`` of each non-empty row's first highest-scoring value."""
    value_scores = scores[rows.values]
    row_ids = rows.owners
    max_indices = np.flatnonzero(
        value_scores == rows.holding(value_scores).reduce(np.maximum)[row_ids]
    )
    return max_indices[np.diff(row_ids[max_indices], prepend=-1) != 0]
