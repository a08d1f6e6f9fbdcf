"""Score text quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by hashed n-grams of words, word shapes and word repetition patterns. Each
binary feature is scaled by its log-count ratio between good and bad texts, computed over all
labelled documents. A linear hinge-loss model is then fitted on a bounded sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.documents import inner_join_staged
from playtally.llm.ragged import Ragged, build_ranges
from playtally.llm.training import (
    Calibration,
    SampleLimits,
    fit_linear_svm,
    collect_labelled_sample,
    get_valid_labels,
)
from playtally.llm.words import (
    hash_strings,
    hash_ngrams,
    apply_text_udf,
    mix_hashes,
    iter_text_slices,
    split_words,
    to_utf8_bytes,
)
from playtally.runtime import spread, staging

# Word n-grams are hashed into the first range of features, and all others into the second.
WORD_FEATURES, SHAPE_FEATURES = 2**18, 2**16
NUM_FEATURES = WORD_FEATURES + SHAPE_FEATURES

# Additive smoothing: a class-neutral pseudo-count of documents for each n-gram. It prevents rare
# n-grams from getting extreme ratios.
SMOOTHING = 20.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is fixed by ``NUM_FEATURES``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Calibration

    def margins(self, features: Ragged) -> np.ndarray:
        vectors = _build_normalized_vectors(features, self.ratios)
        terms = vectors.holding(vectors.values * self.weights[features.values])
        return terms.reduce(np.add) + self.bias

    def scores(self, texts: pa.StringArray) -> pa.Array:
        return pa.array(self.calibration(self.margins(ngram_features(texts))[:, None]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    cost: float = 1.0,
) -> QualityModel:
    """Fit a quality model on ``labels``: a ``doc_id`` and a ``label`` (1 for good, 0 for bad).

    Log-count ratios are computed over all labelled documents; the SVM is fitted on a sample bounded
    by ``sample``. Null or conflicting labels are ignored. With no labels, every text scores 0.5;
    with only one class, every text is assigned that class.
    """
    with staging(docs.sparkSession) as stage:
        labels = stage(get_valid_labels(labels))
        labelled = inner_join_staged(
            spread(docs.select("doc_id", "text")), labels, "doc_id"
        )
        ratios = _compute_log_count_ratios(labelled)
        texts, is_good = collect_labelled_sample(docs, labels, sample)
    examples = []
    for features in map(ngram_features, iter_text_slices(texts)):
        examples += zip(features, _build_normalized_vectors(features, ratios))
    weights, bias = fit_linear_svm(
        examples, is_good, NUM_FEATURES, np.full(len(examples), cost)
    )
    margins = np.array(
        [weights[indices] @ values + bias for indices, values in examples]
    )
    calibration = Calibration.fit(margins[:, None], is_good)
    return QualityModel(ratios, weights.astype(np.float32), bias, calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the whole text is good.

    Null texts are treated as empty.
    """
    return spread(docs).withColumn("score", apply_text_udf(model.scores, "double"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, without adding columns."""
    return spread(docs).where(apply_text_udf(model.scores, "double") >= threshold)


def ngram_features(texts: pa.StringArray) -> Ragged:
    """Return each text's distinct feature indices.

    Features are unigrams and bigrams of words and word shapes, and 6-grams of repetition codes.
    """
    words = split_words(texts)
    word_hashes = words.mapped(hash_strings(words.vocabulary))
    shapes = _to_word_shapes(words.vocabulary).dictionary_encode()
    shapes = words.mapped(hash_strings(shapes.dictionary)[shapes.indices.to_numpy()])
    repeats = _encode_word_repeats(words.codes)
    feature_groups = [
        (hash_ngrams(word_hashes, width), 0, WORD_FEATURES) for width in (1, 2)
    ] + [
        (hash_ngrams(tokens, width), WORD_FEATURES, SHAPE_FEATURES)
        for tokens, width in [(shapes, 1), (shapes, 2), (repeats, 6)]
    ]
    sizes = sum(ngrams.sizes for ngrams, _, _ in feature_groups)
    features = Ragged.of_sizes(np.empty(sizes.sum(), np.int32), sizes)
    write_offsets = features.offsets[:-1]
    for ngrams, base_index, num_buckets in feature_groups:
        indices = build_ranges(write_offsets, write_offsets + ngrams.sizes).values
        features.values[indices] = base_index + (
            ngrams.values & np.uint64(num_buckets - 1)
        )
        write_offsets = write_offsets + ngrams.sizes
    return features.distinct()


def _encode_word_repeats(codes: Ragged) -> Ragged:
    """Hash each word's distance to its previous occurrence: 1, 2, or 0 if not within two words."""
    positions = np.arange(len(codes.values)) - np.repeat(
        codes.offsets[:-1], codes.sizes
    )
    distances = np.zeros(len(positions), np.uint64)
    for lag in (2, 1):
        distances[(codes.values == np.roll(codes.values, lag)) & (positions >= lag)] = (
            lag
        )
    return codes.holding(mix_hashes(distances + np.uint64(1)))


def _to_word_shapes(words: pa.StringArray) -> pa.StringArray:
    """Collapse runs of capitals to A, digits to 0 and other letters to a, e.g. "Aa0,"."""
    table = np.arange(256, dtype=np.uint8)
    for first, last, symbol in ("AZA", "090", "aza", "\x80\xffa"):
        table[ord(first) : ord(last) + 1] = ord(symbol)
    word_bytes = to_utf8_bytes(words)
    symbols = table[word_bytes.values]
    is_run_start = np.ones(len(symbols) + 1, bool)
    is_run_start[1:-1] = symbols[1:] != symbols[:-1]
    is_run_start[word_bytes.offsets] = True
    return (
        word_bytes.holding(symbols)
        .where(is_run_start[:-1])
        .to_binary()
        .view(pa.string())
    )


def _build_normalized_vectors(features: Ragged, ratios: np.ndarray) -> Ragged:
    """Return each text's L2-normalized ratios, so that long and short texts have equal weight."""
    values = ratios[features.values]
    norms = np.sqrt(features.holding(values * values).reduce(np.add)).clip(1e-9)
    return features.holding(
        values / np.repeat(norms.astype(np.float32), features.sizes)
    )


def _compute_log_count_ratios(labelled: DataFrame) -> np.ndarray:
    partial_counts = labelled.drop("doc_id").mapInArrow(
        _count_document_frequencies, "feature long, bad long, good long"
    )
    totals = partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("bad", "good"))
    )
    table = totals.toArrow()
    counts = np.zeros((2, NUM_FEATURES))
    counts[:, table["feature"].to_numpy()] = (
        table["bad"].to_numpy(),
        table["good"].to_numpy(),
    )
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    bad, good = counts / class_proportions + SMOOTHING
    return np.log(good / bad).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the bad and good documents that contain each feature within one partition."""
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_slices(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                counts[label] += np.bincount(
                    ngram_features(texts).values, minlength=NUM_FEATURES
                )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}
    )
