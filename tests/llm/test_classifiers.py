"""Test the SVM solver and string kernel against their definitions, and both classifiers on held-out texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from playtally.llm import corpus, queries
from playtally.llm.quality import fit_quality, filter_by_quality_score, score_quality
from playtally.llm.string_kernel import NystroemMap, SubsequenceKernel
from playtally.llm.toxicity import fit_toxicity, read, score_toxicity
from playtally.llm.training import (
    SampleLimits,
    fit_linear_svm,
    collect_labelled_sample,
    get_valid_labels,
)
from tests.llm.texts import (
    with_conflicting_columns,
    make_df,
    random_junk,
    random_prose,
    random_words,
)
from tests.tables import collect_rows, sorted_rows

CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]

# Mild insults used to generate synthetic toxic sentences.
INSULTS = ["nitwit", "blockhead", "buffoon", "dimwit"]


def labelled(spark, examples: list[tuple]):
    docs = make_df(
        spark, "documents", [(n, text) for n, (text, _) in enumerate(examples)]
    )
    labels = make_df(
        spark, "labels", [(n, label, 0) for n, (_, label) in enumerate(examples)]
    )
    return with_conflicting_columns(docs), labels.withColumnRenamed("quality", "label")


def scores(spark, score_fn, model, texts: list) -> list[float]:
    docs = with_conflicting_columns(make_df(spark, "documents", enumerate(texts)))
    return [
        value
        for (value,) in collect_rows(score_fn(docs, model).orderBy("doc_id"), "score")
    ]


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 4))
    is_positive = points @ [1, -2, 0, 1] + rng.normal(size=200) > 0.5

    def loss(params: np.ndarray) -> float:
        margins = np.where(is_positive, 1, -1) * (points @ params[:-1] + params[-1])
        return params @ params / 2 + np.maximum(0, 1 - margins).sum()

    examples = [(slice(None), point) for point in points]
    params = np.append(
        *fit_linear_svm(examples, is_positive, 4, np.ones(200), 1e-6, 20_000)
    )
    assert all(
        loss(params) <= loss(params + step) for step in rng.normal(0, 0.01, (300, 5))
    )


def test_kernel_counts_gapped_subsequences_and_folded_weights_match():
    words = ["nitwit", "nittwit", "nit", "a", "aaaaaaaa", "größe😀", "unrelated"]

    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for length in (3, 4):
            for indices in combinations(range(len(padded)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= 2:
                    weights["".join(padded[i] for i in indices)] += 0.7**gaps
        return weights

    matrix = pd.DataFrame(map(compute_subsequence_weights, words)).fillna(0).to_numpy()
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    embed = NystroemMap(SubsequenceKernel(), pa.array(words))
    vectors = embed(pa.array(words))
    assert np.allclose(vectors @ vectors.T, matrix @ matrix.T, atol=1e-5)

    weights = np.arange(vectors.shape[1])
    unseen_words = pa.array(["nitwits", "", "zzz"])
    assert np.allclose(
        embed.folded(weights, 2.0)(unseen_words),
        embed(unseen_words) @ weights + 2,
        atol=1e-4,
    )


def test_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs, labels = labelled(spark, [(f"text {n:05}", n % 2) for n in range(200)])
    invalid_labels = spark.createDataFrame([(0, 1), (1, None), (None, 1), (3, 7)])
    labels = get_valid_labels(labels.select("doc_id", "label").union(invalid_labels))
    assert labels.count() == 199
    for limits, expected_per_class in [
        (SampleLimits(7, 10**6), 7),
        (SampleLimits(50, 45), 4),
    ]:
        texts, is_positive = collect_labelled_sample(docs.union(docs), labels, limits)
        assert (
            len(set(texts.to_pylist()))
            == len(texts)
            == 2 * expected_per_class
            == 2 * is_positive.sum()
        )


@pytest.mark.parametrize(
    "query, label, bar",
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_per_class_precision_and_recall_on_held_out_documents(
    spark, data_dir, query, label, bar
):
    input_dir = data_dir / "sf0.1"
    predictions = query(spark, str(input_dir)).toPandas()
    assert (
        len(predictions) == predictions.doc_id.nunique() == 10_000
        and predictions.score.between(0, 1).all()
    )
    test_set = predictions[predictions.held_out].merge(
        pd.read_parquet(input_dir / "labels.parquet")
    )
    is_correct = test_set.predicted == test_set[label]
    assert (is_correct.groupby(test_set[label]).mean() >= bar).all()
    assert (is_correct.groupby(test_set.predicted).mean() >= bar).all()
    training_ids = (
        corpus.load_training_labels(spark, str(input_dir), label).toPandas().doc_id
    )
    assert not training_ids.isin(test_set.doc_id).any()


def test_quality_filter_drops_junk_and_keeps_prose_of_any_length(at_scale):
    rng = random.Random(0)
    examples = [(random_prose(rng, rng.randint(1, 30)), 1) for _ in range(200)]
    model = fit_quality(
        *labelled(at_scale, examples + [(random_junk(rng), 0) for _ in range(60)])
    )
    prose_rows = [
        (None, random_prose(rng, 3)),
        *((n, random_prose(rng, n)) for n in (1, 5, 5, 5000)),
    ]
    rows = prose_rows + [(-n, random_junk(rng)) for n in range(1, 20)]
    docs = with_conflicting_columns(make_df(at_scale, "documents", rows))
    filtered_df = filter_by_quality_score(docs, model)
    assert filtered_df.columns == docs.columns and set(
        sorted_rows(filtered_df, "doc_id", "text")
    ) == set(prose_rows)


def test_tokenizer_normalizes_words_and_splits_long_ones_into_overlapping_chunks():
    words = read(pa.array(["F.o.ö.l! -- " + "a" * 32 + "b" * 17, "", "x y z w"])).words
    assert [words.vocabulary.take(row).to_pylist() for row in words.codes] == [
        ["foöl", "a" * 32, "a" * 16 + "b" * 16, "b" * 17],
        [],
        ["xyzw", "y", "z", "w"],
    ]


def test_detects_obfuscated_insults_after_training_on_sentences(spark):
    rng = random.Random(0)

    def make_sentence(word: str) -> str:
        return " ".join([*random_words(rng, 4), word, *random_words(rng, 3)]) + "."

    examples = [(make_sentence(insult), 1) for insult in INSULTS * 15]
    model = fit_toxicity(
        *labelled(spark, examples + [(random_prose(rng, 1), 0) for _ in range(300)])
    )
    # Deliberately obfuscated with case, punctuation, spaces, and inserted or deleted letters.
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d i m w i t",
        "bufffoon",
        "blockxhead",
        "blockhed",
    ]
    toxic = [*map(make_sentence, obfuscated), f"{random_prose(rng, 3000)} Buffoon."]
    clean = [
        random_prose(rng, 1),
        random_prose(rng, 3000),
        "bako" * 500_000,
        "a b c d e",
        "...",
        "",
        None,
    ]
    actual = scores(spark, score_toxicity, model, toxic + clean)
    assert [score >= 0.5 for score in actual] == [True] * len(toxic) + [False] * len(
        clean
    )


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
@pytest.mark.parametrize("label, side", [(None, 0), (0, -1), (1, 1)])
def test_missing_class_yields_constant_prediction(spark, fit, score, label, side):
    model = fit(
        *labelled(
            spark, [("Some words.", label), ("More words.", label), (None, label)]
        )
    )
    actual = scores(spark, score, model, ["Some words.", "Other text", "", None])
    assert np.sign(np.array(actual) - 0.5).tolist() == [side] * 4
