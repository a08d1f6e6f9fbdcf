"""Shared classifier utilities: bounded sampling, a linear SVM solver and probability calibration."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.runtime import staging

# A training example as (feature indices, feature values).
Example = tuple[np.ndarray | slice, np.ndarray]


class SampleLimits(NamedTuple):
    """Maximum number of documents and bytes of text per label in a training sample."""

    rows: int = 4_000
    bytes: int = 8_000_000


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and conflicts."""
    label = F.col("label").cast("int")
    valid_df = labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_range_df.where(F.col("label") == F.col("highest")).drop("highest")


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, size: SampleLimits
) -> tuple[pa.StringArray, np.ndarray]:
    """Collect whole texts and their labels, sampled by id hash and deduplicated within each label.

    ``labels`` must be in the form returned by ``get_valid_labels``.
    """
    texts_df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text_bytes = F.octet_length("text")
    with staging(docs.sparkSession) as stage:
        matched_labels_df = stage(
            labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_ids_df = DataFrame.union(
            *(
                _sample_ids_by_hash(matched_labels_df, label, size.rows)
                for label in (0, 1)
            )
        )
        sampled_df = texts_df.join(F.broadcast(sampled_ids_df), "doc_id").where(
            text_bytes <= size.bytes
        )
        sort_key = F.struct(
            F.min("draw").alias("draw"), F.xxhash64("text").alias("content")
        )
        deduplicated_df = stage(
            sampled_df.groupBy("label", "text").agg(sort_key.alias("turn"))
        )
        tables = []
        for label in (0, 1):
            class_df = deduplicated_df.where(F.col("label") == label).orderBy("turn")
            cumulative_bytes = np.cumsum(
                [row[0] for row in class_df.select(text_bytes).take(size.rows)]
            )
            tables.append(
                class_df.limit(
                    int(np.count_nonzero(cumulative_bytes <= size.bytes))
                ).toArrow()
            )
    sample = pa.concat_tables(tables)
    return (
        sample["text"].combine_chunks().cast(pa.string()),
        sample["label"].to_numpy() == 1,
    )


def _sample_ids_by_hash(labels: DataFrame, label: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` ids for one label, sorting only about twice that many rows."""
    class_df = labels.where(F.col("label") == label)
    hashed_df = class_df.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(class_df.count() + 1))
    )
    return (
        hashed_df.where(F.col("draw") < 2 * max_rows + 100)
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )


def fit_linear_svm(
    examples: Sequence[Example],
    is_positive: np.ndarray,
    num_features: int,
    costs: np.ndarray,
    tolerance: float = 0.05,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Implements the solver of Hsieh et al. (2008) with shrinking: examples whose dual variable stays
    at a bound are skipped until the active set converges. Training stops once a full pass over all
    examples is within ``tolerance``, or after ``max_passes`` passes.
    """
    weights, bias = np.zeros(num_features), 0.0
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    costs = costs.tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    duals = [0.0] * len(examples)
    all_rows = active_rows = list(range(len(examples)))
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        updated_rows, max_gradient = [], 0.0
        for row in rng.permutation(active_rows).tolist():
            indices, values = examples[row]
            gradient = signs[row] * (float(weights[indices] @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), costs[row])
            if dual != duals[row]:
                step = (dual - duals[row]) * signs[row]
                weights[indices] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                updated_rows.append(row)
        if max_gradient < tolerance and active_rows is all_rows:
            break
        active_rows = updated_rows if max_gradient >= tolerance else all_rows
    return weights, bias


class Calibration(NamedTuple):
    """Platt scaling: a logistic model mapping one or more margins to a probability (Platt, 1999)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, is_positive: np.ndarray, ridge: float = 0.1
    ) -> "Calibration":
        """Fit with Newton's method. ``ridge`` keeps coefficients finite for separable classes."""
        features = np.c_[margins, np.ones(len(margins))]
        coefs = np.zeros(features.shape[1])
        for _ in range(100):
            probs = _sigmoid(features @ coefs)
            gradient = features.T @ (probs - is_positive) + ridge * coefs
            hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
                len(coefs)
            )
            step = np.linalg.solve(hessian, gradient)
            coefs -= step / max(1.0, np.abs(step).max())
        return cls(coefs[:-1], float(coefs[-1]))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return _sigmoid(margins @ self.slopes + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
