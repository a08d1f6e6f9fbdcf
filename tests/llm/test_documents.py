"""Test Bloom-filtered joins and shuffle behavior when a findings table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from playtally.llm import documents, queries
from playtally.llm.corpus import table
from playtally.llm.credentials import redact_credentials
from playtally.llm.decontamination import drop_contaminated
from playtally.llm.documents import (
    inner_join_staged,
    apply_bloom_filter,
    anti_join_staged,
)
from playtally.llm.near_duplicates import drop_near_duplicates
from tests.llm.plans import count_shuffled_rows, get_shuffle_columns
from tests.llm.texts import with_conflicting_columns, write_corpus
from tests.tables import sorted_rows


@pytest.mark.parametrize("keys_per_cell, most", [(1, 0.001), (10, 0.07)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, keys_per_cell, most
):
    monkeypatch.setattr(documents, "SIEVE_CELLS", 1024)
    num_keys = 1024 * keys_per_cell
    num_unmatched = 200_000
    filtered_df = apply_bloom_filter(
        spark.range(num_keys + num_unmatched), spark.range(num_keys), "id"
    )
    assert filtered_df.columns == ["id"]
    assert filtered_df.where(F.col("id") < num_keys).count() == num_keys
    assert filtered_df.count() - num_keys < most * num_unmatched


def test_saturated_bloom_filter_does_not_change_join_result(at_scale, monkeypatch):
    monkeypatch.setattr(documents, "SIEVE_CELLS", 1)
    staged_df = at_scale.range(0, 3000, 3).withColumn("twice", F.col("id") * 2)
    joined_df = inner_join_staged(at_scale.range(100), staged_df, "id")
    assert sorted_rows(joined_df) == [(n, 2 * n) for n in range(0, 100, 3)]
    assert inner_join_staged(at_scale.range(100), staged_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize(
    "query", [queries.credential_spans, queries.benchmark_contamination]
)
def test_report_queries_do_not_shuffle_text_column(at_scale, tmp_path, query):
    # The password is a fake test value.
    texts = [(1, "password = not-a-real-one"), (2, "a leaked answer"), (3, None)]
    input_dir = write_corpus(
        tmp_path, documents=texts, benchmark=[(1, "leaked answer")]
    )
    shuffle_inputs = [
        columns for columns, _ in get_shuffle_columns(query(at_scale, input_dir))
    ]
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("cells", [1, 2, 1024])
def test_anti_join_is_exact_for_any_bloom_filter_size(at_scale, monkeypatch, cells):
    monkeypatch.setattr(documents, "SIEVE_CELLS", cells)
    df = at_scale.range(150).select(F.nullif("id", F.lit(0)).alias("id"))
    unmatched_df = anti_join_staged(df, F.col("id"), at_scale.range(0, 150, 3))
    assert sorted_rows(unmatched_df) == [*((n,) for n in range(150) if n % 3), (None,)]


def test_cleaning_shuffles_only_affected_texts(at_scale, tmp_path):
    clean_texts = {n: f"note number {n}" for n in range(50)} | {
        50: None,
        None: "without an id",
    }
    # The password is a fake test value.
    dirty_texts = {
        51: clean_texts[0],
        52: "a leaked answer",
        53: "password = not-a-real-one",
    }
    texts = clean_texts | dirty_texts
    input_dir = write_corpus(
        tmp_path, documents=texts.items(), benchmark=[(1, "leaked answer")]
    )
    docs = with_conflicting_columns(table(at_scale, input_dir, "documents"))
    for cleaned_df, affected_id, rewritten_texts in [
        (drop_near_duplicates(docs), 51, {}),
        (drop_contaminated(docs, table(at_scale, input_dir, "benchmark")), 52, {}),
        (redact_credentials(docs), 53, {53: "password = [REDACTED]"}),
    ]:
        expected = {
            doc_id: text for doc_id, text in texts.items() if doc_id != affected_id
        } | rewritten_texts
        rows = sorted_rows(cleaned_df, "doc_id", "text")
        assert (
            cleaned_df.dtypes == docs.dtypes
            and len(rows) == len(expected)
            and dict(rows) == expected
        )
        assert count_shuffled_rows(cleaned_df, "text") == 1
