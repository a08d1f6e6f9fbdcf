"""Test that each corpus pipeline stage removes only the content it targets."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_packing import reference_token_ids
from tests.llm.texts import (
    with_conflicting_columns,
    make_df,
    random_junk,
    random_prose,
    write_corpus,
)
from tests.tables import collect_rows, sorted_rows

RNG = random.Random(0)
CLEAN_DOCS = {
    doc_id: random_prose(RNG, RNG.randint(8, 30)) for doc_id in range(100)
} | {100: random_prose(RNG, 600)}
JUNK_DOCS = {doc_id: random_junk(RNG) for doc_id in range(200, 240)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[1] + " Bako."}
BENCHMARK_ITEM = random_prose(RNG, 4)
CONTAMINATED_DOCS = {400: f"{random_prose(RNG, 5)} {BENCHMARK_ITEM}"}
# This credential is fake.
DOCS_WITH_SECRET = {500: f'{random_prose(RNG, 9)} token = "made-up-value"'}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=(
            CLEAN_DOCS
            | JUNK_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRET
        ).items(),
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS), 0) for doc_id in CLEAN_DOCS | JUNK_DOCS
        ],
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def test_sequences_contain_exactly_the_cleaned_documents(spark, folder):
    rows = sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "piece", "ids")
    actual = {
        doc_id: np.frombuffer(b"".join(row[2] for row in doc_rows), "<u4").tolist()
        for doc_id, doc_rows in groupby(rows, key=lambda row: row[0])
    }
    expected_docs = CLEAN_DOCS | {
        500: DOCS_WITH_SECRET[500].replace("made-up-value", "[REDACTED]")
    }
    assert actual == {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            expected_docs, reference_token_ids(expected_docs.values())
        )
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder, tmp_path):
    rows = [
        (1, CLEAN_DOCS[1]),
        (1, CLEAN_DOCS[1]),
        (None, CLEAN_DOCS[2]),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", [*rows, *DOCS_WITH_SECRET.items()])
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    expected_dtypes = docs_df.dtypes
    *cleaning_stages, (_, final_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
    assert sorted_rows(docs_df.where("n_chars > 0"), "doc_id") == [
        (1,),
        (500,),
        (None,),
    ]
    assert all(
        n_chars == len(text)
        for text, n_chars in collect_rows(docs_df, "text", "n_chars")
        if text
    )
    assert sorted_rows(final_stage(spark, docs_df, folder), "doc_id") == sorted_rows(
        docs_df, "doc_id"
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
