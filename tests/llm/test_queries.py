"""Test corpus queries for parity with reference SQL, empty inputs and JVM-only execution."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.definitions import get_definition_sql, has_definition
from playtally.llm import queries
from playtally.llm.preferences import format_preferences
from playtally.registry import discover_queries
from tests.comparing import assert_matches_sql
from tests.llm.texts import write_corpus

QUERIES = discover_queries(queries)


@pytest.mark.parametrize("name", filter(has_definition, QUERIES))
def test_result_matches_reference_sql(spark, corpus_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, corpus_dir), get_definition_sql(name), corpus_dir
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    folder = write_corpus(tmp_path)
    with ThreadPoolExecutor(5) as pool:
        row_counts = pool.map(
            lambda query: len(query(spark, folder).toArrow()), QUERIES.values()
        )
        assert list(row_counts) == [0] * len(QUERIES)


def test_formatting_scanning_and_decontamination_use_no_python_udfs(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(i)
            for i in range(max(0, executions.size() - 99), executions.size())
        ]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    turns_df = spark.read.parquet(f"{folder}/conversations.parquet")
    format_preferences(turns_df, turns_df).toArrow()
    queries.credential_spans(spark, folder).toArrow()
    queries.benchmark_contamination(spark, folder).toArrow()
    plans = [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]
    assert len(plans) > 10
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
