"""Compare query results with their reference SQL definitions, executed in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.definitions import get_definition_sql, has_definition
from playtally.registry import all_queries
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.sessions import harsh_session

QUERIES = all_queries()
QUERIES_WITH_DEFINITION = [name for name in QUERIES if has_definition(name)]


def run_queries_concurrently(request, spark, folder: str):
    """Submit queries for the class's selected tests. Serial runs would leave most cores idle."""
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name: str):
        expected = (
            connect_duckdb(folder).sql(get_definition_sql(name)).to_arrow_table()
            if name in QUERIES_WITH_DEFINITION
            else None
        )
        return QUERIES[name](spark, folder).toArrow(), expected

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_generated(request, spark, data_dir):
    yield from run_queries_concurrently(request, spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward_dir):
    with harsh_session(spark) as stress_session:
        yield from run_queries_concurrently(request, stress_session, awkward_dir)


@pytest.fixture(scope="class")
def on_empty(request, spark, empty_dir):
    yield from run_queries_concurrently(request, spark, empty_dir)


class TestGeneratedTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_DEFINITION)
    def test_result(self, on_generated, name):
        actual, expected = on_generated[name].result()
        assert_tables_equal(actual, expected)
        assert len(actual) > 0


class TestAwkwardTablesInAHarshSession:
    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, on_awkward, name):
        actual, expected = on_awkward[name].result()
        if name in QUERIES_WITH_DEFINITION:
            assert_tables_equal(actual, expected)
        assert len(actual) > 0


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, on_empty, name):
        actual, expected = on_empty[name].result()
        assert_tables_equal(
            actual,
            (
                expected
                if name in QUERIES_WITH_DEFINITION
                else actual.schema.empty_table()
            ),
        )
