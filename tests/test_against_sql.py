"""Check that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldtally import catalog
from tests.builders import write_tables
from tests.compare import assert_same_rows, run_sql

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in catalog.sql_files()]

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "realistic": data_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders) -> dict:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark.newSession(), folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(folders, outcomes, name, tables):
    expected = run_sql(folders[tables], catalog.load_reference_sql(name))
    result = outcomes[name, tables].result()
    assert expected, "these tables give the query nothing to do"
    assert result.column_names == list(expected[0])
    assert_same_rows(result.to_pylist(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(folders, outcomes, name, tables):
    expected = (
        run_sql(folders[tables], catalog.load_reference_sql(name))
        if name in QUERIES_WITH_SQL
        else []
    )
    assert_same_rows(outcomes[name, tables].result().to_pylist(), expected)
