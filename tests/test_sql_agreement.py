"""Parity tests for every Spark query that has DuckDB reference SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from tillwatch import plans


def _load_reference_queries() -> dict:
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            defined_in_module = getattr(query, "__module__", None) == module_info.name
            if defined_in_module and f"{name.upper()}_SQL" in members:
                queries[name] = query, members[f"{name.upper()}_SQL"]
    return queries


REFERENCE_QUERIES = _load_reference_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        query, _ = REFERENCE_QUERIES[name]
        return query(spark.newSession(), data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_sql(request, results, name, tables):
    _, reference_sql = REFERENCE_QUERIES[name]
    expected = run_duckdb_query(reference_sql, request.getfixturevalue(tables))
    assert len(expected) > 0 or tables == "empty_dir"
    assert_same_rows(results[name, tables].result(), expected)
