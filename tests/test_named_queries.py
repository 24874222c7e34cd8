"""Compare every query that has reference SQL against DuckDB on clean, dirty and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import resources

import pytest
from pyspark import inheritable_thread_target

from claimworks.queries import expected_sql
from claimworks.queries.catalog import named_queries
from tests.helpers import assert_matches_sql

SQL_QUERY_NAMES = sorted(
    entry.name.removesuffix(".sql")
    for entry in (resources.files("claimworks.queries") / "sql").iterdir()
    if entry.is_file()
)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder) -> dict[str, Future]:
    """Return a comparison future per selected query. Small queries run much faster concurrently."""

    @inheritable_thread_target(spark)
    def compare(name: str) -> None:
        assert_matches_sql(
            named_queries()[name](spark, folder), expected_sql(name), folder
        )

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_names = sorted({test.callspec.params["name"] for test in module_tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected_names}


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
