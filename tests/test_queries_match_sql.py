"""Check each query that has DuckDB reference SQL against it, on both the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from embergrid.queries import catalog
from embergrid.queries.statements import has_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    input_dirs = {"sample": data_dir, "awkward": awkward_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            assert_matches_sql, spark, input_dirs[case["tables"]], case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in catalog() if has_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()
