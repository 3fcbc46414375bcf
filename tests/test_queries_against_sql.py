"""Tests that each named query with reference SQL matches it exactly, on both clean and corrupted datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from brokerbook.plans.catalog import discover_queries, discover_sql_files, load_sql
from tests.support import assert_equals_sql, open_database

QUERIES = discover_queries()
CASES = [
    (name, dataset)
    for name in sorted(QUERIES.keys() & discover_sql_files().keys())
    for dataset in ("sound", "damaged")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, damaged_dir):
    """Yield a future per selected comparison. They run concurrently because one small query leaves most cores idle."""
    dataset_dirs = {"sound": data_dir / "sf0.01", "damaged": damaged_dir}

    def compare(name, dataset):
        assert_equals_sql(
            QUERIES[name](spark, str(dataset_dirs[dataset])),
            open_database(dataset_dirs[dataset]),
            load_sql(name),
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as executor:
        yield {case: executor.submit(compare, *case) for case in selected_cases}
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
