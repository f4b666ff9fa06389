"""Test each named query against its reference SQL on realistic, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from footfall.plans.catalog import QUERIES, query_sql
from footfall.sources.scratch import checkpoint_rows
from tests.comparison import assert_matches_sql

WITH_SQL = [name for name in QUERIES if query_sql(name)]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each query uses only about one core on tables this small."""

    def run_query(name: str, data_dir: str):
        return checkpoint_rows(QUERIES[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["tiny_shop", "awkward_shop"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, request, name, shop):
    assert_matches_sql(
        results[name, shop].result(), request.getfixturevalue(shop), query_sql(name)
    )


@pytest.mark.parametrize("shop", ["empty_shop"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, shop):
    assert results[name, shop].result().collect() == []
