"""Tests that each query with a SQL definition returns the same rows as that SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillwatch.plans.catalog import all_queries, sql_definition

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_definition(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, awkward_data):
    """Run the selected comparisons in a thread pool, since a single comparison leaves most cores idle."""
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    inputs = {
        "sample": (spark, small_data),
        "awkward": (no_coalesce_session, awkward_data),
    }

    def compare(name, tables):
        session, data_dir = inputs[tables]
        assert_matches_sql(
            QUERIES_WITH_SQL[name](session, data_dir),
            sql_definition(QUERIES_WITH_SQL[name]),
            data_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
