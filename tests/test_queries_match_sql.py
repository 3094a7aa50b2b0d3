"""Test every catalog query against its equivalent SQL on four kinds of input."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

from tests.comparison import Result, assert_matches_sql
from tests.planning import like_a_large_run
from tillbook import catalog

QUERIES = catalog.queries()


@pytest.fixture(
    scope="module", params=["generated", "awkward", "awkward at scale", "empty"]
)
def outcomes(request, spark, test_data, awkward_dir, empty_dir):
    """Return the data directory and a future per query. Running concurrently is fastest on inputs this small."""
    data_dir = {"generated": str(test_data / "sf0.001"), "empty": empty_dir}.get(
        request.param, awkward_dir
    )

    def run_query(query):
        return Result.of(query(spark, data_dir))

    with (
        like_a_large_run(spark)
        if request.param == "awkward at scale"
        else nullcontext()
    ):
        with ThreadPoolExecutor(6) as pool:
            return data_dir, {
                name: pool.submit(run_query, query) for name, query in QUERIES.items()
            }


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_its_sql(outcomes, name):
    data_dir, futures = outcomes
    result = futures[name].result()
    if sql := catalog.equivalent_sql(QUERIES[name]):
        assert_matches_sql(result, sql, data_dir)


def test_only_separately_tested_queries_lack_equivalent_sql():
    assert {
        name for name, query in QUERIES.items() if not catalog.equivalent_sql(query)
    } == {
        "approx_amount_quantiles",
        "approx_city_buyers",
        "approx_heavy_hitters",
        "dashboard_payloads",
        "forecast_product_demand",
        "match_similar_customers",
        "predict_repeat_purchase",
        "preview_inputs",
        "recommend_products",
        "segment_customers",
        "suggest_orphan_matches",
    }
