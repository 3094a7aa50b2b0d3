"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import fetch_sql_rows
from tillbook.analytics import queries, sketches


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, test_data, awkward_dir):
    return str(test_data / "sf0.1") if request.param == "generated" else awkward_dir


def test_city_buyers(spark, data_dir):
    sql = """
        SELECT city, coalesce(month, 'all'), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, coalesce(strftime(day, '%Y-%m'), 'unknown') AS month FROM priced_sales) s
        JOIN customer_docs c ON s.customer_id = c.id
        GROUP BY city, ROLLUP (month)
    """
    exact = {
        (city, month): counts for city, month, *counts in fetch_sql_rows(sql, data_dir)
    }
    estimates = queries.approx_city_buyers(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        transaction_count, buyer_count = exact[row.city, row.month]
        assert row.total_transactions == transaction_count
        assert row.approx_buyers >= 1 and row.approx_buyers == pytest.approx(
            buyer_count, rel=0.05, abs=1
        )


def test_amount_quantiles(spark, data_dir):
    sql = "SELECT product, list(amount::DOUBLE ORDER BY amount) FROM valid_sales GROUP BY 1"
    amounts = dict(fetch_sql_rows(sql, data_dir))
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        values = amounts[row.product]
        assert row.sale_count == len(values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            lo_rank = bisect_left(values, row[name] * (1 - 1e-9))
            hi_rank = bisect_right(values, row[name] * (1 + 1e-9))
            assert lo_rank < hi_rank
            assert (
                lo_rank / len(values) <= quantile + 0.005
                and hi_rank / len(values) >= quantile - 0.005
            )


def assert_heavy_hitters(estimates: dict, counts: Counter):
    total = counts.total()
    assert estimates.keys() >= {
        value
        for value, count in counts.items()
        if value is not None and count > 0.005 * total
    }
    assert None not in estimates
    for value, estimate in estimates.items():
        assert 0 <= estimate - counts[value] <= 0.0005 * total


def test_heavy_hitters(spark, data_dir):
    rows = queries.approx_heavy_hitters(spark, data_dir).collect()
    for field in ("product", "customer_id"):
        counts = Counter(
            dict(
                fetch_sql_rows(
                    f"SELECT {field}, count(*) FROM sale_docs GROUP BY 1", data_dir
                )
            )
        )
        assert_heavy_hitters(
            {row.value: row.approx_count for row in rows if row.field == field}, counts
        )


def test_heavy_hitters_just_above_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = F.col("id")
    value = (
        F.when(row_id < 100 * 2001, F.floor(row_id / 2001))
        .otherwise(row_id)
        .cast("string")
    )
    estimates = sketches.heavy_hitters(
        spark.range(0, 400_000, numPartitions=3).select(value.alias("code")), ["code"]
    )
    counts = Counter(
        {str(code): 2001 for code in range(100)} | {None: 400_000 - 100 * 2001}
    )
    assert_heavy_hitters(
        {row.value: row.approx_count for row in estimates.collect()}, counts
    )
