"""Test boundary conditions of data quality checks and analytics on inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.builders import customer, make_customers_df, sale, make_sales_df
from tests.comparison import assert_same_rows, to_decimal_rows
from tillbook.analytics.breakdowns import city_revenue_at_sale_time
from tillbook.analytics.buyers import revenue_concentration, rfm_scores
from tillbook.analytics.trends import daily_revenue_trend
from tillbook.quality.profiling import find_price_outliers
from tillbook.quality.reconciliation import revenue_bridge
from tillbook.sources.dataset import read_collections


def make_one_sale_per_customer(spark, prices):
    return make_sales_df(
        spark,
        *(sale(i, customer_id=f"c{i}", price=price) for i, price in enumerate(prices)),
    )


def test_price_outliers_are_exact_at_thresholds_and_include_extreme_values(spark):
    outliers = find_price_outliers(
        make_one_sale_per_customer(
            spark, [0.35, 0.35, 0.35, 1.75, 0.07, 1.7501, 0.0699, 1e300, 1e-300]
        )
    )
    assert_same_rows(
        outliers.select("oid", "direction"),
        [(5, "high"), (6, "low"), (7, "high"), (8, "low")],
    )


@pytest.mark.parametrize("exponent", ["", "e-40", "e200"])
def test_price_outliers_are_exact_for_high_precision_prices_at_any_magnitude(
    spark, exponent
):
    prices = ["0.1234574"] * 3 + [
        "0.617287",
        "0.02469148",
        "0.617287000000001",
        "0.0246914799999999",
    ]
    outliers = find_price_outliers(
        make_one_sale_per_customer(spark, [float(price + exponent) for price in prices])
    )
    assert_same_rows(outliers.select("oid", "direction"), [(5, "high"), (6, "low")])


def test_tier_ends_exactly_at_cumulative_share_threshold(spark):
    ranked = (
        revenue_concentration(
            make_one_sale_per_customer(spark, [0.7, 0.1, 0.1, 0.05, 0.05])
        )
        .orderBy("position")
        .collect()
    )
    assert [row.tier for row in ranked] == ["A", "A", "B", "B", "C"]
    assert ranked[-1].cumulative_share == 1


def test_rfm_ties_get_lowest_score_in_tied_group(spark):
    scores = (
        rfm_scores(make_one_sale_per_customer(spark, [1.0, 2.0, 2.0, 2.0, 3.0]))
        .orderBy("customer_id")
        .collect()
    )
    assert [row.spend_score for row in scores] == [1, 2, 2, 2, 5]
    assert {(row.recency_score, row.frequency_score) for row in scores} == {(1, 1)}


def test_rolling_windows_use_calendar_days(spark):
    days = [1, 7, 8, 30, 31]
    sales = make_sales_df(
        spark,
        *(
            sale(day, customer_id=f"c{day}", date=str(date(2024, 1, day)))
            for day in days
        ),
    )
    trend = daily_revenue_trend(sales).orderBy("day").select("revenue_7d", "buyers_30d")
    assert to_decimal_rows(trend) == [(10, 1), (20, 2), (20, 3), (10, 4), (20, 4)]


def test_city_change_applies_only_from_its_effective_date(spark):
    customers = make_customers_df(
        spark,
        customer(1, created_at=datetime(2024, 1, 2)),
        customer(2, id="c1", city="Metz", created_at=datetime(2024, 1, 3, 23, 59)),
        customer(3, id="c1", city=None, created_at=datetime(2024, 1, 5)),
    )
    sales = make_sales_df(
        spark, *(sale(day, date=f"2024-01-0{day}") for day in range(1, 6))
    )
    report = city_revenue_at_sale_time(sales, customers).select(
        "city", "total_transactions"
    )
    assert_same_rows(report, [(None, 2), ("Lille", 1), ("Metz", 2)])


def test_revenue_bridge_reconciles_exactly(spark, awkward_dir):
    stages, *columns = zip(
        *to_decimal_rows(revenue_bridge(*read_collections(spark, awkward_dir)))
    )
    for column in columns:
        totals = dict(zip(stages, column))
        excluded = (
            totals["invalid_sale"]
            + totals["unknown_customer"]
            + totals["invalid_customer"]
        )
        assert all(totals.values())
        assert (
            totals["all_sales"] - excluded + totals["repeated_customer"]
            == totals["city_report"]
        )
