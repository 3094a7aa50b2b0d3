"""Test how the three rule sets differ on small, hand-checkable inputs, and check the reports' physical plans."""

import json
import re
from decimal import Decimal

import pytest

from tests.builders import customer, make_customers_df, sale, make_sales_df
from tests.comparison import assert_same_rows, to_decimal_rows
from tests.planning import physical_plan
from tillbook import catalog
from tillbook.plans.queries import dashboard_payloads
from tillbook.reports import dashboard, enrichment, leaders, queries, revenue
from tillbook.reports.rules import CLEAN_RULES, RAW_RULES, SERVED_RULES
from tillbook.sources.dataset import read_collections

ALL_RULES = [CLEAN_RULES, RAW_RULES, SERVED_RULES]


@pytest.mark.parametrize("rules", ALL_RULES)
def test_mean_price_is_not_weighted_by_quantity(spark, rules):
    sales = make_sales_df(spark, sale(1, price=10.0), sale(2, quantity=9, price=20.0))
    assert to_decimal_rows(revenue.product_report(sales, rules)) == [
        ("Desk", 2, 10, 15, 190)
    ]


@pytest.mark.parametrize(
    "rules, expected",
    [
        (CLEAN_RULES, [("Desk", 1, 2, 0.125, 0.25)]),
        (RAW_RULES, [("Desk", 2, 2, 0.125, 0.25), (None, 1, None, None, None)]),
        (SERVED_RULES, [("Desk", 2, 2, 0.12, 0.25), (None, 1, 0, None, 0.0)]),
    ],
)
def test_missing_ids_missing_values_and_rounding(spark, rules, expected):
    sales = make_sales_df(
        spark,
        sale(1, price=0.12),
        sale(2, id=None, price=0.13),
        sale(3, product=None, quantity=None, price=None),
    )
    assert_same_rows(revenue.product_report(sales, rules), expected)


@pytest.mark.parametrize(
    "rules, expected",
    [
        (CLEAN_RULES, [("Lille", 2, 20.0)]),
        (RAW_RULES, [("Lille", 2, 20.0), ("Metz", 1, 10.0)]),
        (SERVED_RULES, [("Lille", 2, 20.0), ("Metz", 1, 10.0), ("Pau", 1, 10.0)]),
    ],
)
def test_duplicate_invalid_null_and_unknown_customers(spark, rules, expected):
    sales = make_sales_df(
        spark,
        *(
            sale(n, customer_id=buyer)
            for n, buyer in enumerate(["c1", "c3", None, "nobody"])
        )
    )
    customers = make_customers_df(
        spark,
        customer(1),
        customer(2, id="c1"),
        customer(3, city="Metz", age=120),
        customer(4, id=None, city="Pau"),
    )
    assert_same_rows(
        revenue.city_report(sales, customers, rules).drop("unique_customers"), expected
    )
    assert_same_rows(
        leaders.top_cities(sales, customers, {rules: 9}).drop("profile", "position"),
        expected,
    )


@pytest.mark.parametrize("rules", ALL_RULES)
def test_single_pass_reports_match_individual_reports(spark, awkward_dir, rules):
    sales, customers = read_collections(spark, awkward_dir)
    all_reports = revenue.compute_all_reports(sales.repartition(5), customers, rules)
    assert_same_rows(all_reports.product, revenue.product_report(sales, rules))
    assert_same_rows(all_reports.city, revenue.city_report(sales, customers, rules))
    assert_same_rows(
        all_reports.customer, revenue.compute_customer_report(sales, rules)
    )


@pytest.mark.parametrize(
    "sales, expected",
    [
        ([], (0, 1, 0, "N/A")),
        ([sale(1, product=None), sale(2, price=9.0)], (2, 1, 19, None)),
        (
            [sale(1, product=None), sale(2, product="b"), sale(3, product="B")],
            (3, 1, 30, "B"),
        ),
        (
            [sale(1, quantity=-1), sale(2, product="Unpriced", price=None)],
            (2, 1, -10, "Unpriced"),
        ),
        (
            [sale(1, product="A", price=1.001), sale(2, product="B", price=1.004)],
            (2, 1, Decimal("2.00"), "B"),
        ),
    ],
)
def test_sales_summary_metrics(spark, sales, expected):
    totals = revenue.compute_product_totals(make_sales_df(spark, *sales))
    assert to_decimal_rows(
        dashboard.sales_summary(totals, make_customers_df(spark, customer(1)))
    ) == [expected]


def test_deserialized_payloads_match_live_reports(spark, awkward_dir):
    records = dashboard_payloads(spark, awkward_dir).collect()
    payloads = {
        (record.endpoint, record.position): json.loads(record.payload)
        for record in records
    }

    summary = queries.sales_summary(spark, awkward_dir).first().asDict()
    summary["top_product"] = {"name": summary.pop("top_product_name")}
    expected = {("sales-summary", 1): summary}
    reports = {
        "product-analysis": queries.live_product_report,
        "city-analysis": queries.live_city_report,
    }
    for endpoint, query in reports.items():
        for row in query(spark, awkward_dir).collect():
            fields = row.asDict()
            expected[endpoint, fields.pop("position")] = fields
    assert payloads == expected and len(records) == len(expected)


def test_preview_finds_single_join_match_after_many_orphan_sales(spark):
    sales = make_sales_df(
        spark, *(sale(n, customer_id=None) for n in range(1500)), sale(1500)
    )
    preview_rows = enrichment.preview(
        sales, make_customers_df(spark, customer(1), customer(2, id=None))
    ).collect()
    assert [(row.source, row.position) for row in preview_rows] == [
        *(("sales", position) for position in range(1, 11)),
        *[("customers", 1), ("customers", 2), ("joined", 1)],
    ]
    assert preview_rows[-1] == ("joined", 1, 1500, 1, "c1", "Desk", "Lille")


def test_validated_city_report_pushes_down_filters_and_prunes_columns(
    spark, awkward_dir
):
    plan = physical_plan(queries.city_revenue(spark, awkward_dir))
    assert "GreaterThan(price,0.0)" in plan and "LessThan(age,120)" in plan
    assert not re.search(r"ReadSchema: .*(created_at|date|email)", plan)


@pytest.mark.parametrize(
    "name",
    ["sales_summary", "top_products", "top_cities", "top_customers", "revenue_bridge"],
)
def test_reports_scan_sales_once_without_python_udfs(spark, awkward_dir, name):
    plan = physical_plan(catalog.queries()[name](spark, awkward_dir))
    assert len(re.findall(r"ReadSchema: .*price", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_customer_arrays_are_formatted_before_the_join(spark, awkward_dir, large_run):
    # Plan details are listed bottom-up, starting from the leaf nodes.
    plan = physical_plan(queries.lookup_customers(spark, awkward_dir))
    assert plan.rindex("array_join") < plan.rindex("Join type: LeftOuter")
