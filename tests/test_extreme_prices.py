"""Tests that reports handle very large, very small and high-precision prices without failure or truncation."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import customer, sale, write_data_folder
from tillbook import catalog

QUERIES = catalog.queries()
LINE_ITEMS = {
    "Huge": (1, 1e30, "2024-01-15"),
    "Bulk": (2_000_001, 1000.015, "2024-01-15"),
    "Fine": (1, 0.1250000000001, "2024-01-30"),
    "Tiny": (1, 1e-13, "2024-03-15"),
    "Speck": (2, 1e-300, "2024-04-15"),
}
REVENUES = {
    "Huge": 1e30,
    "Bulk": 2000031000.015,
    "Fine": 0.1250000000001,
    "Tiny": 1e-13,
    "Speck": 2e-300,
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    sales = [
        sale(
            n,
            product=name,
            quantity=quantity,
            price=price,
            date=day,
            customer_id=f"c{n}",
        )
        for n, (name, (quantity, price, day)) in enumerate(LINE_ITEMS.items())
    ]
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("extreme"),
        sale_docs=sales,
        customer_docs=[customer(n, city=name) for n, name in enumerate(LINE_ITEMS)],
        sales_csv=[
            (1, row["oid"], "{id},{product},{quantity},{price},,c1".format(**row))
            for row in sales
        ],
    )
    return (
        lambda name, *columns: QUERIES[name](spark, data_dir).select(*columns).collect()
    )


def test_rounding_to_cents_uses_exact_amounts(run):
    assert sorted(
        run("live_product_report", "position", "product", "avg_price", "total_revenue")
    ) == [
        (1, "Huge", 1e30, 1e30),
        (2, "Bulk", 1000.02, 2000031000.02),
        (3, "Fine", 0.13, 0.13),
        (4, "Speck", 0, 0),
        (5, "Tiny", 0, 0),
    ]
    assert run("sales_summary", "total_revenue", "top_product_name") == [(1e30, "Huge")]


@pytest.mark.parametrize(
    "query, name, revenue",
    [
        ("run_clean_reports", "name", "revenue"),
        ("run_raw_reports", "name", "revenue"),
        ("stream_product_report", "product", "total_revenue"),
        ("refresh_city_report", "city", "city_revenue"),
    ],
)
def test_precision_is_preserved_across_files_tables_and_streams(
    run, query, name, revenue
):
    assert dict(run(query, name, revenue)).items() >= REVENUES.items()


def test_shares_and_ranks_are_correct_with_mixed_magnitudes(run):
    shares = dict(run("monthly_product_revenue", "product", "month_share"))
    assert shares["Huge"] == shares["Tiny"] == shares["Speck"] == 1
    assert [
        total
        for _, total in sorted(
            run("customer_revenue_concentration", "position", "customer_total")
        )
    ] == [*REVENUES.values()]
    assert [
        total for _, total in sorted(run("daily_revenue_trend", "day", "revenue_7d"))
    ][1:] == [*REVENUES.values()][2:]


def test_double_overflow_does_not_fail_queries(spark, tmp_path):
    sales = [
        sale(n, quantity=2**31 - 1, price=1.7e308, customer_id=f"c{n % 2}")
        for n in range(3)
    ] + [sale(3)]
    data_dir = write_data_folder(
        tmp_path, sale_docs=sales, customer_docs=[customer(1), customer(2, id="c1")]
    )
    query_names = [
        "sales_summary",
        "dashboard_tables",
        "run_raw_reports",
        "customer_rfm_scores",
        "segment_customers",
    ]
    with ThreadPoolExecutor() as pool:
        summary, *other_results = pool.map(
            lambda name: QUERIES[name](spark, data_dir).collect(), query_names
        )
    assert summary[0].total_revenue == math.inf and all(other_results)
