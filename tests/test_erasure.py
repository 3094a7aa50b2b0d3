"""Tests that erasure removes a customer from every store file, regardless of which jobs ran. The data is synthetic."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    customer,
    make_customers_df,
    make_df,
    sale,
    make_sales_df,
    write_files,
)
from tests.comparison import assert_same_rows
from tests.stops import InjectedFailure, stop_at_write
from tillbook.incremental import appends, history, refresh, upserts
from tillbook.incremental.update import CurrentReports
from tillbook.plans import erasure
from tillbook.session import run_concurrently


def find_files_containing(root: str, text: str) -> list[Path]:
    return [
        path
        for path in Path(root).rglob("*.parquet")
        if text in str(pq.ParquetFile(path).read().to_pylist())
    ]


@pytest.fixture
def requests(spark):
    return make_df(
        spark, zip(["gone", "gone", "C1", " c1", None]), "customer_id string"
    )


def test_erasure_purges_all_tables_and_versions_when_retried_after_failure(
    spark, store, requests
):
    sales = make_sales_df(
        spark,
        sale(1),
        sale(2, customer_id="gone", product="gone too"),
        sale(3, customer_id=None),
    )
    customers = make_customers_df(
        spark, customer(1), customer(2, id="gone", city="gone town")
    )
    late_sale = sale(4, customer_id="gone", created_at=datetime(2024, 5, 1))
    inboxes = make_sales_df(spark, late_sale), make_customers_df(
        spark, customer(3, id="gone")
    )
    store.sales.replace(sales)
    store.customers.replace(customers)
    erasure.store_derived_tables(store)
    current_reports = CurrentReports(store)
    jobs = [
        partial(upserts.upsert_sales, store, inboxes[0]),
        partial(upserts.build_current_customers, store, customers),
        partial(history.build_city_history, store, customers),
        partial(appends.build_sales_by_month, store, sales),
        partial(refresh.build_city_report, store, sales, customers),
        partial(current_reports.build, sales, customers),
    ]
    run_concurrently(spark, jobs)
    current_reports.update(*inboxes)
    assert len(find_files_containing(store.root, "gone")) > 20

    with stop_at_write(4), pytest.raises(InjectedFailure):
        erasure.erase_customers(store, requests)
    erasure.erase_customers(store, requests)
    assert find_files_containing(store.root, "gone") == []
    assert_same_rows(store.sales.read(), sales.filter("oid != 2"))
    assert_same_rows(
        appends.sales_by_month(store).read().select("oid", "month"),
        [(1, "2024-01"), (3, "2024-01")],
    )
    assert_same_rows(store.product_analysis.read(), [("Desk", 2, 2, 10.0, 20.0)])

    # Incremental jobs resume from the post-erasure tables.
    refresh.refresh_city_report(
        store, make_sales_df(spark, sale(5)), make_customers_df(spark)
    )
    assert store.city_analysis.read().select(
        "city", "total_transactions"
    ).collect() == [("Lille", 2)]
    current_reports.update(make_sales_df(spark, sale(5)), make_customers_df(spark))
    assert_same_rows(current_reports.reports["city"].read(), [("Lille", 2, 20.0)])


def test_incomplete_erasure_reports_and_preserves_skipped_folders(
    spark, store, requests
):
    sales = make_sales_df(spark, sale(1, customer_id="gone"))
    store.sales.replace(sales)
    store.table("notes").replace(spark.range(1))
    write_files(store.root, {"stream-progress/top-customers/offsets": "0"})
    refresh.build_city_report(store, sales, make_customers_df(spark))
    store.city_analysis.clear()
    with pytest.raises(erasure.IncompleteErasure) as exc_info:
        erasure.erase_customers(store, requests)
    assert exc_info.value.folders == [
        "city_analysis/state-0",
        "notes",
        "stream-progress",
    ]
    assert store.sales.read().isEmpty() and store.table("notes").version == 1
