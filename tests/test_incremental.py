"""Tests that incremental jobs match a single uninterrupted run, regardless of batching, failures or replays."""

import json
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    customer,
    make_customers_df,
    get_part_file_mtimes,
    get_rewritten_partitions,
    sale,
    make_sales_df,
)
from tests.comparison import assert_same_rows, expected_rows
from tests.stops import run_with_injected_failures
from tillbook import schemas
from tillbook.incremental import appends, history, queries, refresh, update, upserts
from tillbook.sources.dataset import read_table


@pytest.fixture
def read(spark, awkward_dir):
    return partial(read_table, spark, awkward_dir)


def run_with_failures_and_replay(job, *inboxes):
    """Run the job on a subset of each inbox, then on all rows with a failure injected at each write, then replay."""
    job(*(inbox.filter(F.col("oid") % 3 == 0) for inbox in inboxes))
    run_with_injected_failures(partial(job, *inboxes))
    job(*inboxes)


def assert_table_matches_query(table, query, data_dir, columns):
    assert_same_rows(
        table.read().select(*columns), expected_rows(query, data_dir, columns)
    )


def test_append_sales_is_idempotent(store, read, awkward_dir):
    store.sales.replace(read("sale_docs"))
    mtimes_before = get_part_file_mtimes(store.sales.path)
    run_with_failures_and_replay(
        partial(appends.append_new, store.sales), read("sale_inbox")
    )
    assert_table_matches_query(
        store.sales,
        queries.append_sales,
        awkward_dir,
        ["oid", *schemas.SALE_FIELDS.names],
    )
    assert mtimes_before.items() < get_part_file_mtimes(store.sales.path).items()


def test_append_customers_unique_is_idempotent(store, read, awkward_dir):
    store.customers.replace(read("customer_docs"))
    run_with_injected_failures(
        partial(appends.append_customers_unique, store, read("customer_inbox"))
    )
    outcomes = expected_rows(
        queries.append_customers_unique, awkward_dir, ["oid", "outcome"]
    )
    rejected = [row for row in outcomes if row[1] != "inserted"]
    assert_same_rows(
        store.table("customers_refused").read().select("oid", "outcome"), rejected
    )

    replay_outcomes = appends.append_customers_unique(store, read("customer_inbox"))
    assert replay_outcomes.filter("outcome = 'inserted'").isEmpty()
    assert store.customers.read().count() == read("customer_docs").count() + len(
        outcomes
    ) - len(rejected)


def test_upsert_sales_is_idempotent(store, read, awkward_dir):
    store.sales.replace(read("sale_docs"))
    run_with_failures_and_replay(
        partial(upserts.upsert_sales, store), read("sale_inbox")
    )
    assert_table_matches_query(
        store.sales,
        queries.upsert_sales,
        awkward_dir,
        ["oid", *schemas.SALE_FIELDS.names],
    )


def test_replay_does_not_reinsert_superseded_sale(spark, store):
    store.sales.replace(make_sales_df(spark, sale(1, id="a")))
    inbox = make_sales_df(spark, sale(1, id=None), sale(2, id="a"))
    assert upserts.upsert_sales(store, inbox).select("oid", "action").collect() == [
        (2, "updated")
    ]
    version = store.sales.version
    assert upserts.upsert_sales(store, inbox).select("oid", "action").collect() == [
        (2, "kept")
    ]
    assert store.sales.version == version


def test_reloading_collection_resets_superseded_state(spark, store):
    for correction in ([sale(2, id="s1")], [sale(3)]):
        store.sales.replace(make_sales_df(spark, sale(1)))
        upserts.upsert_sales(store, make_sales_df(spark, *correction))
    assert_same_rows(store.sales.read().select("oid"), [(1,), (3,)])


def test_correction_rewrites_only_affected_month_partitions(spark, store, large_run):
    store.sales.replace(
        make_sales_df(
            spark, *(sale(n, created_at=datetime(2024, n, 1)) for n in range(1, 7))
        )
    )
    upserts.upsert_sales(store, make_sales_df(spark))
    correction = make_sales_df(spark, sale(7, id="s2", created_at=datetime(2024, 5, 9)))
    apply_correction = partial(upserts.upsert_sales, store, correction)
    assert get_rewritten_partitions(store.sales.path, apply_correction) == {
        "rows-1/_partition=202405"
    }
    assert_same_rows(store.sales.read().select("oid"), zip([1, 3, 4, 5, 6, 7]))


def test_upsert_deduplicates_rows_appended_between_merges(spark, store):
    upserts.upsert_sales(store, make_sales_df(spark, sale(1), sale(2, id="s1")))
    appends.append_new(store.sales, make_sales_df(spark, sale(3, id="s1")))
    assert upserts.upsert_sales(store, make_sales_df(spark, sale(1, id=None))).select(
        "oid"
    ).collect() == [(3,)]


def test_single_customer_update_rewrites_one_partition(spark, store):
    customers = make_customers_df(spark, *map(customer, range(50)))
    inbox = make_customers_df(spark, customer(50, id="c1"))
    upserts.build_current_customers(store, customers)
    history.build_city_history(store, customers)
    customer_table = upserts.current_customers(store)
    history_table = history.city_history(store)
    customer_partitions = get_rewritten_partitions(
        customer_table.path, partial(upserts.upsert_customers, store, inbox)
    )
    history_partitions = get_rewritten_partitions(
        history_table.path, partial(history.extend_city_history, store, inbox)
    )
    assert len(
        customer_partitions
    ) == 1 and history_partitions == customer_partitions | {
        name.replace("rows", "state") for name in customer_partitions
    }


def test_upsert_customers_is_idempotent(store, read, awkward_dir):
    upserts.build_current_customers(store, read("customer_docs"))
    run_with_failures_and_replay(
        partial(upserts.upsert_customers, store), read("customer_inbox")
    )
    columns = [*schemas.CUSTOMER_FIELDS.names, "doc_count"]
    assert_table_matches_query(
        upserts.current_customers(store), queries.upsert_customers, awkward_dir, columns
    )

    document_count = (
        read("customer_docs")
        .union(read("customer_inbox"))
        .select("oid")
        .distinct()
        .count()
    )
    merged_count = (
        upserts.current_customers(store).read().agg(F.sum("doc_count")).first()[0]
    )
    assert (
        0
        < store.table("customers_without_id").read().count()
        == document_count - merged_count
    )


def test_extend_city_history_is_idempotent(store, read, awkward_dir):
    history.build_city_history(store, read("customer_docs"))
    run_with_failures_and_replay(
        partial(history.extend_city_history, store), read("customer_inbox")
    )
    table = history.city_history(store)
    assert_table_matches_query(
        table, queries.customer_city_history, awkward_dir, table.read().columns
    )


def test_late_arriving_document_splits_validity_period(spark, store):
    def make_doc(oid, month, city):
        return customer(oid, id="c1", city=city, created_at=datetime(2024, month, 1))

    history.build_city_history(
        store,
        make_customers_df(spark, make_doc(1, 1, "Lille"), make_doc(2, 3, "Lille")),
    )
    history.extend_city_history(store, make_customers_df(spark, make_doc(3, 2, "Metz")))
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    assert_same_rows(
        history.city_history(store).read(),
        [
            ("c1", 1, "Lille", january, february),
            ("c1", 2, "Metz", february, march),
            ("c1", 3, "Lille", march, None),
        ],
    )


def test_refresh_product_report_is_idempotent(store, read, awkward_dir):
    refresh.build_product_report(store, read("sale_docs"))
    run_with_failures_and_replay(
        partial(refresh.refresh_product_report, store), read("sale_inbox")
    )
    assert_table_matches_query(
        store.product_analysis,
        queries.refresh_product_report,
        awkward_dir,
        schemas.PRODUCT_REPORT.names,
    )


def test_refresh_city_report_is_idempotent(store, read, awkward_dir):
    refresh.build_city_report(store, read("sale_docs"), read("customer_docs"))
    run_with_failures_and_replay(
        partial(refresh.refresh_city_report, store),
        read("sale_inbox"),
        read("customer_inbox"),
    )
    assert_table_matches_query(
        store.city_analysis,
        queries.refresh_city_report,
        awkward_dir,
        schemas.CITY_BUYERS_REPORT.names,
    )


def test_customer_city_change_drops_old_city_or_nulls_its_revenue(spark, store):
    sales = make_sales_df(
        spark, sale(1), sale(2, customer_id="c2", price=None), sale(3, customer_id="c3")
    )
    refresh.build_city_report(
        store,
        sales,
        make_customers_df(spark, customer(1), customer(2), customer(3, city="Pau")),
    )
    city_changes = make_customers_df(
        spark, customer(4, id="c1", city=None), customer(5, id="c3", city=None)
    )
    refresh.refresh_city_report(store, make_sales_df(spark), city_changes)
    report = store.city_analysis.read().select(*schemas.CITY_BUYERS_REPORT.names)
    assert_same_rows(report, [("Lille", 1, None, 1), (None, 2, 20.0, 2)])


def test_backfill_adds_files_only_to_partitions_with_new_sales(spark, store):
    appends.build_sales_by_month(
        store, make_sales_df(spark, sale(1), sale(2, date="2024-02-01"))
    )
    table = appends.sales_by_month(store)
    before = get_part_file_mtimes(table.path)
    inbox = make_sales_df(
        spark,
        sale(1, date="2024-05-01"),
        sale(3, date="2024-02-29"),
        sale(4, date="2024-02-30"),
    )
    run_with_failures_and_replay(partial(appends.backfill_late_sales, store), inbox)

    after = get_part_file_mtimes(table.path)
    assert before.items() < after.items()
    assert {path.parent.name for path in after.keys() - before.keys()} == {
        "month=2024-02",
        "month=unknown",
    }
    assert table.read().count() == 4


def test_current_reports_update_is_idempotent(store, read, awkward_dir):
    current_reports = update.CurrentReports(store)
    columns = ["report", "name", "sale_count", "revenue"]
    with pytest.raises(RuntimeError, match="not built"):
        current_reports.update(read("sale_inbox"), read("customer_inbox"))
    current_reports.build(read("sale_docs"), read("customer_docs"))
    run_with_failures_and_replay(
        current_reports.update, read("sale_inbox"), read("customer_inbox")
    )
    expected = expected_rows(queries.run_incremental_update, awkward_dir, columns)
    assert_same_rows(current_reports.read(), [row for row in expected if row[2] > 0])
