"""Test that streams match batch results when input arrives out of order and micro-batches are replayed."""

import os
import random
import time
from functools import partial
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.builders import (
    append_parquet_file,
    customer,
    make_customers_df,
    get_rewritten_partitions,
    sale,
    make_sales_df,
)
from tests.comparison import assert_same_rows, expected_rows
from tillbook import schemas
from tillbook.sources.dataset import read_table, stream_table
from tillbook.streaming import ingest, queries, reports
from tillbook.streaming.schedule import StreamConfig

N_BATCHES = 3
MONTH_SECONDS = 30 * 24 * 3600


def uncommit_last_batch(schedule: StreamConfig) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = Path(schedule.checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def feed_batches_with_replay(spark, tmp_path, table_names, start_query) -> None:
    """Call ``start_query(*streams, schedule=...)`` after each input batch arrives, replaying the previous batch.

    Each file's modification time is a month before the previous batch's, as if it were moved in from an archive.
    """
    schedule = StreamConfig(tmp_path / "progress")
    tables = awkward_shop.tables()
    for name in table_names:
        random.Random(5).shuffle(tables[name])

    def run_stream():
        start_query(
            *(stream_table(spark, str(tmp_path), name) for name in table_names),
            schedule=schedule,
        ).awaitTermination()

    for batch in range(N_BATCHES):
        for name in table_names:
            os.utime(
                append_parquet_file(tmp_path, name, tables[name][batch::N_BATCHES]),
                (0, time.time() - batch * MONTH_SECONDS),
            )
        run_stream()
        if batch < N_BATCHES - 1:
            uncommit_last_batch(schedule)


@pytest.mark.parametrize(
    "job, query, streamed, fixed",
    [
        (reports.keep_product_report, queries.stream_product_report, ["sale_docs"], []),
        (reports.keep_top_customers, queries.stream_top_customers, ["sale_docs"], []),
        (reports.keep_daily_revenue, queries.stream_daily_revenue, ["sale_docs"], []),
        (
            reports.keep_sales_summary,
            queries.stream_sales_summary,
            ["sale_docs", "customer_docs"],
            [],
        ),
        (
            reports.keep_city_report,
            queries.stream_city_report,
            ["sale_docs"],
            ["customer_docs"],
        ),
        (
            ingest.deduplicate_documents,
            queries.stream_deduplicate_sales,
            ["sale_inbox"],
            [],
        ),
        (
            ingest.upsert_latest_customers,
            queries.stream_customer_upsert,
            ["customer_inbox"],
            ["customer_docs"],
        ),
    ],
)
def test_stream_output_matches_batch_result(
    spark, store, tmp_path, awkward_dir, job, query, streamed, fixed
):
    table = store.incremental_table("result", schemas.SALE_DOCUMENT)
    static_dfs = [read_table(spark, awkward_dir, name) for name in fixed]
    feed_batches_with_replay(
        spark,
        tmp_path,
        streamed,
        lambda *streams, schedule: job(*streams, *static_dfs, table, schedule),
    )
    columns = table.read().drop("created_at").columns
    assert_same_rows(
        table.read().select(*columns), expected_rows(query, awkward_dir, columns)
    )


def test_every_input_line_is_loaded_or_quarantined(spark, tmp_path, awkward_dir):
    path = str(tmp_path / "ingested")
    feed_batches_with_replay(
        spark, tmp_path, ["sales_csv"], partial(ingest.ingest_sales_csv, path=path)
    )
    loaded, quarantined = ingest.read_ingested(spark, path, schemas.CSV_LINE)
    assert_same_rows(
        loaded, expected_rows(queries.stream_csv_ingest, awkward_dir, loaded.columns)
    )
    expected_rejects = read_table(spark, awkward_dir, "sales_csv").join(
        loaded, ["file_id", "line_no"], "left_anti"
    )
    assert_same_rows(quarantined.drop("reject_reason"), expected_rejects)


def test_table_is_updated_after_every_batch(spark, store, tmp_path):
    for oid in range(3):
        append_parquet_file(tmp_path, "sale_docs", [sale(oid)])
    sales = stream_table(spark, str(tmp_path), "sale_docs", batch_bytes=1)
    reports.keep_product_report(
        sales, store.product_analysis, StreamConfig(tmp_path / "progress")
    ).awaitTermination()
    assert store.product_analysis.version == 3


@pytest.mark.parametrize("name", ["sale_docs", "customer_inbox"])
def test_single_row_batch_rewrites_one_partition(spark, store, tmp_path, name):
    table = store.table("result")
    schedule = StreamConfig(tmp_path / "progress")
    if name == "sale_docs":
        rows, job = [
            sale(month, date=f"2024-0{month}-01") for month in range(1, 10)
        ], reports.keep_daily_revenue
    else:
        rows = [*map(customer, range(50))]
        job = partial(
            ingest.upsert_latest_customers, collection=make_customers_df(spark)
        )

    def append_and_process(new_rows):
        append_parquet_file(tmp_path, name, new_rows)
        job(
            stream_table(spark, str(tmp_path), name), table=table, schedule=schedule
        ).awaitTermination()

    append_and_process(rows)
    assert (
        len(get_rewritten_partitions(table.path, partial(append_and_process, rows[:1])))
        == 1
    )
    assert table.read().count() == len(rows)


def test_stream_continues_after_out_of_range_price(spark, store, tmp_path):
    for row in (
        sale(1, price=1e30),
        sale(2, price=5.25),
        sale(3, quantity=-1, price=1e30),
    ):
        append_parquet_file(tmp_path, "sale_docs", [row])
    sales = stream_table(spark, str(tmp_path), "sale_docs", batch_bytes=1)
    reports.keep_product_report(
        sales, store.product_analysis, StreamConfig(tmp_path / "progress")
    ).awaitTermination()
    assert_same_rows(
        store.product_analysis.read().select("total_sales", "total_revenue"),
        [(3, 5.25)],
    )


def test_stream_with_trigger_interval_keeps_running_and_processes_new_files(
    spark, store, tmp_path
):
    append_parquet_file(tmp_path, "sale_inbox", [sale(1)])
    schedule = StreamConfig(tmp_path / "progress", interval="100 milliseconds")
    query = ingest.deduplicate_documents(
        stream_table(spark, str(tmp_path), "sale_inbox"), store.sales, schedule
    )
    try:
        query.processAllAvailable()
        make_sales_df(spark, sale(1), sale(2)).write.mode("append").parquet(
            f"{tmp_path}/sale_inbox.parquet"
        )
        # The first call may return based on a file listing that started before the new files were written.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.sales.read().select("oid"), [(1,), (2,)])


def test_city_stream_fails_if_another_job_replaced_the_report(spark, store, tmp_path):
    def append_and_process(oid):
        append_parquet_file(tmp_path, "sale_docs", [sale(oid)])
        sales = stream_table(spark, str(tmp_path), "sale_docs")
        customers = make_customers_df(spark, customer(1))
        schedule = StreamConfig(tmp_path / "progress")
        reports.keep_city_report(
            sales, customers, store.city_analysis, schedule
        ).awaitTermination()

    append_and_process(1)
    store.city_analysis.clear()
    with pytest.raises(Exception, match="another job has replaced"):
        append_and_process(2)
