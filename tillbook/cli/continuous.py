"""CLI commands that update a store incrementally from inbox tables or streams."""

from functools import partial

from pyspark.sql import SparkSession

from tillbook.incremental import appends, history, refresh, update, upserts
from tillbook.sources.dataset import read_table, stream_table
from tillbook.sources.store import Store
from tillbook.streaming import ingest, reports
from tillbook.streaming.schedule import StreamConfig

INBOX_JOBS = (
    "append-sales",
    "append-customers",
    "upsert-sales",
    "upsert-customers",
    "city-history",
    "sales-by-month",
    "product-report",
    "city-report",
    "current-reports",
)
STREAM_JOBS = (
    "csv-ingest",
    "deduplicate-sales",
    "customer-upsert",
    "product-report",
    "city-report",
    "top-customers",
    "sales-summary",
    "daily-revenue",
)


def apply_inbox(
    spark: SparkSession, job: str, tables_dir: str, store_dir: str, rebuild: bool
) -> None:
    """Apply inbox records to a stored table. Derived tables are first built from the collections if needed."""
    store = Store(spark, store_dir)
    read_batch = partial(read_table, spark, tables_dir)
    match job:
        case "append-sales":
            appends.append_new(store.sales, read_batch("sale_inbox"))
        case "append-customers":
            appends.append_customers_unique(
                store, read_batch("customer_inbox")
            ).groupBy("outcome").count().show()
        case "upsert-sales":
            upserts.upsert_sales(store, read_batch("sale_inbox")).groupBy(
                "action"
            ).count().show()
        case "upsert-customers":
            if rebuild or not upserts.current_customers(store).is_built:
                upserts.build_current_customers(store, store.customers.read())
            upserts.upsert_customers(store, read_batch("customer_inbox")).groupBy(
                "action"
            ).count().show()
        case "city-history":
            if rebuild or not history.city_history(store).is_built:
                history.build_city_history(store, store.customers.read())
            history.extend_city_history(store, read_batch("customer_inbox"))
        case "sales-by-month":
            if rebuild or not appends.sales_by_month(store).version:
                appends.build_sales_by_month(store, store.sales.read())
            appends.backfill_late_sales(store, read_batch("sale_inbox"))
        case "product-report":
            if rebuild or not store.product_analysis.is_built:
                refresh.build_product_report(store, store.sales.read())
            refresh.refresh_product_report(store, read_batch("sale_inbox"))
        case "city-report":
            if rebuild or not store.city_analysis.is_built:
                refresh.build_city_report(
                    store, store.sales.read(), store.customers.read()
                )
            refresh.refresh_city_report(
                store, read_batch("sale_inbox"), read_batch("customer_inbox")
            )
        case "current-reports":
            current_reports = update.CurrentReports(store)
            if rebuild or not current_reports.is_built:
                current_reports.build(store.sales.read(), store.customers.read())
            current_reports.update(
                read_batch("sale_inbox"), read_batch("customer_inbox")
            )
        case _:
            raise ValueError(f"unknown inbox job: {job}")


def stream(
    spark: SparkSession, job: str, tables_dir: str, store_dir: str, interval: str | None
) -> None:
    """Update a stored table as files arrive in the input directories, resuming from the last checkpoint."""
    store = Store(spark, store_dir)
    config = StreamConfig(f"{store.root}/stream-progress/{job}", interval)
    read_batch = partial(read_table, spark, tables_dir)
    read_stream = partial(stream_table, spark, tables_dir)
    match job:
        case "csv-ingest":
            query = ingest.ingest_sales_csv(
                read_stream("sales_csv"), f"{store.root}/ingested_sales", config
            )
        case "deduplicate-sales":
            query = ingest.deduplicate_documents(
                read_stream("sale_inbox"), store.sales, config
            )
        case "customer-upsert":
            table = store.table("latest_customers")
            query = ingest.upsert_latest_customers(
                read_stream("customer_inbox"),
                read_batch("customer_docs"),
                table,
                config,
            )
        case "product-report":
            query = reports.keep_product_report(
                read_stream("sale_docs"), store.product_analysis, config
            )
        case "city-report":
            query = reports.keep_city_report(
                read_stream("sale_docs"),
                read_batch("customer_docs"),
                store.city_analysis,
                config,
            )
        case "top-customers":
            query = reports.keep_top_customers(
                read_stream("sale_docs"), store.table("top_customers"), config
            )
        case "sales-summary":
            table = store.table("sales_summary")
            query = reports.keep_sales_summary(
                read_stream("sale_docs"), read_stream("customer_docs"), table, config
            )
        case "daily-revenue":
            query = reports.keep_daily_revenue(
                read_stream("sale_docs"), store.table("daily_revenue"), config
            )
        case _:
            raise ValueError(f"unknown stream: {job}")
    query.awaitTermination()
