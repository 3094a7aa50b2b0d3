"""Queries that run each streaming job over the data available in a data directory and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.operators.frames import money_as_doubles
from tillbook.scratch import create_scratch_dir
from tillbook.sources.dataset import read_table, stream_table
from tillbook.sources.store import IncrementalTable
from tillbook.streaming import ingest, reports
from tillbook.streaming.schedule import StreamConfig


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales CSV lines as they arrive, quarantining invalid ones."""
    scratch_dir = create_scratch_dir(spark, "stream")
    lines_df = stream_table(spark, data_dir, "sales_csv")
    ingest.ingest_sales_csv(
        lines_df, f"{scratch_dir}/table", StreamConfig(f"{scratch_dir}/progress")
    ).awaitTermination()
    accepted_df, _ = ingest.read_ingested(
        spark, f"{scratch_dir}/table", lines_df.schema
    )
    return accepted_df


def stream_deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries in the sales inbox, producing a table with one row per document."""
    job = partial(
        ingest.deduplicate_documents, stream_table(spark, data_dir, "sale_inbox")
    )
    return _run_stream_to_completion(spark, job, schemas.SALE_DOCUMENT).drop(
        "created_at"
    )


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest document per id from the customer inbox, handling retries and out-of-order delivery."""
    inbox_df = stream_table(spark, data_dir, "customer_inbox")
    customers_df = read_table(spark, data_dir, "customer_docs")
    latest_df = _run_stream_to_completion(
        spark, partial(ingest.upsert_latest_customers, inbox_df, customers_df)
    )
    return latest_df.select(*schemas.CUSTOMER_FIELDS.names, "oid")


def stream_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the product report as sales arrive."""
    return _run_stream_to_completion(
        spark,
        partial(
            reports.keep_product_report, stream_table(spark, data_dir, "sale_docs")
        ),
    )


def stream_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the city report, including exact distinct buyer counts, as sales arrive."""
    sales_df = stream_table(spark, data_dir, "sale_docs")
    customers_df = read_table(spark, data_dir, "customer_docs")
    return _run_stream_to_completion(
        spark, partial(reports.keep_city_report, sales_df, customers_df)
    )


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten customers by spend as sales arrive."""
    return _run_stream_to_completion(
        spark,
        partial(reports.keep_top_customers, stream_table(spark, data_dir, "sale_docs")),
    )


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the summary metrics as both sales and customers arrive."""
    sales_df = stream_table(spark, data_dir, "sale_docs")
    customers_df = stream_table(spark, data_dir, "customer_docs")
    return _run_stream_to_completion(
        spark, partial(reports.keep_sales_summary, sales_df, customers_df)
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue per product, counting very late sales separately."""
    return _run_stream_to_completion(
        spark,
        partial(reports.keep_daily_revenue, stream_table(spark, data_dir, "sale_docs")),
    )


def _run_stream_to_completion(
    spark: SparkSession,
    job: Callable[[IncrementalTable, StreamConfig], StreamingQuery],
    schema: StructType | None = None,
) -> DataFrame:
    scratch_dir = create_scratch_dir(spark, "stream")
    table = IncrementalTable(spark, f"{scratch_dir}/table", schema)
    job(table, StreamConfig(f"{scratch_dir}/progress")).awaitTermination()
    return money_as_doubles(table.read())
