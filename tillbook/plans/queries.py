"""Run the batch jobs on a data directory, writing to a scratch workspace. Each returns or summarizes its output."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.frames import (
    create_literal_df,
    money_as_doubles,
    union_by_name,
    union_with_label,
)
from tillbook.operators.joins import join_on
from tillbook.plans import (
    all_jobs,
    clean_reports,
    erasure,
    raw_reports,
    serving,
    source_reports,
    transfer,
)
from tillbook.plans.workspace import scratch_workspace
from tillbook.reports.revenue import Reports
from tillbook.scratch import checkpoint, create_scratch_dir
from tillbook.session import run_concurrently
from tillbook.sources.dataset import read_collections, read_table
from tillbook.sources.outside import Location, json_files_location
from tillbook.sources.store import scratch_store


def run_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV lines as files and build the validated product, city and top ten customer reports."""
    workspace = scratch_workspace(spark)
    lines = {
        name: read_table(spark, data_dir, f"{name}_csv")
        for name in schemas.COLLECTION_FIELDS
    }
    transfer.land_csv_lines(spark, lines, workspace.data)
    clean_reports.run(spark, workspace.data, workspace.clean_output, line_end="\n")
    return _union_reports(clean_reports.read(spark, workspace.clean_output))


def run_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unvalidated reports for all products, cities and customers."""
    workspace = scratch_workspace(spark)
    raw_reports.run(
        *read_collections(spark, data_dir), workspace.store, workspace.raw_output
    )
    return _union_reports(raw_reports.read(spark, workspace.raw_output))


def run_source_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports directly from the JSON files to an external target, without loading the collections into a store."""
    target = Location(
        "parquet", {"path": f"{create_scratch_dir(spark, 'reports')}/{{collection}}"}
    )
    source_reports.run(spark, json_files_location(data_dir), target)
    return _union_reports(source_reports.read(spark, target))


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the collections, land the CSV files, run both report jobs and return totals for all seven outputs."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("json_files", "sales_csv", "customers_csv")
    )
    return money_as_doubles(all_jobs.run(scratch_workspace(spark), *inputs))


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests to a store and summarize the retained and erased data per table and report."""
    store = scratch_store(spark)
    tables = {"sale_docs": store.sales, "customer_docs": store.customers}
    tables |= {name: store.table(name) for name in ("sale_inbox", "customer_inbox")}
    run_concurrently(
        spark,
        [
            partial(table.replace, read_table(spark, data_dir, name))
            for name, table in tables.items()
        ],
    )
    erasure.store_derived_tables(store)
    tables["joined"] = store.table(erasure.JOINED_SALES_TABLE)

    def summarize_store() -> DataFrame:
        row_counts = {
            name: table.read().agg(F.count("*").alias("sale_count"))
            for name, table in tables.items()
        }
        reports = _union_reports(
            {name: store.table(name).read() for name in erasure.REPORT_TABLES}
        )
        summary = union_by_name([reports, union_with_label("report", row_counts)])
        return summary.withColumnsRenamed(
            {"report": "dataset", "sale_count": "row_count"}
        )

    counts_before = checkpoint(
        summarize_store().select(
            "dataset", "name", F.col("row_count").alias("earlier_count")
        )
    )
    erasure.erase_customers(store, read_table(spark, data_dir, "erasure_requests"))
    erased_count = (F.col("earlier_count") - F.col("row_count")).alias("erased_count")
    return join_on(
        summarize_store(), counts_before, ["dataset", "name"], nulls_match=True
    ).select(
        "dataset",
        "name",
        "row_count",
        erased_count,
        "total_quantity",
        "avg_price",
        "revenue",
        "unique_customers",
    )


def stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both collections as CSV for the validated report job, quarantining rows it would parse incorrectly."""
    staging_dir = scratch_workspace(spark).data
    collections = _read_collections_by_name(spark, data_dir)
    transfer.stage_csv(spark, collections, staging_dir)
    return union_with_label(
        "collection",
        {name: transfer.read_staged(spark, staging_dir, name) for name in collections},
    )


def dashboard_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a live dashboard refresh and return the summary and both reports as JSON records."""
    sales, customers = read_collections(spark, data_dir)
    return serving.refresh_dashboard(
        scratch_workspace(spark), sales, customers, live=True
    )


def _read_collections_by_name(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return dict(
        zip(schemas.COLLECTION_FIELDS, read_collections(spark, data_dir), strict=True)
    )


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return money_as_doubles(Reports(*reports.values()).stacked())
