"""Unvalidated report job: write three CSV reports from the collections and save the product report to the store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.plans.publishing import publish, require_complete
from tillbook.reports.revenue import compute_all_reports
from tillbook.reports.rules import RAW_RULES
from tillbook.session import run_concurrently
from tillbook.sources.delimited import read_csv, write_csv
from tillbook.sources.store import Store

log = logging.getLogger(__name__)

REPORT_SCHEMAS = {
    "product-analysis": schemas.PRODUCT_REPORT,
    "city-analysis": schemas.CITY_BUYERS_REPORT,
    "customer-analysis": schemas.CUSTOMER_REPORT,
}


def compute_reports(sales: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Compute the three reports, keyed by directory name."""
    return dict(
        zip(
            REPORT_SCHEMAS,
            compute_all_reports(sales, customers, RAW_RULES),
            strict=True,
        )
    )


def run(
    sales: DataFrame,
    customers: DataFrame,
    store: Store,
    output_dir: str,
    *,
    run_id: str | None = None,
) -> dict[str, int]:
    """Publish the reports, overwrite the store's ``product_analysis`` and return the row counts of both inputs."""
    reports = compute_reports(sales, customers)
    *_, sale_count, customer_count = run_concurrently(
        store.spark,
        [
            lambda: publish(store.spark, reports, output_dir, write_csv, run_id),
            lambda: store.product_analysis.replace(reports["product-analysis"]),
            sales.count,
            customers.count,
        ],
    )
    log.info("reported on %d sales and %d customers", sale_count, customer_count)
    return {"sales": sale_count, "customers": customer_count}


def read(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the published reports, keyed by directory name."""
    require_complete(spark, output_dir, REPORT_SCHEMAS)
    return {
        name: read_csv(spark, f"{output_dir}/{name}", schema)
        for name, schema in REPORT_SCHEMAS.items()
    }
