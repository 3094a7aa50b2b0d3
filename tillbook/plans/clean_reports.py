"""Validated report job: read delimited files, drop invalid rows and write three reports as delimited text."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.plans.publishing import publish, require_complete
from tillbook.reports.revenue import (
    revenue_order,
    count_customer_cities,
    build_reports,
    totals_in_one_pass,
)
from tillbook.reports.rules import CLEAN_RULES
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.delimited import read_delimited, write_delimited

log = logging.getLogger(__name__)

TOP_CUSTOMERS_LIMIT = 10
REPORT_SCHEMAS = {
    "product-analysis": schemas.PRODUCT_REPORT,
    "city-revenue": schemas.CITY_REPORT,
    "top-customers": schemas.CUSTOMER_REPORT,
}


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    line_end: str | None = None,
    run_id: str | None = None,
) -> dict[str, int]:
    """Report on ``sales.csv`` and ``customers.csv`` in ``input_dir``, each a file or a folder of files.

    Returns how many sales (with an id) and customers are left after validation. Each line is parsed once.
    """
    sales = read_delimited(
        spark, f"{input_dir}/sales.csv", schemas.SALE_FIELDS, line_end
    )
    customers = read_delimited(
        spark, f"{input_dir}/customers.csv", schemas.CUSTOMER_FIELDS, line_end
    )
    totals, customer_cities = run_concurrently(
        spark,
        [
            partial(totals_in_one_pass, sales, CLEAN_RULES),
            partial(checkpoint, count_customer_cities(customers, CLEAN_RULES)),
        ],
    )
    product_df, city_df, customer_df = build_reports(
        *totals, customer_cities, CLEAN_RULES
    )
    reports = {
        "product-analysis": product_df,
        "city-revenue": city_df.select(*schemas.CITY_REPORT.names),
        "top-customers": customer_df.orderBy(*revenue_order(customer_df)).limit(
            TOP_CUSTOMERS_LIMIT
        ),
    }
    _, sale_count, customer_count = run_concurrently(
        spark,
        [
            lambda: publish(spark, reports, output_dir, write_delimited, run_id),
            lambda: product_df.agg(F.sum("total_sales")).first()[0] or 0,
            lambda: customer_cities.agg(F.sum("doc_count")).first()[0] or 0,
        ],
    )
    log.info("%d sales and %d customers passed validation", sale_count, customer_count)
    return {"sales": sale_count, "customers": customer_count}


def read(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the published reports, keyed by directory name."""
    require_complete(spark, output_dir, REPORT_SCHEMAS)
    return {
        name: read_delimited(spark, f"{output_dir}/{name}", schema, "\n")
        for name, schema in REPORT_SCHEMAS.items()
    }
