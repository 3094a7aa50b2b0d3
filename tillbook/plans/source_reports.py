"""Write the unvalidated reports directly from an external source to an external target, bypassing the store."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import money_as_doubles
from tillbook.reports import revenue
from tillbook.schemas import DOUBLE, LONG, TEXT, make_schema
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.outside import (
    Location,
    read_collection,
    read_report,
    write_report,
)

log = logging.getLogger(__name__)

REPORT_SCHEMAS = {
    "product_analysis": make_schema(
        product=TEXT,
        total_sales=LONG,
        total_quantity=DOUBLE,
        avg_price=DOUBLE,
        total_revenue=DOUBLE,
    ),
    "city_analysis": make_schema(
        city=TEXT, total_transactions=LONG, city_revenue=DOUBLE, unique_customers=LONG
    ),
    "customer_analysis": make_schema(
        customer_id=TEXT, purchase_count=LONG, customer_total=DOUBLE
    ),
}


def run(spark: SparkSession, source: Location, target: Location) -> dict[str, int]:
    """Overwrite the three reports in ``target`` and return the input row counts. Each collection is read once."""
    sales, customers = (
        read_collection(spark, source, name) for name in ("sales", "customers")
    )
    customer_cities = revenue.count_customer_cities(customers)
    (product_totals, buyer_totals), customer_cities = run_concurrently(
        spark,
        [
            partial(revenue.totals_in_one_pass, sales),
            partial(checkpoint, customer_cities),
        ],
    )

    def write_to_target(name: str, report: DataFrame) -> None:
        write_report(
            money_as_doubles(report.orderBy(*revenue.revenue_order(report))),
            target,
            name,
        )

    reports = revenue.build_reports(product_totals, buyer_totals, customer_cities)
    run_concurrently(
        spark,
        [
            partial(write_to_target, name, report)
            for name, report in zip(REPORT_SCHEMAS, reports, strict=True)
        ],
    )
    sale_count = product_totals.agg(F.sum("sale_count")).first()[0] or 0
    customer_count = customer_cities.agg(F.sum("doc_count")).first()[0] or 0
    log.info("reported on %d sales and %d customers", sale_count, customer_count)
    return {"sales": sale_count, "customers": customer_count}


def read(spark: SparkSession, target: Location) -> dict[str, DataFrame]:
    """Read the reports from ``target``, keyed by name."""
    return {
        name: read_report(spark, target, name, schema)
        for name, schema in REPORT_SCHEMAS.items()
    }
