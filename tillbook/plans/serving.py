"""Resolve the source of each dashboard report and publish the dashboard payloads."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.frames import union_with_label
from tillbook.plans.workspace import Workspace
from tillbook.reports import dashboard, revenue
from tillbook.reports.rules import SERVED_RULES
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.delimited import write_lines
from tillbook.sources.result_files import (
    CITY_FILES,
    PRODUCT_FILES,
    ReportFiles,
    read_report_files,
)
from tillbook.sources.store import Table


class ResolvedReport(NamedTuple):
    """A report rounded to whole cents, and its ``source``: 'stored', 'files' or 'live'."""

    source: str
    rows: DataFrame


def resolve_product_report(workspace: Workspace, sales: DataFrame) -> ResolvedReport:
    """Return the product report from the first non-empty source: the store, the result files, then ``sales``."""
    source, df = _resolve_first_non_empty(
        workspace,
        workspace.store.product_analysis,
        PRODUCT_FILES,
        lambda: revenue.product_report(sales, SERVED_RULES),
    )
    display_columns = {
        "total_quantity": SERVED_RULES.show_sum("total_quantity"),
        "avg_price": SERVED_RULES.show_price("avg_price"),
        "total_revenue": SERVED_RULES.show_revenue("total_revenue"),
    }
    return ResolvedReport(
        source, df.select(*schemas.PRODUCT_REPORT.names).withColumns(display_columns)
    )


def resolve_city_report(
    workspace: Workspace, sales: DataFrame, customers: DataFrame
) -> ResolvedReport:
    """Return the city report from the first non-empty source: the store, the result files, then the given collections."""
    source, df = _resolve_first_non_empty(
        workspace,
        workspace.store.city_analysis,
        CITY_FILES,
        lambda: revenue.city_report(sales, customers, SERVED_RULES),
    )
    display_revenue = SERVED_RULES.show_revenue("city_revenue")
    return ResolvedReport(
        source,
        df.select(*schemas.CITY_REPORT.names).withColumn(
            "city_revenue", display_revenue
        ),
    )


def _resolve_first_non_empty(
    workspace: Workspace,
    table: Table,
    files: ReportFiles,
    live: Callable[[], DataFrame],
) -> ResolvedReport:
    """Fall back to the next source only on missing or empty data; other errors propagate. Freshness is not checked."""
    readers = {
        "stored": table.read,
        "files": lambda: read_report_files(workspace.spark, workspace.root, files),
    }
    for source, read in readers.items():
        df = read()
        if not df.isEmpty():
            return ResolvedReport(source, df)
    return ResolvedReport("live", live())


def refresh_dashboard(
    workspace: Workspace, sales: DataFrame, customers: DataFrame, live: bool = False
) -> DataFrame:
    """Overwrite the summary, product and city records in the workspace's dashboard directory and return them.

    The summary is always computed from ``sales``. If ``live`` is set, both reports are computed in
    the same pass; otherwise each comes from its first non-empty source, preferring stored results.
    """
    if live:
        product_totals, buyer_totals = revenue.totals_in_one_pass(sales, SERVED_RULES)
        product_report = revenue.product_report_from(product_totals, SERVED_RULES)
        city_report = revenue.build_city_report(
            buyer_totals,
            revenue.count_customer_cities(customers, SERVED_RULES),
            SERVED_RULES,
        )
    else:
        product_totals = revenue.compute_product_totals(sales, SERVED_RULES)
        product_report = resolve_product_report(workspace, sales).rows
        city_report = resolve_city_report(workspace, sales, customers).rows
    endpoints = {
        "sales-summary": lambda: dashboard.build_summary_records(
            checkpoint(dashboard.sales_summary(product_totals, customers))
        ),
        "product-analysis": lambda: dashboard.build_product_records(product_report),
        "city-analysis": lambda: dashboard.build_city_records(city_report),
    }
    return _write_endpoints(workspace.spark, endpoints, workspace.dashboard)


def _write_endpoints(
    spark: SparkSession, endpoints: dict[str, Callable[[], DataFrame]], output_dir: str
) -> DataFrame:
    def write_endpoint(name: str) -> DataFrame:
        records = endpoints[name]()
        write_lines(
            records.select(F.col("payload").alias("line")), f"{output_dir}/{name}"
        )
        return records

    written_dfs = run_concurrently(
        spark, [partial(write_endpoint, name) for name in endpoints]
    )
    return union_with_label("endpoint", dict(zip(endpoints, written_dfs, strict=True)))
