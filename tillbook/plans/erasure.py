"""Apply customer erasure requests to every table in a store.

The customers' rows are filtered out and summary tables are rebuilt, so erasure is idempotent and
safe to restart. Each table is written twice: the second write evicts the pre-erasure version that
the store would otherwise retain.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillbook.analytics.sketches import buyer_sketches
from tillbook.filesystem import Folder
from tillbook.incremental import refresh
from tillbook.incremental.update import CurrentReports
from tillbook.operators.joins import salted_join
from tillbook.operators.ranking import top_k
from tillbook.reports import dashboard, revenue
from tillbook.reports.enrichment import join_customers
from tillbook.reports.rules import CLEAN_RULES
from tillbook.scratch import checkpoint_as_parquet
from tillbook.session import run_concurrently
from tillbook.sources.store import TableContent, Partitioned, Store
from tillbook.streaming.reports import TOP_CUSTOMERS_LIMIT, daily_revenue

JOINED_SALES_TABLE = "joined_sales"
REPORT_TABLES = ("product_analysis", "city_analysis", "customer_analysis")

_TABLES_WITHOUT_CUSTOMER_DATA = {"import_errors"}


class IncompleteErasure(RuntimeError):
    """Raised when ``folders`` in the store may still hold the customers' data after everything else is erased."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"remove these folders of the store and let their jobs make them anew: {', '.join(folders)}"
        )
        self.folders = folders


def store_derived_tables(store: Store) -> None:
    """Build and store the joined sales and the three unvalidated reports from the store's collections."""
    sales = store.sales.read()
    customers = store.customers.read()
    derived = {
        JOINED_SALES_TABLE: join_customers(sales, customers),
        **dict(zip(REPORT_TABLES, revenue.compute_all_reports(sales, customers))),
    }
    run_concurrently(
        store.spark,
        [partial(store.table(name).replace, df) for name, df in derived.items()],
    )


def erase_customers(store: Store, requests: DataFrame) -> None:
    """Erase every customer and sale that exactly matches a requested ``customer_id``. Nulls never match.

    Non-table directories, such as streaming checkpoints, and unrecognized tables are left untouched
    and cause ``IncompleteErasure`` to be raised at the end.
    """
    spark = store.spark
    names = Folder(store.spark, store.root).names()
    tables = {name: table for name in names if (table := store.table(name)).version}
    if not tables:
        raise FileNotFoundError(f"no store at {store.root}")
    current_reports = CurrentReports(store)
    if current_reports.is_built:
        current_reports.finish()

    apply_erasure = partial(
        _exclude_customers,
        ids=checkpoint_as_parquet(requests.select("customer_id").dropna().distinct()),
    )
    pii_table_names = {
        name
        for name, table in tables.items()
        if any(map(_find_customer_id_column, table.frames()))
    }
    run_concurrently(
        spark,
        [partial(tables[name].rewrite, apply_erasure) for name in pii_table_names],
    )

    rebuilders = {
        name: rebuild
        for name, rebuild in _get_summary_rebuilders(store).items()
        if name in tables
    }
    run_concurrently(spark, rebuilders.values())
    rebuilt_paths = [tables[name].path for name in rebuilders]
    if current_reports.is_built:
        current_reports.recompute(current_reports.changes.batch_id)
        rebuilt_paths += [
            table.path
            for table in (current_reports.changes, *current_reports.reports.values())
        ]

    processed_tables = {
        name: table
        for name, table in tables.items()
        if name in pii_table_names or table.path in rebuilt_paths
    }
    run_concurrently(
        spark,
        [
            partial(table.rewrite, lambda rows: rows)
            for table in processed_tables.values()
        ],
    )

    unhandled_folders = (
        set(names) - set(processed_tables) - _TABLES_WITHOUT_CUSTOMER_DATA
    )
    abandoned = (
        f"{name}/{folder}"
        for name, table in processed_tables.items()
        for folder in table.abandoned_folders()
    )
    unhandled_folders |= {
        folder
        for folder in abandoned
        if _find_customer_id_column(spark.read.parquet(f"{store.root}/{folder}"))
    }
    if unhandled_folders:
        raise IncompleteErasure(sorted(unhandled_folders))


def _find_customer_id_column(rows: DataFrame) -> str | None:
    """Return ``customer_id`` for sales and aggregates, ``id`` for customer rows (which also have ``city``), else None."""
    if "customer_id" in rows.columns:
        return "customer_id"
    return "id" if {"id", "city"} <= set(rows.columns) else None


def _exclude_customers(rows: DataFrame, ids: DataFrame) -> DataFrame:
    if (join_key := _find_customer_id_column(rows)) is None:
        return rows
    salt_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    return salted_join(
        rows, ids.toDF(join_key), [join_key], "left_anti", spread_by=salt_columns
    ).select(*rows.columns)


def _get_summary_rebuilders(store: Store) -> dict[str, Callable[[], None]]:
    """Map each summary table name to a function that rebuilds it from the collections."""
    sales = store.sales.read()
    customers = store.customers.read()

    def compute_top_customers() -> DataFrame:
        report = revenue.compute_customer_report(sales, CLEAN_RULES)
        return top_k(report, TOP_CUSTOMERS_LIMIT, revenue.revenue_order(report)).select(
            "position", *report.columns
        )

    def replace_table(name: str, rows: Callable[[], TableContent]) -> None:
        store.table(name).replace(rows())

    builders = {
        "product_analysis": lambda: revenue.product_report(sales),
        "city_analysis": lambda: revenue.city_report(sales, customers),
        "top_customers": compute_top_customers,
        "sales_summary": lambda: dashboard.sales_summary(
            revenue.compute_product_totals(sales), customers
        ),
        "daily_revenue": lambda: Partitioned.by_month(daily_revenue(sales), "day"),
        "buyer_sketches": lambda: buyer_sketches(sales, customers),
    }
    rebuilders = {
        name: partial(replace_table, name, build) for name, build in builders.items()
    }
    # Reports maintained by the inbox jobs must still support incremental refresh after the rebuild.
    if store.product_analysis.is_built:
        rebuilders["product_analysis"] = partial(
            refresh.build_product_report, store, sales
        )
    if store.city_analysis.is_built and store.city_analysis.batch_id is None:
        rebuilders["city_analysis"] = partial(
            refresh.build_city_report, store, sales, customers
        )
    return rebuilders
