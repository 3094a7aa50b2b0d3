"""CLI commands that run a single batch job or query."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import catalog
from tillbook.operators.frames import money_as_doubles
from tillbook.plans import (
    all_jobs,
    clean_reports,
    erasure,
    loading,
    raw_reports,
    serving,
    source_reports,
    transfer,
)
from tillbook.plans.workspace import Workspace
from tillbook.quality.reconciliation import compute_report_drift
from tillbook.quality.status import verify_load
from tillbook.reports.dashboard import build_display_tables
from tillbook.reports.revenue import revenue_order
from tillbook.sources.dataset import read_table
from tillbook.sources.delimited import read_lines
from tillbook.sources.json_arrays import read_json_files
from tillbook.sources.outside import Location, conform_to_store_schema, read_collection
from tillbook.sources.store import Store

_EMPTY_COLLECTION = "the sales or the customers have no documents"


def run_all(spark: SparkSession, input_dir: str, workspace_dir: str) -> None:
    """Import the collections, land the CSV files, run both report jobs and check every output."""
    csv_dfs = (
        read_lines(spark, f"{input_dir}/{name}.csv") for name in ("sales", "customers")
    )
    _show(
        all_jobs.run(
            Workspace(spark, workspace_dir), read_json_files(spark, input_dir), *csv_dfs
        )
    )


def run_clean_reports(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: str | None
) -> None:
    """Validate the CSV files and write the product, city and top-customer reports."""
    clean_reports.run(spark, input_dir, output_dir, run_id=run_id)
    _show_top_rows(clean_reports.read(spark, output_dir), cities=10)


def run_raw_reports(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    run_id: str | None,
    source: Location,
) -> None:
    """Write unvalidated product, city and customer reports from the store or an external source."""
    store = Store(spark, store_dir)
    collections = (
        _read_source_collections(store, source, *store.collections)
        if source.options
        else _read_required_collections(store).values()
    )
    raw_reports.run(*collections, store, output_dir, run_id=run_id)
    _show_top_rows(raw_reports.read(spark, output_dir), cities=20)


def run_source_reports(spark: SparkSession, source: Location, target: Location) -> None:
    """Write the three unvalidated reports from any Spark data source to any sink, bypassing the store."""
    source_reports.run(spark, source, target)
    _show_top_rows(source_reports.read(spark, target), cities=20)


def erase(spark: SparkSession, tables_dir: str, store_dir: str) -> None:
    """Erase the customers listed in erasure_requests from every stored table, including older versions."""
    erasure.erase_customers(
        Store(spark, store_dir), read_table(spark, tables_dir, "erasure_requests")
    )


def init_store(
    spark: SparkSession, input_dir: str, store_dir: str, defaults_dir: str | None
) -> None:
    """Create the store from JSON files or fallback documents, deduplicating customers by email."""
    defaults = read_json_files(spark, defaults_dir) if defaults_dir else None
    load_result = loading.initialise_store(
        Store(spark, store_dir), read_json_files(spark, input_dir), defaults
    )
    if not loading.is_load_ok(load_result):
        raise RuntimeError(_EMPTY_COLLECTION)


def import_files(
    spark: SparkSession, input_dir: str, store_dir: str, unique_emails: bool
) -> None:
    """Overwrite both collections with documents from JSON array files."""
    loading.import_collections(
        Store(spark, store_dir),
        read_json_files(spark, input_dir),
        unique_emails=unique_emails,
    )


def load(
    spark: SparkSession, store_dir: str, collection: str, source: Location
) -> None:
    """Overwrite a collection with documents from any Spark data source, such as a database connector."""
    store = Store(spark, store_dir)
    store.collections[collection].replace(
        *_read_source_collections(store, source, collection)
    )


def save(
    spark: SparkSession, store_dir: str, table: str, target: Location, mode: str
) -> None:
    """Write a stored table, such as product_analysis, to any Spark data source."""
    df = money_as_doubles(Store(spark, store_dir).table(table).read())
    df.write.format(target.format).options(**target.options_for(table)).mode(
        mode
    ).save()


def export(spark: SparkSession, store_dir: str, data_dir: str) -> None:
    """Export both collections as JSON array files."""
    transfer.export_collections(
        spark, _read_required_collections(Store(spark, store_dir)), data_dir
    )


def stage_csv(spark: SparkSession, store_dir: str, data_dir: str) -> None:
    """Write both collections as CSV input for clean-reports."""
    transfer.stage_csv(
        spark, _read_required_collections(Store(spark, store_dir)), data_dir
    )


def verify(spark: SparkSession, store_dir: str) -> None:
    """Show document counts for both collections and fail if either is empty."""
    store = Store(spark, store_dir)
    counts_df = verify_load(store.sales.read(), store.customers.read())
    _show(counts_df)
    if not counts_df.first().load_ok:
        raise RuntimeError(_EMPTY_COLLECTION)


def status(spark: SparkSession, workspace_dir: str) -> None:
    """Show which inputs, output directories and stored reports contain data."""
    Workspace(spark, workspace_dir).availability().show(truncate=False, vertical=True)


def drift(spark: SparkSession, store_dir: str) -> None:
    """Show the top products for which the stored report is stale relative to current sales."""
    store = Store(spark, store_dir)
    drift_df = compute_report_drift(store.product_analysis.read(), store.sales.read())
    _show(drift_df.filter(drift_df.status != "current").orderBy("live_position"))


def refresh_dashboard(spark: SparkSession, workspace_dir: str, live: bool) -> None:
    """Write the dashboard's summary, product and city records as JSON."""
    workspace = Workspace(spark, workspace_dir)
    serving.refresh_dashboard(
        workspace, workspace.store.sales.read(), workspace.store.customers.read(), live
    )


def show_panels(spark: SparkSession, workspace_dir: str) -> None:
    """Show the top rows and data sources of the dashboard's product and city tables."""
    workspace = Workspace(spark, workspace_dir)
    sales = workspace.store.sales.read()
    customers = workspace.store.customers.read()
    product_report = serving.resolve_product_report(workspace, sales)
    city_report = serving.resolve_city_report(workspace, sales, customers)
    print(f"products: {product_report.source}, cities: {city_report.source}")
    _show(build_display_tables(product_report.rows, city_report.rows))


def list_queries(spark: SparkSession) -> None:
    """List the predefined queries."""
    for name, query in catalog.queries().items():
        print(f"{name:32}{query.__doc__}")


def run_query(
    spark: SparkSession, name: str, tables_dir: str, output_dir: str | None
) -> None:
    """Run a predefined query against a directory of Parquet tables."""
    result_df = catalog.queries()[name](spark, tables_dir)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=40)


def _read_source_collections(
    store: Store, source: Location, *names: str
) -> list[DataFrame]:
    return [
        conform_to_store_schema(
            read_collection(store.spark, source, name), store.collections[name].schema
        )
        for name in names
    ]


def _read_required_collections(store: Store) -> dict[str, DataFrame]:
    """Read both collections. Raise if neither exists, since that usually indicates a mistyped path."""
    if not any(table.version for table in store.collections.values()):
        raise FileNotFoundError(f"no store at {store.root}")
    return {name: table.read() for name, table in store.collections.items()}


def _show_top_rows(reports: dict[str, DataFrame], cities: int) -> None:
    for report in reports.values():
        _show(
            report.orderBy(*revenue_order(report)).limit(
                cities if "city" in report.columns else 5
            )
        )


def _show(df: DataFrame) -> None:
    money_as_doubles(df).show(truncate=60)
