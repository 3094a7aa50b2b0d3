"""Run the incremental jobs against a scratch store seeded from the collections in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.money import amount_or_zero, null_to_zero
from tillbook.incremental import appends, history, refresh, update, upserts
from tillbook.operators.frames import add_up, money_as_doubles, union_by_name
from tillbook.operators.joins import join_on
from tillbook.reports.revenue import aggregate_revenue
from tillbook.sources.dataset import read_collections, read_table
from tillbook.sources.store import scratch_store


def append_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales after appending the inbox and deduplicating retries; ``appended`` flags the new rows."""
    store = scratch_store(spark)
    store.sales.replace(read_table(spark, data_dir, "sale_docs"))
    existing = store.sales.read().withColumn("appended", F.lit(False))
    added = appends.append_new(store.sales, read_table(spark, data_dir, "sale_inbox"))
    return existing.unionByName(added.withColumn("appended", F.lit(True))).drop(
        "created_at"
    )


def append_customers_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of appending each inbox customer with a unique constraint on email."""
    store = scratch_store(spark)
    store.customers.replace(read_table(spark, data_dir, "customer_docs"))
    outcomes = appends.append_customers_unique(
        store, read_table(spark, data_dir, "customer_inbox")
    )
    return outcomes.select("oid", "id", "email", "outcome")


def backfill_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals after backfilling late-arriving sales, flagging the months that changed."""
    store = scratch_store(spark)
    appends.build_sales_by_month(store, read_table(spark, data_dir, "sale_docs"))
    added_counts = (
        appends.backfill_late_sales(store, read_table(spark, data_dir, "sale_inbox"))
        .groupBy("month")
        .count()
    )
    monthly_totals = aggregate_revenue(
        appends.sales_by_month(store).read().groupBy("month")
    )
    return money_as_doubles(
        monthly_totals.join(added_counts, "month", "left").select(
            "month",
            "sale_count",
            null_to_zero("count").alias("added_count"),
            F.isnotnull("count").alias("changed"),
            amount_or_zero("revenue").alias("revenue"),
        )
    )


def upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales collection after upserting new and corrected sales, with one current document per id."""
    store = scratch_store(spark)
    store.sales.replace(read_table(spark, data_dir, "sale_docs"))
    return upserts.upsert_sales(store, read_table(spark, data_dir, "sale_inbox")).drop(
        "created_at"
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current record per customer id after upserting the inbox; nulls never overwrite known values."""
    store = scratch_store(spark)
    upserts.build_current_customers(store, read_table(spark, data_dir, "customer_docs"))
    return upserts.upsert_customers(
        store, read_table(spark, data_dir, "customer_inbox")
    )


def customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer city history, apply the inbox and return the validity periods."""
    store = scratch_store(spark)
    history.build_city_history(store, read_table(spark, data_dir, "customer_docs"))
    history.extend_city_history(store, read_table(spark, data_dir, "customer_inbox"))
    return history.city_history(store).read()


def refresh_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product report after an incremental refresh, with the number of sales added per product."""
    store = scratch_store(spark)
    refresh.build_product_report(store, read_table(spark, data_dir, "sale_docs"))
    added_counts = (
        refresh.refresh_product_report(store, read_table(spark, data_dir, "sale_inbox"))
        .groupBy("product")
        .count()
    )
    report = join_on(
        store.product_analysis.read(),
        added_counts,
        ["product"],
        "left",
        nulls_match=True,
    )
    added_sales = null_to_zero("count").alias("added_sales")
    return money_as_doubles(
        report.select(
            "product",
            "total_sales",
            added_sales,
            "total_quantity",
            "avg_price",
            "total_revenue",
        )
    )


def refresh_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city report after an incremental refresh for new sales, new customers and city changes."""
    store = scratch_store(spark)
    refresh.build_city_report(store, *read_collections(spark, data_dir))
    refresh.refresh_city_report(
        store,
        read_table(spark, data_dir, "sale_inbox"),
        read_table(spark, data_dir, "customer_inbox"),
    )
    return money_as_doubles(
        store.city_analysis.read().select(*schemas.CITY_BUYERS_REPORT.names)
    )


def run_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports over the latest document per id, before and after sale corrections and city changes."""
    reports = update.CurrentReports(scratch_store(spark))
    reports.build(*read_collections(spark, data_dir))
    before = reports.read().toDF(
        "report", "name", "previous_sale_count", "previous_revenue"
    )
    reports.update(
        read_table(spark, data_dir, "sale_inbox"),
        read_table(spark, data_dir, "customer_inbox"),
    )
    return money_as_doubles(
        add_up(union_by_name([before, reports.read()]), "report", "name")
    ).fillna(0)
