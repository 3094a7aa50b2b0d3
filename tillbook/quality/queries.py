"""Run validation and data quality audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.frames import money_as_doubles, union_with_label
from tillbook.operators.versions import enforce_unique
from tillbook.quality import (
    integrity,
    profiling,
    reconciliation,
    status,
    timeliness,
    validation,
)
from tillbook.sources.dataset import read_collections, read_table, read_table_or_empty
from tillbook.sources.store import scratch_store


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid sales with their totals, quarantine invalid ones with a reject reason, and return both."""
    flagged_df = validation.validate_sales(read_table(spark, data_dir, "sale_docs"))
    written_df = validation.quarantine(
        flagged_df, F.isnull("reject_reason"), scratch_store(spark), "screened_sales"
    )
    return written_df.drop("created_at")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid customers, quarantine invalid ones with a reject reason, and return both."""
    flagged_df = validation.validate_customers(
        read_table(spark, data_dir, "customer_docs")
    )
    written_df = validation.quarantine(
        flagged_df,
        F.isnull("reject_reason"),
        scratch_store(spark),
        "screened_customers",
    )
    return written_df.drop("created_at")


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and customers before and after validation."""
    return validation.compute_validation_counts(*read_collections(spark, data_dir))


def enforce_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept the earliest customer document per email, and write accepted and rejected documents separately."""
    flagged_df = enforce_unique(read_table(spark, data_dir, "customer_docs"), "email")
    written_df = validation.quarantine(
        flagged_df, F.col("accepted"), scratch_store(spark), "customers_by_email"
    )
    return written_df.select(
        "oid", "id", "email", "accepted", F.col("holder.oid").alias("holder_oid")
    )


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in both collections; the check passes only if neither is empty."""
    return status.verify_load(
        read_table_or_empty(spark, data_dir, "sale_docs"),
        read_table_or_empty(spark, data_dir, "customer_docs"),
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and ranges for every field in both collections."""
    sales, customers = read_collections(spark, data_dir)
    profiles = {
        "sales": profiling.profile_fields(sales, schemas.SALE_FIELDS),
        "customers": profiling.profile_fields(customers, schemas.CUSTOMER_FIELDS),
    }
    return union_with_label("collection", profiles)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid sales whose price is far from their product's median."""
    return profiling.find_price_outliers(read_table(spark, data_dir, "sale_docs"))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, product count and revenue for each customer id with no matching customer."""
    return money_as_doubles(integrity.orphan_sales(*read_collections(spark, data_dir)))


def customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who are counted in the summary but have no sales."""
    return integrity.customers_without_sales(*read_collections(spark, data_dir))


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids and measure how much they inflate the city report."""
    return money_as_doubles(
        integrity.repeated_customer_ids(*read_collections(spark, data_dir))
    )


def repeated_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent or corrected sales and the resulting double-counted revenue."""
    return money_as_doubles(
        integrity.repeated_sale_ids(read_table(spark, data_dir, "sale_docs"))
    )


def undated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid revenue missing from monthly totals because of malformed dates, grouped by likely month."""
    return money_as_doubles(
        timeliness.undated_revenue(read_table(spark, data_dir, "sale_docs"))
    )


def revenue_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's revenue was recorded by month end, a week later and a month later."""
    return money_as_doubles(
        timeliness.revenue_arrival_delay(read_table(spark, data_dir, "sale_docs"))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the validated city report's revenue with the dashboard total, step by step."""
    return money_as_doubles(
        reconciliation.revenue_bridge(*read_collections(spark, data_dir))
    )


def reconcile_csv_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV sales with the sales collection by id, since the two report jobs read different copies."""
    return reconciliation.reconcile_sales(
        read_table(spark, data_dir, "sales_csv"),
        read_table(spark, data_dir, "sale_docs"),
    )
