"""Referential integrity and duplicate id checks for sales and customers, including their impact on the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.joins import salted_join
from tillbook.operators.versions import version_struct
from tillbook.reports.revenue import compute_buyer_totals, aggregate_revenue
from tillbook.schemas import SALE_FIELDS
from tillbook.scratch import checkpoint_as_parquet


def get_distinct_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids as ``customer_id``."""
    return customers.select(F.col("id").alias("customer_id")).dropna().distinct()


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales per null or unknown customer id. The product report includes them; the city report does not."""
    orphans = salted_join(
        sales,
        get_distinct_customer_ids(customers),
        ["customer_id"],
        "left_anti",
        spread_by=["oid"],
    )
    totals = aggregate_revenue(
        orphans.groupBy("customer_id"),
        F.count_distinct("product").alias("product_count"),
    )
    return totals.select("customer_id", "sale_count", "product_count", "revenue")


def customers_without_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the latest details and first-seen date of each customer id with no sales."""
    latest_customers = (
        customers.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max(version_struct("name", "email", "city", "age")).alias("latest"),
            F.min("created_at").cast("date").alias("known_since"),
        )
    )
    buyer_ids = sales.select(F.col("customer_id").alias("id")).distinct()
    return latest_customers.join(buyer_ids, "id", "left_anti").select(
        "id", "latest.name", "latest.email", "latest.city", "latest.age", "known_since"
    )


def repeated_customer_ids(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Find duplicate customer ids and the extra transactions and revenue they add to the city report."""
    duplicate_ids = (
        customers.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("doc_count"),
            F.count_distinct("city").alias("city_count"),
        )
        .filter(F.col("doc_count") > 1)
    )
    extra_doc_count = F.col("doc_count") - 1
    return duplicate_ids.join(
        compute_buyer_totals(sales).withColumnRenamed("customer_id", "id"), "id", "left"
    ).select(
        "id",
        "doc_count",
        "city_count",
        money.null_to_zero("sale_count").alias("sale_count"),
        (money.null_to_zero("sale_count") * extra_doc_count).alias(
            "extra_transactions"
        ),
        money.amount_or_zero(money.times("revenue", extra_doc_count)).alias(
            "extra_revenue"
        ),
    )


def repeated_sale_ids(sales: DataFrame) -> DataFrame:
    """Find duplicate sale ids and the revenue that the reports count in excess of the latest document's.

    ``variant_count`` is 1 if the sale was only resent, and greater than 1 if it was corrected.
    """
    duplicate_ids = checkpoint_as_parquet(
        sales.groupBy("id").count().dropna().filter(F.col("count") > 1).select("id")
    )
    duplicate_sales = salted_join(
        sales, duplicate_ids, ["id"], "left_semi", spread_by=["oid"]
    )
    variants = aggregate_revenue(
        duplicate_sales.groupBy(*SALE_FIELDS.names),
        F.max(version_struct()).alias("stamp"),
    )
    totals = variants.groupBy("id").agg(
        F.sum("sale_count").alias("doc_count"),
        F.count("*").alias("variant_count"),
        money.total("revenue").alias("revenue"),
        F.max(F.struct("stamp", "sale_count", "revenue")).alias("latest"),
    )
    totals = totals.withColumn(
        "latest_line",
        money.amount_or_zero(money.mean("latest.revenue", "latest.sale_count")),
    )
    extra_revenue = money.amount_or_zero(
        money.add_amounts("revenue", money.negate("latest_line"))
    ).alias("extra_revenue")
    return totals.select(
        "id",
        "doc_count",
        "variant_count",
        F.col("latest.stamp.oid").alias("latest_oid"),
        extra_revenue,
    )
