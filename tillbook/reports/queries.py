"""Report queries over the collections in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import nesting
from tillbook.operators.frames import money_as_doubles
from tillbook.reports import dashboard, enrichment, leaders, revenue
from tillbook.reports.rules import CLEAN_RULES, RAW_RULES, SERVED_RULES
from tillbook.sources.dataset import read_collections, read_table


def product_summary_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded product report for all sales."""
    return money_as_doubles(
        revenue.product_report(read_table(spark, data_dir, "sale_docs"), RAW_RULES)
    )


def product_summary_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded product report for valid sales."""
    return money_as_doubles(
        revenue.product_report(read_table(spark, data_dir, "sale_docs"), CLEAN_RULES)
    )


def city_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, revenue and distinct buyer count per city for all sales and customers."""
    return money_as_doubles(
        revenue.city_report(*read_collections(spark, data_dir), RAW_RULES)
    )


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per city for valid sales and customers."""
    return money_as_doubles(
        revenue.city_report(*read_collections(spark, data_dir), CLEAN_RULES).drop(
            "unique_customers"
        )
    )


def customer_totals_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase count and spend per customer id for all sales."""
    return money_as_doubles(
        revenue.compute_customer_report(
            read_table(spark, data_dir, "sale_docs"), RAW_RULES
        )
    )


def customer_totals_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase count and spend per customer id for valid sales."""
    return money_as_doubles(
        revenue.compute_customer_report(
            read_table(spark, data_dir, "sale_docs"), CLEAN_RULES
        )
    )


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: sale count, customer count, total revenue and top product."""
    sales, customers = read_collections(spark, data_dir)
    totals = revenue.aggregate_revenue(sales.groupBy("product"))
    return money_as_doubles(dashboard.sales_summary(totals, customers))


def live_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's on-demand product report, rounded to cents and ranked by revenue."""
    report = revenue.product_report(
        read_table(spark, data_dir, "sale_docs"), SERVED_RULES
    )
    return money_as_doubles(dashboard.rank_by_revenue(report))


def live_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's on-demand city report, rounded to cents and ranked by revenue."""
    report = revenue.city_report(*read_collections(spark, data_dir), SERVED_RULES)
    return money_as_doubles(dashboard.rank_by_revenue(report.drop("unique_customers")))


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two dashboard panels from live data: the top five products and all cities."""
    sales, customers = read_collections(spark, data_dir)
    products = revenue.product_report(sales, SERVED_RULES)
    cities = revenue.city_report(sales, customers, SERVED_RULES)
    return dashboard.build_display_tables(products, cities)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each of the three rule sets."""
    sales = read_table(spark, data_dir, "sale_docs")
    return money_as_doubles(
        leaders.top_products(sales, {CLEAN_RULES: 5, RAW_RULES: 5, SERVED_RULES: 5})
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by revenue with validation and the top twenty without."""
    return money_as_doubles(
        leaders.top_cities(
            *read_collections(spark, data_dir), {CLEAN_RULES: 10, RAW_RULES: 20}
        )
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by spend, with and without validation."""
    return money_as_doubles(
        leaders.top_customers(
            read_table(spark, data_dir, "sale_docs"), {CLEAN_RULES: 5, RAW_RULES: 5}
        )
    )


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with their line total and the attributes of each matching customer document."""
    return enrichment.join_customers(*read_collections(spark, data_dir))


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with a summary of its array of matching customer documents, which may be empty."""

    def summarize_matches(customers: Column) -> dict[str, Column]:
        return {
            "match_count": F.size(customers),
            "customer_oids": F.array_join(customers["oid"].cast("array<string>"), ","),
            "first_city": F.get(customers, 0)["city"],
        }

    nested = nesting.lookup(
        *read_collections(spark, data_dir),
        "customer_id",
        "id",
        "customers",
        summarize_matches
    )
    return nested.select(
        F.col("oid").alias("sale_oid"),
        "customer_id",
        "match_count",
        "customer_oids",
        "first_city",
    )


def unwind_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sale's matching customer documents into one row per match."""
    sales, customers = read_collections(spark, data_dir)
    exploded = nesting.lookup_and_unwind(
        sales,
        customers.select("oid", "id", "city", "age"),
        local_key="customer_id",
        foreign_key="id",
        name="customer",
    )
    return exploded.select(
        F.col("oid").alias("sale_oid"),
        "position",
        "customer_id",
        F.col("customer.oid").alias("customer_oid"),
        "customer.city",
        "customer.age",
    )


def preview_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of ten sales, ten customers and two joined rows."""
    return enrichment.preview(*read_collections(spark, data_dir))
