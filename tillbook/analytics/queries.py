"""Analytics queries over the collections in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    baskets,
    breakdowns,
    buyers,
    returns,
    sketches,
    trends,
    visits,
)
from tillbook.operators.frames import money_as_doubles
from tillbook.sources.dataset import read_collections, read_table
from tillbook.sources.store import scratch_store


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly product report with revenue share and month-over-month growth."""
    return money_as_doubles(
        trends.monthly_product_revenue(read_table(spark, data_dir, "sale_docs"))
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs with cumulative revenue, rolling revenue and rolling distinct buyers."""
    return money_as_doubles(
        trends.daily_revenue_trend(read_table(spark, data_dir, "sale_docs"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    return money_as_doubles(
        trends.cohort_retention(read_table(spark, data_dir, "sale_docs"))
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and distinct buyers by product, city and month, with all subtotals."""
    return money_as_doubles(breakdowns.revenue_cube(*read_collections(spark, data_dir)))


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each city."""
    return money_as_doubles(
        breakdowns.top_products_per_city(*read_collections(spark, data_dir))
    )


def city_revenue_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by each buyer's city as of the sale date."""
    return money_as_doubles(
        breakdowns.city_revenue_at_sale_time(*read_collections(spark, data_dir))
    )


def age_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and buyer counts, revenue and the top product per ten-year age band."""
    return money_as_doubles(
        breakdowns.age_band_revenue(*read_collections(spark, data_dir))
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by spend, with cumulative revenue share and ABC tier."""
    return money_as_doubles(
        buyers.revenue_concentration(read_table(spark, data_dir, "sale_docs"))
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return money_as_doubles(buyers.rfm_scores(read_table(spark, data_dir, "sale_docs")))


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's visits with basket size, basket value and days since the previous visit."""
    return money_as_doubles(
        visits.customer_visits(read_table(spark, data_dir, "sale_docs"))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought by the same customers, with their lift."""
    return baskets.products_bought_together(read_table(spark, data_dir, "sale_docs"))


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returned units and refunds with gross sales for each product."""
    return money_as_doubles(
        returns.product_returns(read_table(spark, data_dir, "sale_docs"))
    )


def approx_city_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct buyers per city from stored sketches."""
    table = scratch_store(spark).table("buyer_sketches")
    table.replace(sketches.buyer_sketches(*read_collections(spark, data_dir)))
    return sketches.estimate_buyers(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amounts for each product."""
    return sketches.amount_quantiles(read_table(spark, data_dir, "sale_docs"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products and customer ids that appear in more than 0.5% of sales, with approximate counts."""
    return sketches.heavy_hitters(
        read_table(spark, data_dir, "sale_docs"), ["product", "customer_id"]
    )
