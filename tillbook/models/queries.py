"""Run the ML models on the sales in a data directory. The default cutoffs hold out the last quarter of 2024."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import demand, recommendations, repeat_purchase, segments
from tillbook.sources.dataset import read_table

QUARTER_START = date(2024, 10, 1)
FIRST_FORECAST_MONDAY = date(2024, 9, 30)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, purchase count and spend."""
    return segments.segment_customers(read_table(spark, data_dir, "sale_docs"))


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Return each customer's repeat purchase probability and actual outcome for the quarter from ``cutoff``."""
    return repeat_purchase.predict_repeat_purchase(
        read_table(spark, data_dir, "sale_docs"), cutoff
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Recommend five products to each customer as of ``cutoff``."""
    return recommendations.recommend_products(
        read_table(spark, data_dir, "sale_docs"), cutoff
    )


def forecast_product_demand(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_FORECAST_MONDAY
) -> DataFrame:
    """Return forecast and actual units sold per product for the four weeks from ``cutoff``."""
    return demand.forecast_product_demand(
        read_table(spark, data_dir, "sale_docs"), cutoff
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each product."""
    return demand.estimate_price_elasticity(read_table(spark, data_dir, "sale_docs"))
