"""City report aggregated by normalized city name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.text import fold_spelling
from tillbook.operators.frames import with_columns_no_pushdown
from tillbook.operators.ranking import leader
from tillbook.reports.revenue import (
    compute_buyer_totals,
    city_measures,
    count_customer_cities,
)


def merge_city_spellings(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each city's most common spelling, transactions and revenue, ignoring case, accents and whitespace.

    Rows are pre-aggregated by exact spelling so that only distinct spellings need to be normalized.
    """
    spelling_totals_df = (
        count_customer_cities(customers.filter(F.col("city").isNotNull()))
        .join(compute_buyer_totals(sales), "customer_id", "left")
        .groupBy("city")
        .agg(F.sum("doc_count").alias("doc_count"), *city_measures())
    )
    return (
        with_columns_no_pushdown(spelling_totals_df, city_key=fold_spelling("city"))
        .filter(F.col("city_key") != "")
        .groupBy("city_key")
        .agg(
            leader("doc_count", "city").alias("city"),
            F.count("*").alias("spelling_count"),
            money.null_to_zero(F.sum("total_transactions")).alias("total_transactions"),
            money.amount_or_zero(money.total("city_revenue")).alias("city_revenue"),
        )
    )
