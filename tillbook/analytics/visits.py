"""Sessionization of individual sale lines into shopping visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.quality.validation import valid_sales
from tillbook.reports.revenue import aggregate_revenue

SESSION_GAP = timedelta(minutes=30)


def customer_visits(
    sales: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each visit's number, start ``day``, sale count, distinct products, total and days since the prior visit.

    A valid sale starts a new visit if it occurs more than ``session_gap`` after the customer's previous one.
    No such gap fits within a time bucket of that length, so sales are first aggregated into buckets. The time
    range then bounds the rows one task processes per customer, even for a hot key like the counter account.
    """
    seconds = (F.col("created_at") - F.lit("0001-01-01").cast("timestamp_ntz")).cast(
        "long"
    )
    bucketed_sales = valid_sales(sales).withColumn(
        "slot", F.floor(seconds / int(session_gap.total_seconds()))
    )

    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_visit = F.col("first") - F.lag("last").over(customer_window) <= session_gap
    visit_buckets = (
        bucketed_sales.groupBy("customer_id", "slot")
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
        .withColumn("opens", F.when(is_same_visit, 0).otherwise(1))
        .select(
            "customer_id",
            "slot",
            "first",
            F.sum("opens").over(customer_window).alias("visit_no"),
        )
    )
    visits = (
        aggregate_revenue(bucketed_sales.groupBy("customer_id", "slot", "product"))
        .join(visit_buckets, ["customer_id", "slot"])
        .groupBy("customer_id", "visit_no")
        .agg(
            F.min("first").cast("date").alias("day"),
            F.sum("sale_count").alias("sale_count"),
            F.count_distinct("product").alias("product_count"),
            money.total("revenue").alias("basket_total"),
        )
    )
    previous_day = F.lag("day").over(
        Window.partitionBy("customer_id").orderBy("visit_no")
    )
    return visits.withColumn("days_since_previous", F.datediff("day", previous_day))
