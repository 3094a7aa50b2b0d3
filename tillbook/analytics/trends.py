"""Revenue trends over time, computed from valid sales with a valid date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.dates import format_month
from tillbook.operators.frames import add_up
from tillbook.operators.ranking import with_running_totals
from tillbook.quality.validation import dated_sales
from tillbook.reports.revenue import aggregate_revenue
from tillbook.scratch import checkpoint

REVENUE_WINDOW_DAYS = 7
BUYER_WINDOW_DAYS = 30


def monthly_product_revenue(sales: DataFrame) -> DataFrame:
    """Return the monthly product report with each product's revenue share and month-over-month growth."""
    grouped = dated_sales(sales).groupBy(
        "product", F.trunc("day", "month").alias("month")
    )
    product_totals = checkpoint(
        aggregate_revenue(grouped, F.sum("quantity").alias("units"))
    )
    # Safe to broadcast: one row per calendar month, so at most 120,000 rows with four-digit years.
    month_totals = F.broadcast(
        product_totals.groupBy("month").agg(
            money.total("revenue").alias("month_revenue")
        )
    )
    product_window = Window.partitionBy("product").orderBy("month")
    is_consecutive = F.lag("month").over(product_window) == F.add_months("month", -1)
    return product_totals.join(month_totals, "month").select(
        "product",
        format_month("month").alias("month"),
        F.col("sale_count").alias("total_sales"),
        F.col("units").alias("total_quantity"),
        F.col("revenue").alias("total_revenue"),
        money.ratio("revenue", "month_revenue").alias("month_share"),
        F.when(
            is_consecutive,
            money.ratio("revenue", F.lag("revenue").over(product_window)),
        ).alias("growth_factor"),
    )


def daily_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return daily sales, revenue and buyers, with cumulative revenue, 7-day revenue and exact 30-day distinct buyers.

    Only aggregates are replicated across rolling windows, never individual sales. The distinct buyer count is
    a running total of deltas: +1 on the day a buyer makes a purchase, and -1 either 30 days later or on their
    next purchase day, whichever comes first.
    """
    buyer_days = aggregate_revenue(dated_sales(sales).groupBy("customer_id", "day"))
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    interval_end = F.least(
        next_purchase_day, F.date_add("day", BUYER_WINDOW_DAYS)
    ).alias("leaves_on")
    active_intervals = buyer_days.select(
        "day", interval_end, "sale_count", "revenue", F.lit(1).alias("buyers")
    )

    def build_delta(day: Column, **metrics: Column) -> Column:
        names = ("sale_count", "revenue", "buyers", "span_revenue", "span_buyers")
        return F.struct(
            day.alias("day"),
            *(metrics.get(name, F.lit(None)).alias(name) for name in names),
        )

    revenue = F.col("revenue")
    buyers = F.col("buyers")
    deltas = F.array(
        build_delta(
            F.col("day"),
            sale_count=F.col("sale_count"),
            revenue=revenue,
            buyers=buyers,
            span_buyers=buyers,
        ),
        build_delta(F.col("leaves_on"), span_buyers=-buyers),
        *(
            build_delta(F.date_add("day", offset), span_revenue=revenue)
            for offset in range(REVENUE_WINDOW_DAYS)
        ),
    )
    daily_totals = add_up(
        add_up(active_intervals, "day", "leaves_on").select(F.inline(deltas))
    )
    daily_totals = with_running_totals(
        daily_totals, ["revenue", "span_buyers"], order=["day"]
    )
    return daily_totals.filter(F.col("sale_count") > 0).select(
        "day",
        "sale_count",
        "revenue",
        "buyers",
        "running_revenue",
        F.col("span_revenue").alias(f"revenue_{REVENUE_WINDOW_DAYS}d"),
        F.col("running_span_buyers").alias(f"buyers_{BUYER_WINDOW_DAYS}d"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active buyers, retention and revenue by first-purchase month and months since that month.

    Both windows run over monthly aggregates, so the number of months bounds each window partition.
    """
    buyer_months = aggregate_revenue(
        dated_sales(sales).groupBy(
            "customer_id", F.trunc("day", "month").alias("month")
        )
    )
    cohort_totals = (
        buyer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            money.total("revenue").alias("revenue"),
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    return cohort_totals.select(
        format_month("cohort").alias("cohort"),
        months_since.alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )
