"""Monthly completeness metrics that measure the impact of malformed dates and late-arriving sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.dates import (
    UNKNOWN_MONTH,
    format_month,
    parse_day,
    parse_day_lenient,
)
from tillbook.quality.validation import dated_sales, valid_sales
from tillbook.reports.revenue import aggregate_revenue

# Days after the end of a month at which its completeness is measured.
CLOSING_DELAYS = (0, 7, 30)


def undated_revenue(sales: DataFrame) -> DataFrame:
    """Split each month's valid sales into those included in time-series reports and those with malformed dates.

    Dates that ``parse_day_lenient`` also fails to parse are grouped under the month 'unknown'.
    """
    # Date strings have low cardinality, so aggregate first and parse each once rather than once per sale.
    totals_by_date = aggregate_revenue(valid_sales(sales).groupBy("date"))
    has_valid_date = parse_day().isNotNull()

    def build_measures(prefix: str, condition: Column) -> list[Column]:
        return [
            money.null_to_zero(F.sum(F.when(condition, F.col("sale_count")))).alias(
                f"{prefix}_sales"
            ),
            money.amount_or_zero(
                money.total(F.when(condition, F.col("revenue")))
            ).alias(f"{prefix}_revenue"),
        ]

    month = F.coalesce(format_month(parse_day_lenient()), F.lit(UNKNOWN_MONTH)).alias(
        "month"
    )
    return totals_by_date.groupBy(month).agg(
        *build_measures("dated", has_valid_date),
        *build_measures("missed", ~has_valid_date),
    )


def revenue_arrival_delay(sales: DataFrame) -> DataFrame:
    """Compute the share of each month's revenue recorded within each of ``CLOSING_DELAYS`` days of month end.

    Use this to decide how long to wait before closing a month. ``days_until_complete`` is the number
    of days after month end until all of that month's sales were recorded.
    """
    delay = F.greatest(
        F.datediff(F.col("created_at").cast("date"), F.last_day("day")), F.lit(0)
    )
    grouped = dated_sales(sales).groupBy(
        F.last_day("day").alias("month_end"), delay.alias("delay")
    )

    def compute_share_within(days: int) -> Column:
        recorded_revenue = money.amount_or_zero(
            money.total(F.when(F.col("delay") <= days, F.col("revenue")))
        )
        return money.ratio(recorded_revenue, money.total("revenue")).alias(
            f"share_after_{days}d"
        )

    return (
        aggregate_revenue(grouped)
        .groupBy(format_month("month_end").alias("month"))
        .agg(
            F.sum("sale_count").alias("sale_count"),
            money.total("revenue").alias("revenue"),
            *map(compute_share_within, CLOSING_DELAYS),
            F.max("delay").alias("days_until_complete"),
        )
    )
