"""Reconciliation reports that explain discrepancies between data sources and reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions import money
from tillbook.functions.text import empty_to_null
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_on
from tillbook.operators.ranking import ranking_order, with_position
from tillbook.quality.validation import is_valid_customer, is_valid_sale
from tillbook.reports.revenue import aggregate_revenue
from tillbook.session import run_concurrently
from tillbook.sources.delimited import parse_lines


def revenue_bridge(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile the dashboard total with the validated city report in six stages.

    'city_report' equals 'all_sales' minus 'invalid_sale', 'unknown_customer' and 'invalid_customer',
    plus 'repeated_customer', the join fan-out caused by duplicate customer ids.
    """
    # A valid sale always has a customer id, so all invalid sales can be grouped under the null key.
    buyer_totals = aggregate_revenue(
        sales.groupBy(F.when(is_valid_sale(), F.col("customer_id")).alias("buyer"))
    )
    match_counts = customers.groupBy(F.col("id").alias("buyer")).agg(
        F.count_if(is_valid_customer()).alias("valid_matches")
    )
    category_totals = (
        buyer_totals.join(match_counts, "buyer", "left")
        .groupBy(F.col("buyer").isNotNull().alias("is_valid"), "valid_matches")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            money.total("revenue").alias("revenue"),
        )
    )
    is_valid = F.col("is_valid")
    valid_matches = F.col("valid_matches")
    stage_multipliers = {
        "all_sales": F.lit(1),
        "invalid_sale": F.when(~is_valid, 1),
        "unknown_customer": F.when(is_valid & valid_matches.isNull(), 1),
        "invalid_customer": F.when(valid_matches == 0, 1),
        "repeated_customer": F.when(valid_matches > 1, valid_matches - 1),
        "city_report": valid_matches,
    }
    stages = F.array(
        *(
            F.struct(
                F.lit(stage).alias("stage"), multiplier.cast("long").alias("times")
            )
            for stage, multiplier in stage_multipliers.items()
        )
    )
    # Append an all-null row so that every stage appears even when there are no sales.
    return (
        union_by_name(
            [category_totals, sales.sparkSession.range(0, 1, numPartitions=1).select()]
        )
        .select("sale_count", "revenue", F.inline(stages))
        .groupBy("stage")
        .agg(
            money.null_to_zero(F.sum(F.col("sale_count") * F.col("times"))).alias(
                "sale_count"
            ),
            money.amount_or_zero(money.total(money.times("revenue", "times"))).alias(
                "revenue"
            ),
        )
    )


def reconcile_sales(csv_lines: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Compare the CSV files with the stored collection, returning row counts and a status per sale id.

    The status is 'same' when both contain the same set of distinct rows. CSV cannot distinguish empty
    strings from null, so empty strings are normalized to null on both sides.
    """
    csv_sales = parse_lines(csv_lines, schemas.SALE_FIELDS).filter(F.col("id") != "id")

    def normalize(df: DataFrame, in_csv: bool) -> DataFrame:
        string_cols = {
            name: empty_to_null(name)
            for name in ("id", "product", "date", "customer_id")
        }
        normalized = df.withColumns(
            {**string_cols, "price": money.finite_or_null("price")}
        )
        return normalized.select(
            *schemas.SALE_FIELDS.names, F.lit(in_csv).alias("in_csv")
        ).dropna(subset=["id"])

    row_counts = (
        union_by_name(
            [normalize(csv_sales, in_csv=True), normalize(stored_sales, in_csv=False)]
        )
        .groupBy(*schemas.SALE_FIELDS.names)
        .agg(
            F.count_if("in_csv").alias("in_csv"),
            F.count_if(~F.col("in_csv")).alias("in_store"),
        )
    )
    csv_count = F.sum("in_csv")
    store_count = F.sum("in_store")
    status = (
        F.when(store_count == 0, "csv_only")
        .when(csv_count == 0, "store_only")
        .when(F.min(F.least("in_csv", "in_store")) > 0, "same")
        .otherwise("different")
    )
    return row_counts.groupBy("id").agg(
        csv_count.alias("csv_count"),
        store_count.alias("store_count"),
        status.alias("status"),
    )


def compute_report_drift(stored_report: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare each product's sale count, revenue and rank in a stored report with the live values.

    The dashboard prefers the stored report regardless of age, so it can hide this drift.
    """

    def rank_products(totals: DataFrame, prefix: str) -> DataFrame:
        measures = totals.select(
            "product", "sale_count", money.amount_or_zero("revenue").alias("revenue")
        )
        ranked = with_position(measures, ranking_order("revenue", "product"))
        return ranked.toDF(
            "product", f"{prefix}_sales", f"{prefix}_revenue", f"{prefix}_position"
        )

    stored = stored_report.withColumnsRenamed(
        {"total_sales": "sale_count", "total_revenue": "revenue"}
    )
    live = aggregate_revenue(sales.groupBy("product"))
    live, stored = run_concurrently(
        sales.sparkSession,
        [
            partial(rank_products, live, "live"),
            partial(rank_products, stored, "stored"),
        ],
    )
    stored_sales = money.null_to_zero("stored_sales")
    is_current = stored_sales == F.col("live_sales")
    status = (
        F.when(stored_sales == 0, "missing")
        .when(is_current, "current")
        .otherwise("stale")
    )
    return join_on(live, stored, ["product"], "left", nulls_match=True).select(
        "product",
        stored_sales.alias("stored_sales"),
        "live_sales",
        money.amount_or_zero("stored_revenue").alias("stored_revenue"),
        "live_revenue",
        "stored_position",
        "live_position",
        status.alias("status"),
    )
