"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_or_unknown
from tillbook.functions.money import line_total
from tillbook.quality.validation import valid_sales
from tillbook.reports.revenue import count_customer_cities

ALL_MONTHS = "all"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_THRESHOLD = 0.005

# 2**13 registers: at most 8 KB per sketch and a standard error of about 1.2%.
_HLL_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_SKETCH_MERGE_BUCKETS = 256


def buyer_sketches(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per city and month: the exact ``total_transactions`` and a HyperLogLog sketch of the ``buyers``."""
    monthly_counts = sales.groupBy(
        "customer_id", month_or_unknown().alias("month")
    ).count()
    return (
        monthly_counts.join(count_customer_cities(customers), "customer_id")
        .groupBy("city", "month")
        .agg(
            F.sum(F.col("count") * F.col("doc_count")).alias("total_transactions"),
            # Hash the id because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_BITS).alias("buyers"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate ``approx_buyers`` per ``buyer_sketches`` row, and merge each city's sketches into month 'all'."""
    all_time = sketches.groupBy("city").agg(
        F.lit(ALL_MONTHS).alias("month"),
        F.sum("total_transactions").alias("total_transactions"),
        F.hll_union_agg("buyers").alias("buyers"),
    )
    return (
        sketches.unionByName(all_time)
        .withColumn("approx_buyers", F.hll_sketch_estimate("buyers"))
        .drop("buyers")
    )


def amount_quantiles(sales: DataFrame) -> DataFrame:
    """Count valid sales and estimate the median, 90th and 99th percentile amounts per product."""
    estimates = F.percentile_approx(
        line_total(), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    sale_count = F.count("*").alias("sale_count")
    per_product = (
        valid_sales(sales)
        .groupBy("product")
        .agg(sale_count, estimates.alias("amounts"))
    )
    return per_product.withColumns(
        {name: F.col("amounts")[i] for i, name in enumerate(QUANTILES)}
    ).drop("amounts")


def heavy_hitters(
    df: DataFrame, fields: Sequence[str], threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return each string field's non-null values with relative frequency above ``threshold``, with ``approx_count``.

    Frequent-items sketches are built in one pass and merged in two stages so that no single task merges them all.
    Counts are never underestimated, and are overestimated by at most ``threshold / 10`` of the row count. No heavy
    hitter is missed, and no value with a frequency below ``0.9 * threshold`` is reported.
    """
    max_tracked = F.lit(round(30 / threshold))
    k = F.lit(round(2 / threshold))
    partial_sketches = df.groupBy(
        (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("lane")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.call_function("approx_top_k_accumulate", F.col(field), max_tracked).alias(
                field
            )
            for field in fields
        ),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        partial_sketches.unpivot("row_count", list(fields), "field", "sketch")
        .groupBy("field")
        .agg(F.sum("row_count").alias("row_count"), merged_sketch.alias("sketch"))
        .select(
            "field",
            "row_count",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), k)),
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") > F.col("row_count") * threshold)
        )
        .select(
            "field", F.col("item").alias("value"), F.col("count").alias("approx_count")
        )
    )
