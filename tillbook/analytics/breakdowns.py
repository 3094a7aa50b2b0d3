"""Valid sales aggregated by customer attributes.

Unlike in the city report, each sale joins to at most one customer document, so duplicate ids cause no fan-out.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.dates import format_month
from tillbook.operators.frames import union_by_name, sum_of
from tillbook.operators.joins import find_hot_keys, salt_bucket_count, salted_join
from tillbook.operators.ranking import (
    ranking_order,
    top_name_by_amount,
    top_k_per_group,
)
from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.operators.versions import get_latest_per_key
from tillbook.quality.validation import dated_sales, filter_valid_customers, valid_sales
from tillbook.reports.revenue import aggregate_revenue
from tillbook.scratch import checkpoint

PRODUCTS_PER_CITY = 5
AGE_BAND_YEARS = 10

_SALES_PER_CUBE_TASK = 2**17


def current_cities(customers: DataFrame) -> DataFrame:
    """Return the ``city`` from the latest document for each ``customer_id``."""
    latest = get_latest_per_key(customers.dropna(subset=["id"]), ["id"], ["city"])
    return latest.select(F.col("id").alias("customer_id"), "city")


def revenue_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales, units, revenue and exact distinct buyers for every subset of product, city and month.

    A distinct count in a cube would shuffle every sale eight times. Each buyer has one city, so four
    pre-aggregations per buyer are enough: by product, by month, by both and overall. Counting those rows
    gives the distinct buyers, with or without grouping by city.

    Aggregating an input split would use many times its size in memory, so sales are first repartitioned
    to bound partition size. Partitioning by buyer avoids another shuffle for the per-buyer totals. Sales
    with a hot ``customer_id`` are instead spread evenly across all partitions to avoid skew.
    """
    monthly = dated_sales(sales).withColumn("month", F.trunc("day", "month"))
    cities = current_cities(customers)
    num_partitions = max(
        get_shuffle_partitions(sales), math.ceil(sales.count() / _SALES_PER_CUBE_TASK)
    )
    is_hot = (
        salt_bucket_count(find_hot_keys(sales, ["customer_id"]), ["customer_id"]) > 1
    )
    # Co-partition both sides, or the join falls back to the session's shuffle partition count.
    non_hot_totals = _buyer_totals(
        *(
            df.repartition(num_partitions, "customer_id")
            for df in (monthly.filter(~is_hot), cities)
        )
    )
    # Safe to broadcast: there are at most four hot keys per shuffle partition, regardless of data size.
    hot_totals = _buyer_totals(
        monthly.filter(is_hot).repartition(num_partitions, "oid"),
        F.broadcast(cities.filter(is_hot)),
    )
    buyer_totals = union_by_name([non_hot_totals, hot_totals])

    group_cols = ["by_product", "by_month", "product", "month"]
    dimensions = ("product", "city", "month")
    sum_exprs = [
        sum_of(buyer_totals, name)
        for name in ("sale_count", "total_quantity", "revenue")
    ]
    cube = buyer_totals.groupingSets(
        [group_cols, [*group_cols, "city"]], *group_cols, "city"
    ).agg(
        (F.grouping("city") == 0).alias("by_city"),
        *sum_exprs,
        F.count("*").alias("unique_customers"),
    )
    return cube.withColumn("month", format_month("month")).select(
        "by_product",
        "by_city",
        "by_month",
        *dimensions,
        "sale_count",
        "total_quantity",
        "revenue",
        "unique_customers",
    )


def _buyer_totals(sales: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each buyer's ``city`` and totals by product, by month, by both and overall."""
    # Unlike grouping sets, explode preserves the partitioning known to the planner.
    grouping_flags = {
        f"by_{name}": F.explode(F.lit([False, True])) for name in ("product", "month")
    }
    dimension_cols = {
        name: F.when(F.col(f"by_{name}"), F.col(name)) for name in ("product", "month")
    }
    exploded = (
        sales.join(cities, "customer_id", "left")
        .withColumns(grouping_flags)
        .withColumns(dimension_cols)
    )
    total_quantity = F.sum("quantity").alias("total_quantity")
    return aggregate_revenue(
        exploded.groupBy("customer_id", "city", *grouping_flags, *dimension_cols),
        total_quantity,
    )


def top_products_per_city(
    sales: DataFrame, customers: DataFrame, k: int = PRODUCTS_PER_CITY
) -> DataFrame:
    """Return the top ``k`` products by revenue in each city, with their share of the city's revenue."""
    joined = salted_join(
        valid_sales(sales),
        current_cities(customers).dropna(),
        ["customer_id"],
        spread_by=["oid"],
    )
    product_totals = checkpoint(aggregate_revenue(joined.groupBy("city", "product")))
    top_k = top_k_per_group(
        product_totals, k, ["city"], ranking_order("revenue", "product")
    )
    city_totals = product_totals.groupBy("city").agg(
        money.total("revenue").alias("city_revenue")
    )
    city_share = money.ratio("revenue", "city_revenue").alias("city_share")
    return top_k.join(city_totals, "city").select(
        "city", "position", "product", "sale_count", "revenue", city_share
    )


def city_revenue_at_sale_time(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the city report using each buyer's city as of the sale date, or null if unknown.

    The as-of join unions both sides into one timeline per buyer and forward-fills the latest document.
    Both sides are first reduced to one row per buyer and day, so the date range bounds each window partition.
    """
    daily_totals = aggregate_revenue(dated_sales(sales).groupBy("customer_id", "day"))
    dated_documents = customers.withColumns(
        {"customer_id": F.col("id"), "day": F.col("created_at").cast("date")}
    )
    city_history = get_latest_per_key(
        dated_documents.dropna(subset=["id"]), ["customer_id", "day"], ["city"]
    )
    # Wrap the city in a struct so the forward fill skips sales rows but not documents with a null city.
    timeline = union_by_name(
        [
            daily_totals,
            city_history.select("customer_id", "day", F.struct("city").alias("home")),
        ]
    )
    as_of_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", F.isnull("home"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "city", F.last("home", ignorenulls=True).over(as_of_window)["city"]
        )
        .filter(F.isnull("home"))
        .groupBy("customer_id", "city")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            money.total("revenue").alias("revenue"),
        )
        .groupBy("city")
        .agg(
            F.sum("sale_count").alias("total_transactions"),
            money.total("revenue").alias("city_revenue"),
            F.count("*").alias("unique_customers"),
        )
    )


def age_band_revenue(
    sales: DataFrame, customers: DataFrame, band_years: int = AGE_BAND_YEARS
) -> DataFrame:
    """Return customer, buyer and sale counts, revenue and the top product per age band.

    Only customer ids whose latest document is valid are included.
    """
    customer_bands = checkpoint(
        filter_valid_customers(
            get_latest_per_key(customers, ["id"], ["city", "age"])
        ).select(
            F.col("id").alias("customer_id"),
            (F.col("age") - F.col("age") % band_years).alias("age_band"),
        )
    )
    joined = salted_join(
        valid_sales(sales), customer_bands, ["customer_id"], spread_by=["oid"]
    )
    grouping_sets = [["age_band", "product"], ["age_band", "customer_id"]]
    totals = aggregate_revenue(
        joined.groupingSets(grouping_sets, "age_band", "product", "customer_id")
    )
    # Valid sales have both a product and a customer_id, so the non-null key identifies the grouping set.
    product_revenue = F.when(F.isnotnull("product"), F.col("revenue"))
    return (
        union_by_name([totals, customer_bands.groupBy("age_band").count()])
        .groupBy("age_band")
        .agg(
            F.sum("count").alias("customer_count"),
            F.count("customer_id").alias("buyer_count"),
            money.null_to_zero(
                F.sum(F.when(F.isnotnull("product"), F.col("sale_count")))
            ).alias("sale_count"),
            money.amount_or_zero(money.total(product_revenue)).alias("revenue"),
            top_name_by_amount(product_revenue, "product").alias("top_product"),
        )
    )
