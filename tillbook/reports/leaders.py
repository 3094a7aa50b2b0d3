"""Top-N products, cities and customers for multiple rule sets, computed in a single pass over the sales."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.ranking import ranking_order, top_k_per_group
from tillbook.quality.validation import is_valid_sale
from tillbook.reports.revenue import city_measures
from tillbook.reports.rules import ReportRules

# Number of top rows to return per rule set. Results identify the rule set in a ``profile`` column.
RankLimits = Mapping[ReportRules, int]


def top_products(sales: DataFrame, limits: RankLimits) -> DataFrame:
    """Return the top products by revenue for each rule set."""
    totals = _compute_totals_per_profile(sales, "product", limits)
    return _rank_per_profile(
        totals.toDF("product", "profile", "total_sales", "total_revenue"), limits
    )


def top_customers(sales: DataFrame, limits: RankLimits) -> DataFrame:
    """Return the top customer ids by spend for each rule set, including ids with no customer document."""
    totals = _compute_totals_per_profile(sales, "customer_id", limits)
    return _rank_per_profile(
        totals.toDF("customer_id", "profile", "purchase_count", "customer_total"),
        limits,
    )


def top_cities(sales: DataFrame, customers: DataFrame, limits: RankLimits) -> DataFrame:
    """Return the top cities by revenue for each rule set."""
    customer_cities = _aggregate_per_profile(
        customers.groupBy("id", "city"),
        limits,
        lambda rules: [F.count_if(rules.admits_customer()).alias("doc_count")],
    )
    allows_null_id = F.col("profile").isin(
        [rules.name for rules in limits if rules.null_ids_match]
    )
    customer_cities = customer_cities.filter(
        (F.col("doc_count") > 0) & (F.col("id").isNotNull() | allows_null_id)
    )
    buyer_totals = _compute_totals_per_profile(
        sales, "customer_id", limits
    ).withColumnRenamed("profile", "buyer_profile")
    ids_match = F.col("customer_id").eqNullSafe(F.col("id"))
    joined = buyer_totals.join(
        customer_cities, ids_match & (F.col("buyer_profile") == F.col("profile"))
    )
    return _rank_per_profile(
        joined.groupBy("city", "profile").agg(*city_measures()), limits
    )


def _aggregate_per_profile(
    grouped: GroupedData,
    profiles: Collection[ReportRules],
    build_measures: Callable[[ReportRules], list[Column]],
) -> DataFrame:
    """Aggregate in one pass to a row per group and rule set. Rule sets with the same ``validate`` share aggregates."""
    rules_by_validate = {rules.validate: rules for rules in profiles}
    aggregated = grouped.agg(
        *(
            F.struct(*build_measures(rules)).alias(rules.name)
            for rules in rules_by_validate.values()
        )
    )
    profile_structs = (
        F.struct(
            F.lit(rules.name).alias("profile"),
            f"{rules_by_validate[rules.validate].name}.*",
        )
        for rules in profiles
    )
    return aggregated.select("*", F.inline(F.array(*profile_structs))).drop(
        *(rules.name for rules in profiles)
    )


def _compute_totals_per_profile(
    sales: DataFrame, key_col: str, profiles: Collection[ReportRules]
) -> DataFrame:
    def build_measures(rules: ReportRules) -> list[Column]:
        is_included = rules.admits_sale()
        return [
            F.count_if(is_included).alias("admitted"),
            F.count_if(is_included & rules.counts_sale()).alias("sale_count"),
            money.sum_of_lines(
                "valid_quantity" if rules.validate else "quantity"
            ).alias("revenue"),
        ]

    grouped = sales.withColumn(
        "valid_quantity", F.when(is_valid_sale(), F.col("quantity"))
    ).groupBy(key_col)
    totals = money.with_amounts(
        _aggregate_per_profile(grouped, profiles, build_measures)
    )
    return totals.filter(F.col("admitted") > 0).drop("admitted")


def _rank_per_profile(totals: DataFrame, limits: RankLimits) -> DataFrame:
    """Rank (key, profile, count, revenue) rows by each rule set's reported revenue and apply its limit."""
    key_col, _, count_col, revenue_col = totals.columns

    def resolve_by_profile(get_value: Callable[[ReportRules], Column | int]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("profile") == rules.name, get_value(rules))
                for rules in limits
            )
        )

    formatted = totals.withColumn(
        revenue_col, resolve_by_profile(lambda rules: rules.show_revenue(revenue_col))
    )
    ranked = top_k_per_group(
        formatted,
        max(limits.values()),
        ["profile"],
        ranking_order(revenue_col, key_col),
    )
    top_rows = ranked.filter(F.col("position") <= resolve_by_profile(limits.get))
    return top_rows.select("profile", "position", key_col, count_col, revenue_col)
