"""Buyer segmentation: ABC tiers by spend, and recency, frequency and monetary (RFM) scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.quantiles import get_values_at_ranks
from tillbook.operators.ranking import ranking_order, with_running_totals
from tillbook.quality.validation import dated_sales, valid_sales
from tillbook.schemas import MONEY
from tillbook.scratch import checkpoint

# A buyer qualifies for a tier if higher-ranked buyers account for less than this percentage of revenue.
TIER_A_PERCENT = 80
TIER_B_PERCENT = 95
RFM_SCORE_LEVELS = 5


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank buyers by spend, with their ``position``, ``cumulative_share`` of revenue and tier 'A', 'B' or 'C'."""
    totals = (
        valid_sales(sales)
        .groupBy("customer_id")
        .agg(money.sum_of_lines().alias("spend"))
    )
    totals = money.with_amounts(totals).withColumn("buyers", F.lit(1))
    ranked = with_running_totals(
        totals, ["spend", "buyers"], ranking_order("spend", "customer_id")
    )
    ranked = ranked.withColumn(
        "above", money.add_amounts("running_spend", money.negate("spend"))
    )

    def is_within_cutoff(percent: int) -> Column:
        return money.times("above", F.lit(100)) < money.times(
            "overall_spend", F.lit(percent)
        )

    tier = (
        F.when(is_within_cutoff(TIER_A_PERCENT), "A")
        .when(is_within_cutoff(TIER_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        F.col("spend").alias("customer_total"),
        F.col("running_buyers").alias("position"),
        money.ratio("running_spend", "overall_spend").alias("cumulative_share"),
        tier.alias("tier"),
    )


def buyer_activity(sales: DataFrame) -> DataFrame:
    """Return ``recency_days``, ``purchase_count`` and ``customer_total`` for each buyer.

    Recency is relative to the latest sale date across all buyers.
    """
    buyers = checkpoint(
        dated_sales(sales)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("day")).alias("last_day"),
            F.count("*").alias("purchase_count"),
            money.sum_of_lines().alias("customer_total"),
        )
        .transform(money.with_amounts)
    )
    [last_day] = buyers.agg(F.max("last_day")).first()
    recency_days = (F.lit(last_day) - F.col("last_day")).alias("recency_days")
    return buyers.select(
        "customer_id", recency_days, "purchase_count", "customer_total"
    )


def rfm_scores(sales: DataFrame, num_levels: int = RFM_SCORE_LEVELS) -> DataFrame:
    """Return ``buyer_activity`` with a score from 1 to ``num_levels`` for each metric.

    Scores reflect the fraction of buyers with a strictly worse value. A score increases by one for each
    exact quantile threshold exceeded, so no global ranking is needed. Equal values get equal scores.
    """
    activity = buyer_activity(sales)
    # Use the money type for all three metrics so they can be unpivoted into one column.
    metric_cols = {
        "recency_score": money.from_number(-F.col("recency_days")),
        "frequency_score": money.from_number(F.col("purchase_count")),
        "spend_score": F.col("customer_total"),
    }
    buyer_metrics = activity.withColumns(metric_cols)
    quantiles = get_values_at_ranks(
        buyer_metrics.unpivot([], list(metric_cols), "score", "merit"),
        ["score"],
        "merit",
        lambda n: {
            f"step_{level}": n * level / num_levels for level in range(1, num_levels)
        },
    )
    thresholds = {name: bounds for name, *bounds in quantiles.take(len(metric_cols))}

    def compute_score(name: str) -> Column:
        bounds = (
            F.struct(*map(F.lit, bound)).cast(MONEY)
            for bound in thresholds.get(name, ())
        )
        return sum(((F.col(name) > bound).cast("int") for bound in bounds), F.lit(1))

    return buyer_metrics.withColumns(
        {name: compute_score(name) for name in metric_cols}
    )
