"""Repeat purchase prediction using logistic regression on each customer's visit history."""

import math
from datetime import date, timedelta
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.quality.validation import dated_sales
from tillbook.scratch import checkpoint

QUARTER_DAYS = 92
_MEMORY_DAYS = 90
# Smoothing term added to a customer's active span, so a single visit does not imply a daily visit rate.
_SPAN_PRIOR_DAYS = 60


def predict_repeat_purchase(
    sales: DataFrame, cutoff: date, horizon_days: int = QUARTER_DAYS
) -> DataFrame:
    """Predict each existing customer's ``probability`` of a purchase in the ``horizon_days`` from ``cutoff``.

    The model is trained on a label window ending at ``cutoff``, then scores customers with sales before that date.
    The window is one horizon or a third of the history, whichever is shorter, and the odds are rescaled from its
    length to the horizon's. ``bought_again`` is the actual outcome and is not used for training or scoring.
    """
    dated_df, day = dated_sales(sales), F.col("day")
    label_days = max(
        1, _estimate_history_days(dated_df, cutoff, at_most=3 * horizon_days) // 3
    )
    label_start = cutoff - timedelta(label_days)

    def has_purchase_within(start: date, days: int) -> Column:
        return F.bool_or((day >= start) & (day < start + timedelta(days)))

    customers = checkpoint(
        dated_df.groupBy("customer_id", "day")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(day < cutoff, F.col("count"))).alias("purchase_count"),
            F.min(_days_before(cutoff)).alias("recency_days"),
            has_purchase_within(cutoff, horizon_days).alias("bought_again"),
            _visit_features(cutoff).alias("habits"),
            _visit_features(label_start).alias("earlier_habits"),
            has_purchase_within(label_start, label_days).alias("came_back"),
        )
        .dropna(subset=["purchase_count"])
    )
    train_df = customers.filter(F.col("earlier_habits")[0].isNotNull()).select(
        array_to_vector("earlier_habits").alias("features"),
        F.col("came_back").cast("double").alias("label"),
    )
    log_odds = _fit_log_odds(train_df, F.col("habits")) + math.log(
        horizon_days / label_days
    )
    probability = F.round(1 / (1 + F.exp(-log_odds)), 9)
    return customers.select(
        "customer_id",
        "purchase_count",
        "recency_days",
        "bought_again",
        probability.alias("probability"),
    )


def _estimate_history_days(dated_df: DataFrame, cutoff: date, at_most: int) -> int:
    """Return the lookback in days that covers 95% of sales, capped at ``at_most``. Collects one count per day."""
    days_ago = F.least(_days_before(cutoff), F.lit(at_most))
    daily_counts = sorted(
        dated_df.filter(F.col("day") < cutoff).groupBy(days_ago).count().collect()
    )
    cumulative = list(accumulate(count for _, count in daily_counts))
    return next(
        (
            days
            for (days, _), covered in zip(daily_counts, cumulative)
            if covered >= 0.95 * cumulative[-1]
        ),
        0,
    )


def _days_before(as_of: date) -> Column:
    return F.when(F.col("day") < as_of, F.datediff(F.lit(as_of), "day"))


def _visit_features(as_of: date) -> Column:
    """Aggregate a customer's visit days before ``as_of`` into features. With no visits, all but the count are null."""
    days_ago = _days_before(as_of)
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    visit_count = F.count(days_ago)
    missed_visits = recency * visit_count / (tenure - recency + _SPAN_PRIOR_DAYS)
    decayed_visits = F.sum(F.exp(-days_ago / _MEMORY_DAYS))
    log_features = map(
        F.log1p, [recency, tenure, visit_count, missed_visits, decayed_visits]
    )
    return F.array(*log_features, recency / 365)


def _fit_log_odds(train_df: DataFrame, features: Column) -> Column:
    total, positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        # Fall back to the smoothed base rate when the training set is empty or has only one class.
        return F.lit(math.log((positives + 1) / (total - positives + 1)))
    # Iteratively reweighted least squares converges in a few passes, whereas a gradient method needs dozens.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(train_df)
    # Round the coefficients because their last digits depend on the order in which task results were summed.
    terms = (
        features[i] * round(float(weight), 6)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, round(model.intercept, 6))
