"""Weekly demand forecasts and price elasticity for each product."""

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.functions.money import null_to_zero
from tillbook.quality.validation import dated_sales, valid_sales
from tillbook.scratch import checkpoint

WEEKS_AHEAD = 4
MIN_SALES_FOR_FIT = 10

_HALF_LIVES = (2, 4, 8, 16, 32)
_LEVEL_WEEKS = 8
_WEEKS_PER_YEAR = 52
_EPSILON = 1e-9


def forecast_product_demand(
    sales: DataFrame, start_date: date, n_weeks: int = WEEKS_AHEAD
) -> DataFrame:
    """Return weekly ``forecast_units`` and ``actual_units`` per product for ``n_weeks`` from ``start_date``.

    Only products sold before ``start_date`` are included. The forecast is the shop's expected weekly
    units times the product's share. Shares have little seasonality, so they can be smoothed over a long
    history. The smoothing half-life is selected by backtesting on the ``n_weeks`` before ``start_date``.
    """
    week = F.floor(F.datediff("day", F.lit(start_date)) / 7).alias("week")
    weekly_sales = checkpoint(
        dated_sales(sales)
        .groupBy("product", week)
        .agg(F.sum("quantity").alias("units"))
    )
    # Small enough to broadcast: one row per calendar week, at most about half a million with four-digit years.
    shop_totals = checkpoint(
        weekly_sales.groupBy("week").agg(F.sum("units").alias("shop_units"))
    )
    by_product = weekly_sales.join(F.broadcast(shop_totals), "week").groupBy("product")

    last_year = shop_totals.filter(
        F.col("week").between(-_WEEKS_PER_YEAR - _LEVEL_WEEKS, -1)
    )
    shop_forecast = _forecast_total_units(
        dict(last_year.take(_WEEKS_PER_YEAR + _LEVEL_WEEKS)), n_weeks
    )
    forecast = (
        _smoothed_share(0, _select_best_half_life(by_product, n_weeks)) * shop_forecast
    )
    actual = F.array(
        *(
            null_to_zero(F.sum(F.when(F.col("week") == offset, F.col("units"))))
            for offset in range(n_weeks)
        )
    )
    return (
        by_product.agg(
            F.min("week").alias("first_week"),
            actual.alias("actual"),
            forecast.alias("forecast_units"),
        )
        .filter(F.col("first_week") < 0)
        .select(
            "product",
            F.posexplode("actual").alias("ahead", "actual_units"),
            "forecast_units",
        )
        .withColumn("week_start", F.date_add(F.lit(start_date), F.col("ahead") * 7))
        .select("product", "week_start", "actual_units", "forecast_units")
    )


def _smoothed_share(cutoff_week: int, half_life: int) -> Column:
    """Aggregate a product's exponentially weighted share since its first sale, including weeks with no sales."""
    week = F.col("week")
    decay = 0.5 ** (1 / half_life)
    weeks_ago = F.when(week < cutoff_week, cutoff_week - week)
    weighted_sum = F.sum(
        F.col("units") / F.col("shop_units") * F.pow(decay, weeks_ago - 1)
    )
    return null_to_zero(
        weighted_sum * (1 - decay) / (1 - F.pow(decay, F.max(weeks_ago)))
    )


def _select_best_half_life(by_product: GroupedData, n_weeks: int) -> int:
    holdout_share = F.when(
        F.col("week").between(-n_weeks, -1), F.col("units") / F.col("shop_units")
    )
    actual_share = null_to_zero(F.sum(holdout_share)) / n_weeks
    errors = {
        f"error_{half_life}": F.abs(_smoothed_share(-n_weeks, half_life) - actual_share)
        for half_life in _HALF_LIVES
    }
    product_errors = by_product.agg(
        *(error.alias(name) for name, error in errors.items())
    )
    total_errors = product_errors.agg(
        *(F.round(null_to_zero(F.sum(name)), 9) for name in errors)
    ).first()
    return min(zip(total_errors, _HALF_LIVES))[1]


def _forecast_total_units(units_by_week: Mapping[int, int], n_weeks: int) -> float:
    """Scale the recent weekly level by last year's seasonal change. Uses medians for robustness to outliers."""

    def median_units(first_week: int, count: int) -> float:
        return median(
            [
                units_by_week[week]
                for week in range(first_week, first_week + count)
                if week in units_by_week
            ]
            or [0]
        )

    level = median_units(-_LEVEL_WEEKS, _LEVEL_WEEKS)
    last_year_before = median_units(-_WEEKS_PER_YEAR - _LEVEL_WEEKS, _LEVEL_WEEKS)
    last_year_after = median_units(-_WEEKS_PER_YEAR, n_weeks)
    return float(
        level * last_year_after / last_year_before
        if last_year_before and last_year_after
        else level
    )


def estimate_price_elasticity(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) to each product's valid sales.

    The slope is the ``elasticity``. It is null if there are too few sales or only one distinct price.
    """
    log_quantity = F.log("quantity")
    log_price = F.log("price")
    sale_count = F.count("*")
    price_count = F.count_distinct("price")

    def clean_coefficient(coefficient: Column) -> Column:
        cleaned = F.when(F.abs(coefficient) < _EPSILON, 0.0).otherwise(coefficient)
        return F.when((sale_count >= MIN_SALES_FOR_FIT) & (price_count > 1), cleaned)

    return (
        valid_sales(sales)
        .groupBy("product")
        .agg(
            sale_count.alias("sale_count"),
            price_count.alias("price_count"),
            clean_coefficient(F.regr_slope(log_quantity, log_price)).alias(
                "elasticity"
            ),
            clean_coefficient(F.regr_intercept(log_quantity, log_price)).alias(
                "intercept"
            ),
        )
    )
