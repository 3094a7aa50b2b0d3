"""Product returns, which validation filters out and the unvalidated reports silently net against sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money


def product_returns(sales: DataFrame) -> DataFrame:
    """Compute units sold and returned, gross revenue, refunds and ``return_rate`` per product.

    A return is a sale with a negative quantity. ``return_rate`` is based on units and is null if none were sold.
    Only rows with a product, a nonzero quantity and a finite positive price are included.
    """
    quantity = F.col("quantity")
    units_sold = F.greatest(quantity, F.lit(0))
    units_returned = F.greatest(-quantity.cast("long"), F.lit(0))
    eligible_sales = sales.filter(
        F.isnotnull("product") & (quantity != 0) & (money.finite_or_null("price") > 0)
    )
    totals = eligible_sales.groupBy("product").agg(
        F.sum(units_sold).alias("units_sold"),
        F.sum(units_returned).alias("units_returned"),
        money.sum_of_lines(units_sold).alias("gross_revenue"),
        money.sum_of_lines(units_returned).alias("refunds"),
        F.try_divide(F.sum(units_returned), F.sum(units_sold)).alias("return_rate"),
    )
    return money.with_amounts(totals)
