"""Market basket analysis of products bought by the same customers."""

from pyspark.sql import DataFrame

from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.quality.validation import valid_sales
from tillbook.scratch import checkpoint

MIN_COMMON_BUYERS = 3


def products_bought_together(
    sales: DataFrame, min_buyers: int = MIN_COMMON_BUYERS
) -> DataFrame:
    """Return product pairs with at least ``min_buyers`` common buyers, regardless of purchase date.

    ``lift`` is the ratio of observed common buyers to the number expected if purchases were independent.
    """
    purchases = checkpoint(
        valid_sales(sales).select("customer_id", "product").distinct()
    )
    pairs = find_frequent_pairs(purchases.toDF("owner", "item"), min_buyers)
    return pairs.toDF(
        "product_a", "product_b", "common_buyers", "buyers_a", "buyers_b", "lift"
    )
