"""Row-level enrichment of sales with customer attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_total
from tillbook.operators.frames import union_with_label
from tillbook.operators.joins import salted_join
from tillbook.operators.ranking import top_k
from tillbook.scratch import checkpoint

_PREVIEW_SAMPLE_SIZE = 1000


def with_line_total(sales: DataFrame) -> DataFrame:
    """Add each sale's ``total_amount``. No discount or tax is applied."""
    return sales.withColumn("total_amount", line_total())


def join_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Join sales to customer documents on customer id, returning one row per match. Null ids never match."""
    sale_details = with_line_total(sales).select(
        F.col("oid").alias("sale_oid"),
        F.col("id").alias("sale_id"),
        "product",
        "date",
        "customer_id",
        "total_amount",
    )
    customer_details = customers.select(
        F.col("oid").alias("customer_oid"),
        F.col("id").alias("customer_id"),
        "name",
        "email",
        "city",
        "age",
    )
    joined = salted_join(
        sale_details,
        customer_details,
        ["customer_id"],
        spread_by=["sale_oid"],
        spread_right_by=["customer_oid"],
    )
    return joined.select(
        "sale_oid",
        "customer_oid",
        *sale_details.columns[1:],
        *customer_details.columns[2:]
    )


def preview(
    sales: DataFrame, customers: DataFrame, input_limit: int = 10, join_limit: int = 2
) -> DataFrame:
    """Return ``input_limit`` arbitrary rows of each input and ``join_limit`` joined rows, numbered per ``source``."""
    # A small sample of sales almost always yields enough matches; fall back to the full join only if it does not.
    joined = checkpoint(
        join_customers(sales.limit(_PREVIEW_SAMPLE_SIZE), customers).limit(join_limit)
    )
    if joined.count() < join_limit:
        joined = join_customers(sales, customers).limit(join_limit)
    sales_preview = sales.select(
        F.col("oid").alias("sale_oid"), "customer_id", "product"
    ).limit(input_limit)
    customers_preview = customers.select(
        F.col("oid").alias("customer_oid"), F.col("id").alias("customer_id"), "city"
    )
    previews = {
        "sales": top_k(sales_preview, input_limit, ["sale_oid"]),
        "customers": top_k(
            customers_preview.limit(input_limit), input_limit, ["customer_oid"]
        ),
        "joined": top_k(joined, join_limit, ["sale_oid", "customer_oid"]),
    }
    return union_with_label("source", previews).select(
        "source",
        "position",
        "sale_oid",
        "customer_oid",
        "customer_id",
        "product",
        "city",
    )
