"""Dashboard outputs: KPIs, two display tables and their underlying JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions import money
from tillbook.functions.json_values import json_record
from tillbook.operators.frames import money_as_doubles, union_by_name, union_with_label
from tillbook.operators.ranking import top_name_by_amount, top_k, with_position
from tillbook.reports.revenue import revenue_order

TOP_PRODUCTS_LIMIT = 5
NO_TOP_PRODUCT = "N/A"


def rank_by_revenue(report: DataFrame) -> DataFrame:
    """Rank all rows of a report by revenue, adding the rank as ``position``."""
    return with_position(report, revenue_order(report))


def compute_kpis(totals: DataFrame) -> DataFrame:
    """Return one row with the sale count, customer count, total revenue and top product, even for empty input.

    ``totals`` contains one row per product (``product``, ``sale_count``, unrounded ``revenue``) and rows
    with only a ``customer_count``.
    """
    total_sales = F.sum("sale_count")
    product_revenue = F.when(F.col("sale_count") > 0, money.amount_or_zero("revenue"))
    return totals.agg(
        money.null_to_zero(total_sales).alias("total_sales"),
        money.null_to_zero(F.sum("customer_count")).alias("total_customers"),
        money.amount_or_zero(money.total("revenue")).alias("total_revenue"),
        F.when(total_sales > 0, top_name_by_amount(product_revenue, "product"))
        .otherwise(NO_TOP_PRODUCT)
        .alias("top_product_name"),
    ).withColumn("total_revenue", money.round_money("total_revenue"))


def sales_summary(product_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the KPIs from product totals. All customer documents are counted, even those without purchases."""
    return compute_kpis(
        union_by_name(
            [product_totals, customers.agg(F.count("*").alias("customer_count"))]
        )
    )


def build_display_tables(products: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the rows of the top-products and all-cities panels, with revenue formatted in euros."""

    def build_panel(
        df: DataFrame, label_col: str, count_col: str, revenue_col: str
    ) -> DataFrame:
        formatted = df.select(
            "position", label_col, count_col, money.format_money(revenue_col)
        )
        return formatted.toDF("position", "label", "sale_count", "revenue_text")

    top_products = top_k(products, TOP_PRODUCTS_LIMIT, revenue_order(products))
    return union_with_label(
        "panel",
        {
            "products": build_panel(
                top_products, "product", "total_sales", "total_revenue"
            ),
            "cities": build_panel(
                rank_by_revenue(cities), "city", "total_transactions", "city_revenue"
            ),
        },
    )


def build_summary_records(summary: DataFrame) -> DataFrame:
    """Serialize the KPIs as one JSON record, with the top product as a nested object."""
    top_product = F.struct(F.col("top_product_name").alias("name")).alias("top_product")
    payload = json_record(
        "total_sales", "total_customers", "total_revenue", top_product
    )
    summary_with_position = summary.withColumn("position", F.lit(1))
    return _build_records(
        summary_with_position,
        payload,
        "top_product_name",
        "total_sales",
        "total_revenue",
    )


def build_product_records(products: DataFrame) -> DataFrame:
    """Serialize the product report as JSON records, ranked by revenue."""
    payload = json_record(*schemas.PRODUCT_REPORT.names)
    return _build_records(
        rank_by_revenue(products), payload, "product", "total_sales", "total_revenue"
    )


def build_city_records(cities: DataFrame) -> DataFrame:
    """Serialize the city report as JSON records, ranked by revenue."""
    payload = json_record(*schemas.CITY_REPORT.names)
    return _build_records(
        rank_by_revenue(cities), payload, "city", "total_transactions", "city_revenue"
    )


def _build_records(
    df: DataFrame, payload: Column, label_col: str, count_col: str, revenue_col: str
) -> DataFrame:
    """Select each payload with its main measures, so records can be checked without parsing the JSON."""
    records = money_as_doubles(df).select(
        "position", payload, label_col, count_col, revenue_col
    )
    return records.toDF("position", "payload", "label", "sale_count", "revenue")
