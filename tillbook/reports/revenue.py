"""Product, customer and city revenue reports.

Sales are always pre-aggregated to one row per product or per buyer. Map-side partial aggregation
prevents skew from hot keys, such as a best-selling product or the walk-in customer account, and
customers are joined to the buyer totals rather than to individual sales.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.frames import union_with_label
from tillbook.operators.joins import join_on
from tillbook.operators.ranking import ranking_order
from tillbook.reports.rules import RAW_RULES, ReportRules
from tillbook.scratch import checkpoint

# Maps each report's key column (its first column) to its count and revenue columns.
_MAIN_COLUMNS = {
    "product": ("total_sales", "total_revenue"),
    "city": ("total_transactions", "city_revenue"),
    "customer_id": ("purchase_count", "customer_total"),
}


class Reports(NamedTuple):
    """The product, city and customer reports from a single run."""

    product: DataFrame
    city: DataFrame
    customer: DataFrame

    def stacked(self) -> DataFrame:
        """Union the reports under common column names, labeling each row with its source ``report``."""
        return union_with_label(
            "report",
            {name: with_common_names(df) for name, df in self._asdict().items()},
        )


def revenue_order(report: DataFrame) -> list[Column]:
    """Return the sort expressions that rank a product, city or customer report by revenue."""
    key_col = report.columns[0]
    _, revenue_col = _MAIN_COLUMNS[key_col]
    return ranking_order(revenue_col, key_col)


def with_common_names(report: DataFrame) -> DataFrame:
    """Rename a report's key, count and revenue columns to ``name``, ``sale_count`` and ``revenue``."""
    key_col = report.columns[0]
    count_col, revenue_col = _MAIN_COLUMNS[key_col]
    return report.withColumnsRenamed(
        {key_col: "name", count_col: "sale_count", revenue_col: "revenue"}
    )


def aggregate_revenue(
    grouped: GroupedData, *extra_aggs: Column, rules: ReportRules = RAW_RULES
) -> DataFrame:
    """Compute ``sale_count``, ``revenue`` and any extra aggregates for grouped sales."""
    measures = F.count_if(rules.counts_sale()).alias(
        "sale_count"
    ), money.sum_of_lines().alias("revenue")
    return money.with_amounts(grouped.agg(*measures, *extra_aggs))


def _product_measures() -> list[Column]:
    return [
        F.sum("quantity").alias("units"),
        money.sum_of_prices().alias("price_total"),
        F.count(money.finite_or_null("price")).alias("price_count"),
    ]


def compute_product_totals(
    sales: DataFrame, rules: ReportRules = RAW_RULES
) -> DataFrame:
    """Compute the per-product totals for the product report. The totals are additive across batches."""
    return aggregate_revenue(
        sales.filter(rules.admits_sale()).groupBy("product"),
        *_product_measures(),
        rules=rules
    )


def compute_buyer_totals(sales: DataFrame, rules: ReportRules = RAW_RULES) -> DataFrame:
    """Compute ``sale_count`` and ``revenue`` per ``customer_id``, including ids with no customer document."""
    return aggregate_revenue(
        sales.filter(rules.admits_sale()).groupBy("customer_id"), rules=rules
    )


def totals_in_one_pass(
    sales: DataFrame, rules: ReportRules = RAW_RULES
) -> tuple[DataFrame, DataFrame]:
    """Compute product totals and buyer totals with grouping sets, so the sales are scanned only once."""
    grouped = sales.filter(rules.admits_sale()).groupingSets(
        [["product"], ["customer_id"]], "product", "customer_id"
    )
    is_per_product = (F.grouping("product") == 0).alias("per_product")
    totals = checkpoint(
        aggregate_revenue(grouped, is_per_product, *_product_measures(), rules=rules)
    )
    product_totals = totals.filter("per_product").drop("per_product", "customer_id")
    return product_totals, totals.filter(~F.col("per_product")).select(
        "customer_id", "sale_count", "revenue"
    )


def product_report_from(
    product_totals: DataFrame, rules: ReportRules = RAW_RULES
) -> DataFrame:
    """Build the product report from ``compute_product_totals`` output. The mean price weights each sale equally."""
    return product_totals.withColumn(
        "avg_price", money.mean("price_total", "price_count")
    ).select(
        "product",
        F.col("sale_count").alias("total_sales"),
        rules.show_sum("units").alias("total_quantity"),
        rules.show_price("avg_price").alias("avg_price"),
        rules.show_revenue("revenue").alias("total_revenue"),
    )


def build_customer_report(
    buyer_totals: DataFrame, rules: ReportRules = RAW_RULES
) -> DataFrame:
    """Build the customer report from ``compute_buyer_totals`` output."""
    return buyer_totals.select(
        "customer_id",
        F.col("sale_count").alias("purchase_count"),
        rules.show_revenue("revenue").alias("customer_total"),
    )


def count_customer_cities(
    customers: DataFrame, rules: ReportRules = RAW_RULES
) -> DataFrame:
    """Count customer documents (``doc_count``) per ``customer_id`` and ``city``."""
    included_customers = customers.filter(rules.admits_customer())
    return included_customers.groupBy(F.col("id").alias("customer_id"), "city").agg(
        F.count("*").alias("doc_count")
    )


def city_measures() -> list[Column]:
    """``total_transactions`` and ``city_revenue`` over buyers joined to homes: a sale counts once per document."""
    return [
        F.sum(F.col("sale_count") * F.col("doc_count")).alias("total_transactions"),
        money.total(money.times("revenue", "doc_count")).alias("city_revenue"),
    ]


def build_city_report(
    buyer_totals: DataFrame, customer_cities: DataFrame, rules: ReportRules = RAW_RULES
) -> DataFrame:
    """Build the city report from ``compute_buyer_totals`` and ``count_customer_cities`` output.

    The join yields one row per buyer and city, so a plain count gives the number of distinct buyers.
    """
    joined = join_on(
        buyer_totals, customer_cities, ["customer_id"], nulls_match=rules.null_ids_match
    )
    report = joined.groupBy("city").agg(
        *city_measures(), F.count("customer_id").alias("unique_customers")
    )
    return report.withColumn("city_revenue", rules.show_revenue("city_revenue"))


def product_report(sales: DataFrame, rules: ReportRules = RAW_RULES) -> DataFrame:
    """Compute sale count, units, mean price and revenue per product, including sales to unknown customers."""
    return product_report_from(compute_product_totals(sales, rules), rules)


def compute_customer_report(
    sales: DataFrame, rules: ReportRules = RAW_RULES
) -> DataFrame:
    """Compute purchase count and spend per customer id in the sales, including ids with no customer document."""
    return build_customer_report(compute_buyer_totals(sales, rules), rules)


def city_report(
    sales: DataFrame, customers: DataFrame, rules: ReportRules = RAW_RULES
) -> DataFrame:
    """Compute transaction count, revenue and distinct buyer count per city.

    Sales to unknown customers are dropped. With duplicate customer ids, a sale counts once per matching document.
    """
    return build_city_report(
        compute_buyer_totals(sales, rules),
        count_customer_cities(customers, rules),
        rules,
    )


def compute_all_reports(
    sales: DataFrame, customers: DataFrame, rules: ReportRules = RAW_RULES
) -> Reports:
    """Compute all three reports in a single pass over the sales."""
    return build_reports(
        *totals_in_one_pass(sales, rules),
        count_customer_cities(customers, rules),
        rules
    )


def build_reports(
    product_totals: DataFrame,
    buyer_totals: DataFrame,
    customer_cities: DataFrame,
    rules: ReportRules = RAW_RULES,
) -> Reports:
    """Build all three reports from ``totals_in_one_pass`` and ``count_customer_cities`` output."""
    return Reports(
        product=product_report_from(product_totals, rules),
        city=build_city_report(buyer_totals, customer_cities, rules),
        customer=build_customer_report(buyer_totals, rules),
    )
