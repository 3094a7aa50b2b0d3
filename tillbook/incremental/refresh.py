"""Incrementally refresh the stored product and city reports without rescanning historical sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.frames import add_up, union_by_name, union_with_label
from tillbook.operators.versions import merge_by_key, get_new_documents, version_struct
from tillbook.reports.revenue import (
    compute_buyer_totals,
    product_report_from,
    compute_product_totals,
)
from tillbook.scratch import checkpoint
from tillbook.sources.store import Partitioned, PartitionPatch, Store

_DOCUMENT_KEY = ("collection", "oid")


def build_product_report(store: Store, sales: DataFrame) -> None:
    """Write the product report for all ``sales``, with running totals as state for later refreshes."""
    totals = checkpoint(compute_product_totals(sales))
    store.product_analysis.rebuild(
        product_report_from(totals), absorbed=sales.select("oid"), state=totals
    )


def refresh_product_report(store: Store, inbox: DataFrame) -> DataFrame:
    """Add the inbox's new sales to the stored product report, and return those sales."""
    table = store.product_analysis
    new_sales = checkpoint(get_new_documents(inbox, table.ledger()))
    if not new_sales.isEmpty():
        totals = merge_by_key(
            table.state(), compute_product_totals(new_sales), ["product"], add_up
        )
        table.advance(
            product_report_from(totals), absorbed=new_sales.select("oid"), state=totals
        )
    return new_sales


def build_city_report(store: Store, sales: DataFrame, customers: DataFrame) -> None:
    """Write the city report, attributing all of a buyer's sales to the city in their latest document.

    Its state is one *account* row per customer id, including orphan ids, with its totals and latest city.
    """
    accounts = checkpoint(_merge_accounts(_account_entries(sales, customers)))
    processed_keys = union_with_label(
        "collection",
        {"sales": sales.select("oid"), "customers": customers.select("oid")},
    )
    state = Partitioned.by_hash(accounts, "customer_id")
    store.city_analysis.rebuild(
        _aggregate_by_city(_city_contributions(accounts)), processed_keys, state
    )


def refresh_city_report(
    store: Store, sale_inbox: DataFrame, customer_inbox: DataFrame
) -> None:
    """Apply new sales, new customers and city changes to the stored city report.

    Each affected account is subtracted from its old city and added to its new one, so a city change
    reattributes earlier sales and a new customer picks up their previously unmatched sales.
    """
    table = store.city_analysis
    inbox = union_with_label(
        "collection", {"sales": sale_inbox, "customers": customer_inbox}
    )
    new_docs = checkpoint(get_new_documents(inbox, table.ledger(), _DOCUMENT_KEY))
    if new_docs.isEmpty():
        return
    entries = _account_entries(
        *(
            new_docs.filter(F.col("collection") == name)
            for name in ("sales", "customers")
        )
    )
    customer_id = F.when(
        F.col("collection") == "sales", F.col("customer_id")
    ).otherwise(F.col("id"))
    affected_ids = new_docs.select(customer_id.alias("customer_id")).distinct()
    accounts, partitions = table.touched_by(affected_ids, "state")
    before = checkpoint(accounts.join(affected_ids, "customer_id", "left_semi"))
    after = checkpoint(_merge_accounts(union_by_name([before, entries])))
    table.advance(
        _aggregate_by_city(
            union_by_name(
                [
                    table.read(),
                    _city_contributions(before, sign=-1),
                    _city_contributions(after),
                ]
            )
        ),
        absorbed=new_docs.select(*_DOCUMENT_KEY),
        state=PartitionPatch(
            accounts.join(affected_ids, "customer_id", "left_anti").unionByName(after),
            partitions,
        ),
    )


def _account_entries(sales: DataFrame, customers: DataFrame) -> DataFrame:
    customer_cities = customers.select(
        F.col("id").alias("customer_id"), version_struct("city").alias("home")
    )
    return union_by_name([compute_buyer_totals(sales), customer_cities]).dropna(
        subset=["customer_id"]
    )


def _merge_accounts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("customer_id").agg(
        F.sum("sale_count").alias("sale_count"),
        money.total("revenue").alias("revenue"),
        F.max("home").alias("home"),
    )


def _city_contributions(accounts: DataFrame, sign: int = 1) -> DataFrame:
    """Return the city contribution of each account with both a customer and sales; ``sign=-1`` negates it."""
    revenue = F.col("revenue")
    return accounts.dropna(subset=["home", "sale_count"]).select(
        "home.city",
        (F.col("sale_count") * sign).alias("total_transactions"),
        (revenue if sign > 0 else money.negate(revenue)).alias("city_revenue"),
        F.lit(sign).alias("unique_customers"),
        F.when(revenue.isNotNull(), sign).otherwise(0).alias("paying_customers"),
    )


def _aggregate_by_city(contributions: DataFrame) -> DataFrame:
    # Counting buyers with non-null revenue distinguishes zero from null revenue after such a buyer leaves a city.
    city_totals = add_up(contributions).filter(F.col("unique_customers") > 0)
    return city_totals.withColumn(
        "city_revenue", F.when(F.col("paying_customers") > 0, F.col("city_revenue"))
    )
