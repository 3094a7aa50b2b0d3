"""Group customer ids into connected components based on shared emails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import amount_or_zero, total
from tillbook.operators.components import connected_components
from tillbook.operators.joins import salted_join
from tillbook.quality.integrity import get_distinct_customer_ids
from tillbook.reports.revenue import compute_buyer_totals
from tillbook.scratch import checkpoint


def build_email_edges(customers: DataFrame) -> DataFrame:
    """Build edges from each id to the minimum id with the same email, ignoring case and surrounding spaces.

    This yields the same components as linking all pairs, with one edge per document even for placeholder emails.
    """
    emails_df = customers.select(
        F.col("id").alias("node"), F.lower(F.trim("email")).alias("email"), "oid"
    )
    emails_df = emails_df.filter(F.col("node").isNotNull() & (F.col("email") != ""))
    shared_emails_df = (
        emails_df.groupBy("email")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("last"))
        .filter(F.col("neighbour") != F.col("last"))
    )
    return salted_join(
        emails_df, shared_emails_df, ["email"], spread_by=["oid"]
    ).select("node", "neighbour")


def link_customer_identities(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer id with its group's minimum id, size and total spend. Unlinked ids form singleton groups."""
    components_df = connected_components(
        build_email_edges(customers)
    ).withColumnRenamed("node", "customer_id")
    members_df = checkpoint(
        get_distinct_customer_ids(customers)
        .join(compute_buyer_totals(sales), "customer_id", "left")
        .join(components_df, "customer_id", "left")
        .select(
            F.col("customer_id").alias("id"),
            "component",
            amount_or_zero("revenue").alias("revenue"),
        )
    )
    groups_df = (
        members_df.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("id").alias("group_id"),
            F.count("*").alias("group_size"),
            total("revenue").alias("group_total"),
        )
    )
    linked_df = salted_join(
        members_df.filter(F.col("component").isNotNull()),
        groups_df,
        ["component"],
        spread_by=["id"],
    )
    unlinked_df = members_df.filter(F.col("component").isNull()).select(
        "id", "id", F.lit(1), "revenue"
    )
    return linked_df.select("id", "group_id", "group_size", "group_total").union(
        unlinked_df
    )
