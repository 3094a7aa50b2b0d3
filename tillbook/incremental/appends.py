"""Append documents to a collection without modifying existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_or_unknown
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import salted_join
from tillbook.operators.versions import get_new_documents, version_struct
from tillbook.scratch import checkpoint
from tillbook.sources.store import Store, Table


def append_new(table: Table, inbox: DataFrame) -> DataFrame:
    """Append and return the deduplicated inbox documents whose ``oid`` is not yet stored."""
    new_docs = checkpoint(
        _repartition_for_table(table, get_new_documents(inbox, table.read()))
    )
    if not new_docs.isEmpty():
        table.append(new_docs)
    return new_docs


def append_customers_unique(store: Store, inbox: DataFrame) -> DataFrame:
    """Append customers with a unique constraint on email, treating null emails as equal.

    Returns each distinct inbox document with its ``outcome``: 'already_stored', 'email_taken' (by a
    stored customer), 'email_repeated' (from an earlier inbox document) or 'inserted'. Rejected documents
    are written to the ``customers_refused`` table.
    """
    stored = store.customers.read()
    incoming = checkpoint(
        inbox.dropDuplicates(["oid"]).join(
            stored.select("oid", F.lit(True).alias("is_stored")), "oid", "left"
        )
    )
    stored_emails = stored.select("email", F.lit(True).alias("is_taken"))
    incoming_emails = incoming.filter(F.isnull("is_stored")).select(
        "email", version_struct().alias("claim")
    )
    emails = (
        union_by_name([stored_emails, incoming_emails])
        .groupBy("email")
        .agg(
            F.bool_or("is_taken").alias("is_taken"), F.min("claim").alias("first_claim")
        )
    )
    outcome = (
        F.when(F.col("is_stored"), "already_stored")
        .when(F.col("is_taken"), "email_taken")
        .when(F.col("first_claim.oid") != F.col("oid"), "email_repeated")
        .otherwise("inserted")
    )
    classified = salted_join(
        incoming, emails, ["email"], "left", spread_by=["oid"], nulls_match=True
    )
    classified = checkpoint(classified.select(*inbox.columns, outcome.alias("outcome")))

    # Write rejected rows first so that a restart between the two writes produces the same outcomes.
    is_inserted = F.col("outcome") == "inserted"
    append_new(
        store.table("customers_refused", classified.schema),
        classified.filter(~is_inserted),
    )
    if not classified.filter(is_inserted).isEmpty():
        store.customers.append(classified.filter(is_inserted).drop("outcome"))
    return classified


def sales_by_month(store: Store) -> Table:
    """Return the table of full sale documents, partitioned by month of sale."""
    return store.table("sales_by_month", partition_by=["month"])


def build_sales_by_month(store: Store, sales: DataFrame) -> None:
    """Write all sales partitioned by month; those without a parseable date go to the 'unknown' partition."""
    table = sales_by_month(store)
    table.replace(
        _repartition_for_table(table, sales.withColumn("month", month_or_unknown()))
    )


def backfill_late_sales(store: Store, inbox: DataFrame) -> DataFrame:
    """Append new sales to their month partitions and return them. Existing files are not rewritten."""
    return append_new(
        sales_by_month(store), inbox.withColumn("month", month_or_unknown())
    )


def _repartition_for_table(table: Table, documents: DataFrame) -> DataFrame:
    """Repartition by range so small table partitions get one file and large ones split evenly across tasks."""
    return (
        documents.repartitionByRange(*table.partition_by, "oid")
        if table.partition_by
        else documents
    )
