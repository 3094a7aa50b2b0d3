"""Upsert new versions of sales and customers, keeping one current record per business id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.incremental import latest
from tillbook.incremental.appends import append_new
from tillbook.operators.frames import union_by_name
from tillbook.operators.versions import merge_by_key, get_new_documents, version_struct
from tillbook.scratch import checkpoint
from tillbook.sources.store import IncrementalTable, Partitioned, PartitionPatch, Store

_CUSTOMER_ATTRIBUTES = ("name", "email", "city", "age")


def upsert_sales(store: Store, inbox: DataFrame) -> DataFrame:
    """Upsert the inbox, keeping the latest document per sale id and all documents with a null id.

    Returns the merged collection with each document's ``action``: 'kept', 'updated' or 'inserted'.
    Only the first merge after a load or an append has to deduplicate the full collection.
    """
    table = store.sales
    if not table.is_built or table.was_appended_to:
        latest.build(table, table.read(), table.ledger() if table.is_built else None)
    changes = latest.contest(table, inbox)
    if not changes.isEmpty():
        latest.apply(table, changes)

    upserted = latest.get_newly_current(changes)
    affected = table.touched_by(upserted)
    with_actions = affected.rows.join(upserted.select("oid", "action"), "oid", "left")
    return union_by_name([with_actions, table.read_outside(affected)]).fillna(
        {"action": "kept"}
    )


def current_customers(store: Store) -> IncrementalTable:
    """Return the table with one merged record per customer id.

    Each attribute is stored with the version stamp of its source document, so documents may arrive out of
    order. ``first_version`` and ``last_version`` are the table versions that created and last updated the record.
    """
    return store.incremental_table("current_customers")


def build_current_customers(store: Store, customers: DataFrame) -> None:
    """Rebuild ``current_customers`` from a full collection, overwriting the existing table."""
    table = current_customers(store)
    _quarantine_missing_ids(store, customers)
    records = _merge_records(_as_records(customers, table.version + 1))
    table.rebuild(Partitioned.by_hash(records, "id"), absorbed=customers.select("oid"))


def upsert_customers(store: Store, inbox: DataFrame) -> DataFrame:
    """Upsert pending documents into ``current_customers``, keeping the latest non-null value of each attribute.

    Returns all records with the ``action`` of this merge: 'kept', 'updated' or 'inserted'. Documents
    with a null id are quarantined in the ``customers_without_id`` table.
    """
    table = current_customers(store)
    version = table.version + 1
    new_docs = checkpoint(get_new_documents(inbox, table.ledger()))
    if not new_docs.isEmpty():
        _quarantine_missing_ids(store, new_docs)
        changes = _as_records(new_docs, version)
        records, partitions = table.touched_by(changes)
        merged = merge_by_key(records, changes, ["id"], _merge_records)
        table.advance(
            PartitionPatch(merged, partitions), absorbed=new_docs.select("oid")
        )
    action = (
        F.when(F.col("first_version") == version, "inserted")
        .when(F.col("last_version") == version, "updated")
        .otherwise("kept")
    )
    return table.read().select(
        "id", *_CUSTOMER_ATTRIBUTES, "doc_count", action.alias("action")
    )


def _quarantine_missing_ids(store: Store, documents: DataFrame) -> None:
    append_new(
        store.table("customers_without_id", documents.schema),
        documents.filter(F.isnull("id")),
    )


def _as_records(documents: DataFrame, version: int) -> DataFrame:
    return documents.dropna(subset=["id"]).select(
        "id",
        *_CUSTOMER_ATTRIBUTES,
        F.lit(1).cast("long").alias("doc_count"),
        F.lit(version).alias("first_version"),
        F.lit(version).alias("last_version"),
        *(
            F.when(F.isnotnull(attr), version_struct()).alias(f"{attr}_stamp")
            for attr in _CUSTOMER_ATTRIBUTES
        ),
    )


def _merge_records(records: DataFrame) -> DataFrame:
    return records.groupBy("id").agg(
        *(F.max_by(attr, f"{attr}_stamp").alias(attr) for attr in _CUSTOMER_ATTRIBUTES),
        F.sum("doc_count").alias("doc_count"),
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
        *(
            F.max(f"{attr}_stamp").alias(f"{attr}_stamp")
            for attr in _CUSTOMER_ATTRIBUTES
        ),
    )
