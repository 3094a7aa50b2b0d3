"""Maintain a table of the latest full document per id, retaining all documents with a null id.

The full collection is deduplicated once. Later merges compare only the ids in the inbox and rewrite
only the creation-month partitions that gain or lose a document. The ledger holds the oids of outdated
documents so that a late retry is not mistaken for a new document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import salted_join
from tillbook.operators.narrowing import filter_by_keys
from tillbook.operators.versions import get_new_documents, version_struct
from tillbook.scratch import checkpoint_as_parquet, checkpoint
from tillbook.sources.store import IncrementalTable, Partitioned, PartitionPatch

# Merge actions. 'inserted' and 'updated' documents are added to the table; 'replaced' ones are removed.
INSERTED = "inserted"
UPDATED = "updated"
REPLACED = "replaced"
OUTDATED = "outdated"


def build(
    table: IncrementalTable,
    documents: DataFrame,
    outdated: DataFrame | None = None,
    batch_id: int | None = None,
) -> None:
    """Overwrite the table with the latest document per id. ``outdated`` holds any previously superseded oids."""
    latest_by_id = (
        documents.dropna(subset=["id"])
        .groupBy("id")
        .agg(_latest_oid(), F.count("*").alias("n"))
    )
    duplicates = salted_join(
        documents.select("id", "oid"),
        checkpoint_as_parquet(latest_by_id.filter(F.col("n") > 1)),
        ["id"],
        spread_by=["oid"],
    )
    superseded_oids = checkpoint_as_parquet(
        duplicates.filter(F.col("oid") != F.col("winner")).select("oid")
    )
    latest_docs = Partitioned.by_month(
        documents.join(superseded_oids, "oid", "left_anti"), "created_at"
    )
    table.rebuild(
        latest_docs,
        superseded_oids if outdated is None else superseded_oids.union(outdated),
        batch_id=batch_id,
    )


def contest(table: IncrementalTable, inbox: DataFrame) -> DataFrame:
    """Return the change set: new inbox documents and the stored ones they replace, each with its ``action``."""
    stored = table.read()
    new_docs = checkpoint(
        get_new_documents(inbox, stored.select("oid").union(table.ledger()))
    )
    versions = checkpoint(
        union_by_name(
            [
                filter_by_keys(stored, new_docs, "id").withColumn(
                    "is_stored", F.lit(True)
                ),
                new_docs,
            ]
        )
    )
    latest_by_id = versions.groupBy("id").agg(
        _latest_oid(), F.bool_or("is_stored").alias("was_stored")
    )
    is_superseded = F.col("oid") != F.col("winner")
    action = (
        F.when(F.col("is_stored"), F.when(is_superseded, REPLACED))
        .when(is_superseded, OUTDATED)
        .when(F.col("was_stored"), UPDATED)
        .otherwise(INSERTED)
    )
    joined = salted_join(versions, latest_by_id, ["id"], "left", spread_by=["oid"])
    return checkpoint_as_parquet(
        joined.select(*stored.columns, action.alias("action")).dropna(subset=["action"])
    )


def get_newly_current(changes: DataFrame) -> DataFrame:
    """Return the inserted and updated documents in a change set from ``contest``."""
    return changes.filter(F.col("action").isin(INSERTED, UPDATED))


def apply(
    table: IncrementalTable, changes: DataFrame, batch_id: int | None = None
) -> None:
    """Commit a change set from ``contest`` to the table."""
    stored, partitions = table.touched_by(changes.filter(F.col("action") != OUTDATED))
    retained = stored.join(
        changes.filter(F.col("action") == REPLACED), "oid", "left_anti"
    )
    superseded_oids = changes.filter(F.col("action").isin(REPLACED, OUTDATED)).select(
        "oid"
    )
    current = retained.unionByName(get_newly_current(changes).select(*stored.columns))
    table.advance(
        PartitionPatch(current, partitions), absorbed=superseded_oids, batch_id=batch_id
    )


def _latest_oid() -> Column:
    return F.max(version_struct())["oid"].alias("winner")
