"""Deduplicate and merge documents by key: keep the latest, the first, or only the new ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on, salted_join
from tillbook.operators.narrowing import prefilter_by_keys
from tillbook.operators.sizing import fits_broadcast

# Documents are ordered by creation time, with the store's ID as the tiebreaker.
DOCUMENT_ORDER = ("created_at", "oid")


def version_struct(*columns: str) -> Column:
    """Wrap ``columns`` in a struct that sorts in document order, so its ``max`` is the latest version."""
    return F.struct(*DOCUMENT_ORDER, *columns)


def get_latest_per_key(
    documents: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``created_at``, ``oid`` and ``columns`` from the latest document for each key.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    return (
        documents.groupBy(*keys)
        .agg(F.max(version_struct(*columns)).alias("latest"))
        .select(*keys, "latest.*")
    )


def enforce_unique(
    documents: DataFrame, key: str, order: Sequence[str] = DOCUMENT_ORDER
) -> DataFrame:
    """Flag the first document by ``order`` for each value of ``key``, treating all nulls as one value.

    Adds ``holder``, a struct of that document's ``order`` columns, and ``accepted``, true only for that document.
    """
    sort_key = F.struct(*order)
    first_per_key = documents.groupBy(key).agg(F.min(sort_key).alias("holder"))
    joined = salted_join(
        documents, first_per_key, [key], spread_by=order, nulls_match=True
    )
    return joined.withColumn("accepted", F.col("holder") == sort_key)


def get_new_documents(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str] = ("oid",)
) -> DataFrame:
    """Deduplicate ``incoming`` on ``keys`` and return the documents not already in ``existing``.

    ``existing`` is prefiltered on the last of ``keys`` to reduce the data scanned and shuffled.
    """
    existing_keys = prefilter_by_keys(existing.select(*keys), incoming, keys[-1])
    return (
        incoming.dropDuplicates(list(keys))
        .join(existing_keys, list(keys), "left_anti")
        .select(*incoming.columns)
    )


def merge_by_key(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``changes`` into ``current``, using ``combine`` to reduce each key's rows to one.

    ``current`` must have one row per key. When few rows change, the unchanged rows bypass the shuffle.
    """
    changed_keys = changes.select(*keys)
    if fits_broadcast(current) or not fits_broadcast(changed_keys):
        return combine(current.unionByName(changes))
    matched = join_on(current, changed_keys, keys, "left_semi", nulls_match=True)
    unmatched = join_on(current, changed_keys, keys, "left_anti", nulls_match=True)
    return combine(matched.unionByName(changes)).unionByName(unmatched)
