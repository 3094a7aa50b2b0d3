"""Document-style joins: nest matching rows in an array, or explode such an array. Key matching is null-safe."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import salted_join
from tillbook.operators.ranking import with_running_totals
from tillbook.operators.sizing import fits_broadcast


def lookup(
    documents: DataFrame,
    foreign_df: DataFrame,
    local_key: str,
    foreign_key: str,
    name: str,
    derive_columns: Callable[[Column], dict[str, Column]] = lambda matches: {},
) -> DataFrame:
    """Add an array column ``name`` of the matching ``foreign_df`` rows, sorted by ``oid`` and empty if none match.

    ``derive_columns`` builds additional columns from the array. They are evaluated once per key, not per document.

    Each array is stored in a single row, so it must fit in memory. To get one row per match, use
    ``lookup_and_unwind``, which has no such limit.
    """
    element = F.struct(
        "oid", *(column for column in foreign_df.columns if column != "oid")
    )
    keyed = foreign_df.select(F.col(foreign_key).alias(local_key), element.alias(name))
    if not fits_broadcast(keyed):
        # Semi-join first to avoid building potentially large arrays for keys that no document references.
        local_keys = documents.select(local_key).distinct()
        keyed = salted_join(
            keyed,
            local_keys,
            [local_key],
            "left_semi",
            spread_by=[f"{name}.oid"],
            nulls_match=True,
        )
    matches_by_key = keyed.groupBy(local_key).agg(
        F.sort_array(F.collect_list(name)).alias(name)
    )
    matches_by_key = matches_by_key.withColumns(derive_columns(F.col(name)))
    nested = salted_join(
        documents,
        matches_by_key,
        [local_key],
        "left",
        spread_by=["oid"],
        nulls_match=True,
    )
    empty_array = F.array().cast(matches_by_key.schema[name].dataType)
    defaults = {name: empty_array, **derive_columns(empty_array)}
    return nested.withColumns(
        {
            column: F.when(F.isnull(name), default).otherwise(F.col(column))
            for column, default in defaults.items()
        }
    )


def unwind(documents: DataFrame, name: str) -> DataFrame:
    """Explode the array column ``name``, adding a 1-based ``position``. Empty arrays produce no rows."""
    other_cols = [column for column in documents.columns if column != name]
    exploded = documents.select(*other_cols, F.posexplode(name).alias("position", name))
    return exploded.withColumn("position", F.col("position") + 1)


def lookup_and_unwind(
    documents: DataFrame,
    foreign_df: DataFrame,
    local_key: str,
    foreign_key: str,
    name: str,
) -> DataFrame:
    """Return the same rows as ``unwind(lookup(...))`` without materializing the arrays."""
    element = F.struct(
        "oid", *(column for column in foreign_df.columns if column != "oid")
    )
    keyed = foreign_df.select(
        F.col(foreign_key).alias(local_key),
        element.alias(name),
        F.lit(1).alias("matches"),
    )
    numbered = with_running_totals(
        keyed, ["matches"], order=[f"{name}.oid"], by=[local_key]
    ).select(local_key, F.col("running_matches").cast("int").alias("position"), name)
    return salted_join(
        documents,
        numbered,
        [local_key],
        spread_by=["oid"],
        spread_right_by=["position"],
        nulls_match=True,
    )
