"""Schema inference for schemaless collections, using a full scan rather than a sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_values import last_entries, parse_objects, type_name, untag
from tillbook.operators.joins import salted_join
from tillbook.operators.sizing import repartition_if_small
from tillbook.scratch import checkpoint


def infer_fields(files_df: DataFrame) -> DataFrame:
    """Return the types and missing, null and non-null counts per collection and top-level key of the valid JSON files.

    A field seen as both 'long' and 'double' is inferred as 'double'; any other conflict falls back to 'string'.
    """
    is_null = F.isnull("type")
    field_stats_df = checkpoint(
        _explode_entries(files_df)
        .groupBy("collection", "key", type_name(F.col("value")).alias("type"))
        .count()
        .groupBy("collection", untag(F.col("key")).alias("field"))
        .agg(
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_null, 0).otherwise(F.col("count"))).alias("value_count"),
            F.sort_array(F.collect_set("type")).alias("types"),
        )
    )
    doc_counts_df = field_stats_df.filter(F.isnull("field")).select(
        "collection", F.col("null_count").alias("doc_count")
    )
    seen_types = F.array_join("types", ",")
    inferred_type = (
        F.when(F.size("types") == 0, "null")
        .when(F.size("types") == 1, seen_types)
        .when(seen_types == "double,long", "double")
        .otherwise("string")
    )
    return salted_join(
        field_stats_df.dropna(subset=["field"]),
        doc_counts_df,
        ["collection"],
        spread_by=["field"],
    ).select(
        "collection",
        "field",
        (F.col("doc_count") - F.col("null_count") - F.col("value_count")).alias(
            "missing_count"
        ),
        "null_count",
        "value_count",
        seen_types.alias("seen_types"),
        inferred_type.alias("inferred_type"),
    )


def _explode_entries(files_df: DataFrame) -> DataFrame:
    """Explode each document into key-value rows, plus one null-key sentinel row used to count documents."""
    documents_df = repartition_if_small(files_df, "file_id").select(
        "collection", F.explode(parse_objects(F.col("body"))).alias("document")
    )
    sentinel = F.struct(
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"),
    )
    return documents_df.select(
        "collection",
        F.inline(F.array_append(last_entries(F.col("document")), sentinel)),
    )
