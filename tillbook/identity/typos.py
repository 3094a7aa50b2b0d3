"""Known customer ids that are one typing slip away from an unknown one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import remove_char_at
from tillbook.operators.frames import union_by_name
from tillbook.operators.sizing import (
    fits_broadcast,
    disable_broadcast,
    get_shuffle_partitions,
)
from tillbook.quality.integrity import get_distinct_customer_ids
from tillbook.scratch import checkpoint_as_parquet, checkpoint


def suggest_orphan_matches(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per unknown customer id: its sales, how many known ids are one edit away, and that id if only one is."""
    # A fixed partition count keeps these few bytes from being merged into one task just before they multiply.
    known = checkpoint(
        get_distinct_customer_ids(customers).repartition(
            get_shuffle_partitions(customers), "customer_id"
        )
    )
    buyers = sales.groupBy("customer_id").agg(F.count("*").alias("sale_count")).dropna()
    orphans = checkpoint(buyers.join(known, "customer_id", "left_anti"))

    candidate_count = F.count_distinct("known_id")
    return (
        union_by_name([orphans, _join_one_edit_apart(orphans, known)])
        .groupBy("customer_id")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            candidate_count.alias("candidate_count"),
            F.when(candidate_count == 1, F.min("known_id")).alias("suggested_id"),
        )
    )


def _join_one_edit_apart(orphans: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs of ``customer_id`` and ``known_id``, some of them more than once.

    Ids meet in an equi-join on *patterns*: a text, and the place at which one arbitrary character is
    missing from it (0 for none). Known ids that share a pattern differ in that character alone, so no
    pattern holds more of them than there are characters, however alike the ids are.
    """
    text, place = F.col("customer_id"), F.col("place")
    places = F.explode(F.sequence(F.lit(0), F.length(text))).alias("place")
    rest = remove_char_at(text, place)
    replaced = F.xxhash64(rest, place)
    removed = F.xxhash64(rest, F.lit(0))
    inserted = F.xxhash64(text, place + 1)

    patterns = F.explode(F.array(replaced, removed, inserted)).alias("pattern")
    wanted = checkpoint_as_parquet(orphans.select(text, places).select(text, patterns))
    offered = known.select(text, places).select(
        text.alias("known_id"), replaced.alias("pattern")
    )
    pairs = disable_broadcast(offered).join(
        F.broadcast(wanted) if fits_broadcast(wanted) else wanted, "pattern"
    )
    # Patterns are hashed, so the distance is checked to rule out a collision.
    return pairs.filter(F.levenshtein(text, "known_id", 1) == 1).drop("pattern")
