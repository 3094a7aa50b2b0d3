"""Exact item co-occurrence counts across owners, computed as a tiled sparse matrix product.

A self-join of the (owner, item) rows would shuffle one row per pair and put all of the largest
owner's pairs in one task. Three optimizations avoid this without losing any frequent pair:

* Items with fewer than ``min_count`` owners cannot be in a frequent pair and are pruned.
* A frequent pair must have an owner outside the ``min_count - 1`` largest, so those generate no pairs.
  They are stored as a bitmask per item and added to the counts of pairs generated by the other owners.
* The other owners' items are split into blocks of bounded size. Each block pair is an independent
  unit of work, counted directly into a task's partial aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import null_to_zero
from tillbook.operators.joins import salted_join
from tillbook.operators.ranking import ranking_order, top_k, with_position
from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.scratch import checkpoint_as_parquet, checkpoint

BLOCK_SIZE = 2048
_MASK_BITS = 63


def find_frequent_pairs(
    owner_items: DataFrame, min_count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the item pairs shared by at least ``min_count`` owners.

    ``owner_items`` must have distinct, non-null (``owner``, ``item``) rows and is scanned three times. The
    result has ``item_a`` < ``item_b``, ``common_owners``, ``owners_a``, ``owners_b`` and ``lift``, the
    ratio of observed co-occurrences to those expected under independence.
    """
    owner_sizes = checkpoint(owner_items.groupBy("owner").count())
    top_owners = checkpoint(
        top_k(
            owner_sizes, min(min_count - 1, _MASK_BITS), ranking_order("count", "owner")
        )
    )
    owner_bits = top_owners.select(
        "owner", F.expr("shiftleft(1L, position - 1)").alias("bit")
    )
    flagged = owner_items.join(F.broadcast(owner_bits), "owner", "left")

    items = flagged.groupBy("item").agg(
        F.count("*").alias("owners"), null_to_zero(F.bit_or("bit")).alias("mask")
    )
    # Indexing by popularity puts most of a typical owner's items in the first block.
    items = checkpoint_as_parquet(
        with_position(
            items.filter(F.col("owners") >= min_count), ranking_order("owners", "item")
        )
    )

    unflagged = flagged.filter(F.col("bit").isNull()).select("owner", "item")
    indexed_items = salted_join(
        unflagged, items.select("item", "position"), ["item"], spread_by=["owner"]
    )
    pairs = (
        _build_block_pairs(indexed_items, block_size)
        .select(F.explode("left").alias("position_a"), "right")
        .select("position_a", F.explode("right").alias("position_b"))
        .filter(F.col("position_a") < F.col("position_b"))
        .groupBy("position_a", "position_b")
        .count()
    )
    item_details = items.select("position", F.struct("item", "owners", "mask"))
    for side in ("a", "b"):
        pairs = pairs.join(
            item_details.toDF(f"position_{side}", side), f"position_{side}"
        )

    first = F.least("a", "b")
    second = F.greatest("a", "b")
    common_owners = F.col("count") + F.bit_count(
        F.col("a.mask").bitwiseAND(F.col("b.mask"))
    )
    return pairs.filter(common_owners >= min_count).select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        common_owners.alias("common_owners"),
        first["owners"].alias("owners_a"),
        second["owners"].alias("owners_b"),
        (
            common_owners
            * float(owner_sizes.count())
            / (first["owners"].cast("double") * second["owners"])
        ).alias("lift"),
    )


def _build_block_pairs(indexed_items: DataFrame, block_size: int) -> DataFrame:
    """Return one row per owner and block pair, with the owner's item indices in each block (``left``, ``right``)."""
    # An explicit partition count stops AQE from coalescing partitions that are small only until they are exploded.
    n_partitions = get_shuffle_partitions(indexed_items)
    blocks = checkpoint(
        indexed_items.select(
            "owner", "position", F.floor(F.col("position") / block_size).alias("block")
        )
        .repartition(n_partitions, "owner", "block")
        .groupBy("owner", "block")
        .agg(F.collect_list("position").alias("left"))
    )
    same_block_pairs = blocks.select("left", F.col("left").alias("right"))
    cross_block_pairs = (
        blocks.join(
            blocks.filter(F.col("block") > 0).toDF("owner", "later_block", "right"),
            "owner",
        )
        .filter(F.col("block") < F.col("later_block"))
        .repartition(n_partitions, "owner", "block", "later_block")
    )
    return same_block_pairs.unionByName(cross_block_pairs.select("left", "right"))
