"""Product recommendations by item-based collaborative filtering, weighted by purchase proximity.

Two products that a customer first bought on different days get a co-occurrence weight (*evidence*), which
decays with the number of first-purchase days between them. The association *strength* from A to B is B's
share of A's total evidence minus B's popularity, where positive. A product's score for a customer is its share
of all purchases plus the strengths from everything they bought. There is no sampling or top-N pruning.

Training and scoring are both matrix products, tiled by customer partition (*shard*) and product block
(*slab*). This bounds task memory and avoids materializing a customer's item pairs as rows. Each shard shuffles
its own partial evidence and receives a copy of the strengths, so the shard count is as low as the memory bound
and the number of cores allow, and both are shuffled as one array per product.
"""

import math
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.operators.joins import salted_join
from tillbook.operators.ranking import (
    ranking_order,
    top_k_per_group,
    with_running_totals,
)
from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.quality.validation import dated_sales
from tillbook.scratch import checkpoint_as_parquet, checkpoint

NUM_RECOMMENDATIONS = 5
# Smoothing prior that keeps one or two purchases of a rare product from producing a strong association.
_PRIOR_EVIDENCE = 50
# Fixed-point unit for evidence and strengths. Integer sums keep ties independent of summation order.
_SCORE_UNIT = 1e-6
_PURCHASES_PER_SHARD = 2**22
# Sentinel item implicitly bought by every customer; its strengths are the popularity shares. Real items start at 1.
_ANY_ITEM = 0


def recommend_products(
    sales: DataFrame,
    cutoff: date,
    k: int = NUM_RECOMMENDATIONS,
    slab_cells: int = 2**23,
) -> DataFrame:
    """Return up to ``k`` top-scoring products per customer, excluding those they bought before ``cutoff``."""
    purchases = checkpoint(
        dated_sales(sales)
        .where(F.col("day") < cutoff)
        .groupBy("customer_id", "product")
        .agg(F.unix_date(F.min("day")).alias("day"), F.count("*").alias("times"))
    )
    catalog = checkpoint_as_parquet(_build_catalog(purchases))
    n_items, n_purchases = catalog.agg(F.count("*") + 1, F.sum("buyers")).first()
    slab_width = min(n_items, max(1, slab_cells // n_items))
    n_slabs = math.ceil(n_items / slab_width)
    n_cores = sales.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(
        max(n_cores / n_slabs, (n_purchases or 0) / _PURCHASES_PER_SHARD)
    )

    # A history has one entry per product, so the catalog size bounds it even for the high-volume counter account.
    histories = checkpoint(
        salted_join(
            purchases,
            catalog.select("product", "item"),
            ["product"],
            spread_by=["customer_id"],
        )
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("item", "day", "times")).alias("owned"))
        .select("customer_id", "owned.item", "owned.day", "owned.times")
        .withColumn("shard", F.pmod(F.hash("customer_id"), F.lit(n_shards)))
    ).withColumn("slab", _explode_range(n_slabs))

    by_tile = partial(_group_by_tile, n_shards=n_shards, n_slabs=n_slabs)
    evidence = _compute_pair_evidence(
        by_tile(histories.drop("customer_id", "times")), n_items, slab_width
    )
    model = _compute_association_strengths(evidence, catalog, slab_width).withColumn(
        "shard", _explode_range(n_shards)
    )
    candidates = _top_k_per_slab(
        by_tile(histories.drop("day")), by_tile(model), n_items, slab_width, k
    )
    top_items = checkpoint(
        top_k_per_group(candidates, k, ["customer_id"], ranking_order("score", "item"))
    )
    # Popular products are recommended to many customers, so this join also has hot keys.
    top_products = salted_join(top_items, catalog, ["item"], spread_by=["customer_id"])
    return top_products.select(
        "customer_id",
        "position",
        "product",
        (F.col("score") * _SCORE_UNIT).alias("score"),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _group_by_tile(rows: DataFrame, n_shards: int, n_slabs: int) -> GroupedData:
    # Tiles are small but compute-heavy, so each gets its own partition. Hash partitioning would cause collisions.
    tiled = rows.withColumn("tile", F.col("slab") * n_shards + F.col("shard"))
    return tiled.repartitionById(
        max(n_shards * n_slabs, get_shuffle_partitions(rows)), "tile"
    ).groupBy("tile", "slab")


def _build_catalog(purchases: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count, ``share`` of purchases, and popularity rank as its ``item`` ID."""
    buyer_counts = purchases.groupBy("product").agg(
        F.count("*").alias("buyers"), F.lit(1).alias("products")
    )
    return with_running_totals(
        buyer_counts, ["products", "buyers"], ranking_order("buyers", "product")
    ).select(
        "product",
        F.col("running_products").cast("int").alias("item"),
        "buyers",
        (F.col("buyers") / F.col("overall_buyers")).alias("share"),
    )


def _compute_pair_evidence(
    histories: GroupedData, n_items: int, slab_width: int
) -> DataFrame:
    """Compute the co-occurrence ``evidence`` per (``item``, ``other``) pair and its ``total`` per item.

    A day's weight is split evenly among the products first bought on that day.
    """

    def compute_tile_evidence(tile_key: tuple, customers: pd.DataFrame) -> pd.DataFrame:
        offset = tile_key[1] * slab_width
        evidence = np.zeros((n_items, slab_width), np.int64)
        for items, days in zip(customers["item"], customers["day"]):
            _, visit_indices, basket_sizes = np.unique(
                days, return_inverse=True, return_counts=True
            )
            in_slab = (items >= offset) & (items < offset + slab_width)
            distance = (
                abs(visit_indices[:, None] - visit_indices[in_slab])
                * basket_sizes[visit_indices[in_slab]]
            )
            weights = np.ceil(
                (distance > 0) / (np.maximum(distance, 1) * _SCORE_UNIT)
            ).astype(np.int64)
            evidence[np.ix_(items, items[in_slab] - offset)] += weights
        records = [
            (item, offset + np.flatnonzero(row), row[row > 0])
            for item, row in enumerate(evidence)
            if row.any()
        ]
        return pd.DataFrame(records, columns=["item", "other", "evidence"])

    def merge_item_evidence(item_key: tuple, partials: pd.DataFrame) -> pd.DataFrame:
        row = np.zeros(n_items, np.int64)
        for others, evidence in zip(partials["other"], partials["evidence"]):
            row[others] += evidence
        others = np.flatnonzero(row)
        return pd.DataFrame(
            {
                "item": item_key[0],
                "other": others,
                "evidence": row[others],
                "total": row.sum(),
            }
        )

    tile_evidence = histories.applyInPandas(
        compute_tile_evidence, "item int, other array<int>, evidence array<long>"
    )
    by_item = tile_evidence.repartition(
        get_shuffle_partitions(tile_evidence), "item"
    ).groupBy("item")
    return by_item.applyInPandas(
        merge_item_evidence, "item int, other int, evidence long, total long"
    )


def _compute_association_strengths(
    evidence: DataFrame, catalog: DataFrame, slab_width: int
) -> DataFrame:
    """Return parallel ``other`` and ``strength`` arrays per ``item`` and ``slab``, keeping only positive strengths."""
    shares = catalog.select(F.col("item").alias("other"), "share")
    smoothed_total = F.col("total") + _PRIOR_EVIDENCE / _SCORE_UNIT
    return (
        evidence.join(shares, "other")
        .select(
            "item",
            "other",
            (F.col("evidence") / smoothed_total - F.col("share")).alias("strength"),
        )
        .union(shares.select(F.lit(_ANY_ITEM), "other", "share"))
        .where(F.col("strength") > 0)
        .groupBy("item", F.floor(F.col("other") / slab_width).cast("int").alias("slab"))
        .agg(
            F.collect_list(
                F.struct(
                    "other", F.ceil(F.col("strength") / _SCORE_UNIT).alias("strength")
                )
            ).alias("all")
        )
        .select("item", "slab", "all.other", "all.strength")
    )


def _top_k_per_slab(
    histories: GroupedData, model: GroupedData, n_items: int, slab_width: int, k: int
) -> DataFrame:
    def score_tile(
        key: tuple, customers: pd.DataFrame, rows: pd.DataFrame
    ) -> pd.DataFrame:
        offset = key[1] * slab_width
        strengths = np.zeros((n_items, slab_width), np.int64)
        n_top = min(k, slab_width)
        for item, others, values in zip(rows["item"], rows["other"], rows["strength"]):
            strengths[item, others - offset] = values
        top_indices, top_scores = np.zeros((2, len(customers), n_top), np.int64)
        for customer_idx, (items, purchase_counts) in enumerate(
            zip(customers["item"], customers["times"])
        ):
            scores = strengths[_ANY_ITEM] + purchase_counts @ strengths[items]
            scores[
                items[(items >= offset) & (items < offset + slab_width)] - offset
            ] = 0
            for rank in range(n_top):
                best_idx = scores.argmax()
                top_indices[customer_idx, rank], top_scores[customer_idx, rank] = (
                    best_idx,
                    scores[best_idx],
                )
                scores[best_idx] = 0
        nonzero = top_scores.nonzero()
        ids = customers["customer_id"].to_numpy()[nonzero[0]]
        return pd.DataFrame(
            {
                "customer_id": ids,
                "item": offset + top_indices[nonzero],
                "score": top_scores[nonzero],
            }
        )

    return histories.cogroup(model).applyInPandas(
        score_tile, "customer_id string, item int, score long"
    )
