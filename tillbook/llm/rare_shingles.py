"""Split large groups of texts that LSH bands cannot separate, such as many revisions of one page, into small buckets.

Uses prefix filtering, which has no false negatives (Xiao et al., "Efficient similarity joins for near duplicate
detection", WWW 2008). With shingles sorted by ascending frequency, two similar texts must share a shingle within
a prefix of each. Otherwise too few shingles would remain to reach the required overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import ragged
from tillbook.llm.documents import materialize
from tillbook.llm.shingles import WordBatch
from tillbook.llm.tile_links import SimilarityConfig
from tillbook.llm.workers import Columns, map_batches
from tillbook.operators.joins import salted_join


def rare_shingle_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map (``node``, ``text``) rows to (``bucket``, ``node``, ``n_shingles``) so that every similar pair shares a bucket."""

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = WordBatch(batch["text"]).hashed_shingles(
            similarity.shingle_words
        )
        row_idx = ragged.row_indices(offsets)
        return (
            batch["node"].take(row_idx),
            np.diff(offsets)[row_idx],
            hashes.view(np.int64),
        )

    shingles = materialize(
        map_batches(texts, explode_shingles, "node long, n_shingles long, shingle long")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(F.col("count") > 1)

    n_shingles = F.col("n_shingles")
    threshold_percent = similarity.percent
    n_remaining = F.col("to_come")
    frequency_window = Window.partitionBy("node").orderBy(
        F.asc_nulls_first("count"), "shingle"
    )
    prefix_shingles = materialize(
        salted_join(shingles, shared_shingles, ["shingle"], "left", spread_by=["node"])
        .withColumn("to_come", n_shingles + 1 - F.row_number().over(frequency_window))
        .filter(
            F.col("count").isNotNull()
            & (100 * n_remaining >= threshold_percent * n_shingles)
        )
    )
    # Any match is at least as large as the smallest text with this shingle in its prefix, which tightens the overlap bound.
    min_sizes = prefix_shingles.groupBy("shingle").agg(
        F.min(n_shingles).alias("smallest")
    )
    entries = materialize(
        salted_join(prefix_shingles, min_sizes, ["shingle"], spread_by=["node"]).filter(
            (100 + threshold_percent) * n_remaining
            >= threshold_percent * (n_shingles + F.col("smallest"))
        )
    )
    # Shingles from one shared passage have the same set of nodes, so hashing that set collapses them into one bucket.
    buckets = entries.groupBy("shingle").agg(
        F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    return (
        salted_join(entries, buckets, ["shingle"], spread_by=["node"])
        .select("bucket", "node", n_shingles)
        .distinct()
    )
