"""Near-duplicate clustering using LSH over HyperMinHash sketches, with every edge verified on the full shingle sets.

Texts with identical words map to a single node. Nodes that match on a band of registers share a bucket.
The result is equivalent to comparing all pairs within each bucket, but avoids enumerating them:

1. Compare each node with the hubs of its buckets. This takes linear time and resolves clusters of
   true near-duplicates of any size.
2. If a bucket still contains multiple components, partition its non-hub nodes into bounded blocks and
   compare pairs of blocks in tiles. Comparisons within the largest component are skipped.
3. If that would produce too many tiles, first rebucket the nodes by their rarest shingles
   (``rare_shingles.py``), which preserves every edge.

Bucket size is therefore never capped, and a bucket has quadratic cost only if even its rarest shingles are common.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import hyperminhash, ragged
from tillbook.llm.documents import materialize
from tillbook.llm.keys import DOCUMENT_KEY, KeyedDocuments
from tillbook.llm.rare_shingles import rare_shingle_buckets
from tillbook.llm.shingles import WordBatch
from tillbook.llm.tile_links import ANY_BAND, SimilarityConfig, links_in_tiles
from tillbook.llm.workers import Columns, map_groups, map_partitions
from tillbook.operators.components import connected_components
from tillbook.operators.joins import salted_join
from tillbook.operators.sizing import disable_broadcast

_SKETCH_CHUNK_BYTES = 2**19
# Minimum load a row adds to a block, in shingles. Bounds the number of pairs in a tile of short texts.
_MIN_LOAD = 256
# A bucket's nodes are rebucketed if it needs more blocks than this, excluding its largest component.
_CROWDED_BLOCKS = 2


def mark_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = 2**17,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the row's connected component) and ``kept``.

    Exactly one row per component is marked as kept, even if rows are duplicated: the one with the smallest
    id, nulls last. Null, empty or blank texts have no shingles and never match. ``block_load``, the number
    of shingles per block, bounds task memory and does not affect the result.
    Long texts are not truncated, empty input gives empty output, and columns with the same names are overwritten.
    """
    keyed_docs = KeyedDocuments(docs)
    texts = keyed_docs.texts().drop("copies")
    sketches = _compute_sketches(texts, similarity)
    sort_key = F.struct(
        F.col("document.doc_id").isNull().alias("unnumbered"), "document"
    )
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("words", "n_shingles", "registers")
        .agg(F.min(sort_key).alias("senior"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _bucket_members(nodes, similarity.band_width)
    candidates = _with_texts(
        nodes.join(members.select("node").distinct(), "node"), texts
    )

    def compute_components(tiles: DataFrame) -> DataFrame:
        tile_rows = salted_join(tiles, candidates, ["node"], spread_by=["tile"])
        find_edges = partial(links_in_tiles, similarity=similarity)
        edges = map_groups(
            tile_rows,
            ["tile"],
            find_edges,
            "node long, neighbour long",
            order=["block", "label"],
        )
        return materialize(connected_components(edges).toDF("label", "component"))

    non_hub_members = members.filter(F.col("node") != F.col("hub"))
    hub_components = compute_components(_build_hub_tiles(non_hub_members))

    def build_blocks(entries: DataFrame) -> DataFrame:
        return _assign_blocks(
            _relabel(entries.withColumn("label", F.col("node")), hub_components),
            block_load,
        )

    blocks = build_blocks(non_hub_members.drop("hub"))
    is_oversized = F.col("n_mixed") > _CROWDED_BLOCKS
    if not blocks.filter(is_oversized).isEmpty():
        nodes_to_rebucket = candidates.select("node", "text").join(
            blocks.filter(is_oversized).select("node").distinct(), "node"
        )
        rebucketed = rare_shingle_buckets(nodes_to_rebucket, similarity).withColumn(
            "band", F.lit(ANY_BAND)
        )
        blocks = blocks.filter(~is_oversized).unionByName(
            build_blocks(materialize(rebucketed))
        )
    block_components = compute_components(_build_block_tiles(blocks))

    labelled_nodes = nodes.select(
        "words", "senior", "node", F.col("node").alias("label")
    )
    clusters = _relabel(_relabel(labelled_nodes, hub_components), block_components)
    return keyed_docs.attach_verdicts(_build_dedup_results(sketches, clusters))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in ragged.chunk_slices(
                ragged.flatten_bytes(batch["text"])[1], _SKETCH_CHUNK_BYTES
            ):
                words = WordBatch(batch["text"][row_slice])
                hashes, offsets = words.hashed_shingles(similarity.shingle_words)
                registers = [
                    row.tobytes() for row in hyperminhash.sketch(hashes, offsets)
                ]
                yield batch["document"][row_slice], words.digests(), np.diff(
                    offsets
                ), registers

    output_schema = (
        f"document {DOCUMENT_KEY}, words binary, n_shingles long, registers binary"
    )
    return materialize(map_partitions(texts, sketch_partition, output_schema))


def _bucket_members(nodes: DataFrame, band_width: int) -> DataFrame:
    """Return each multi-node bucket's members and ``hub``, the member with the largest total bucket size over all bands."""
    band = F.explode(
        F.sequence(F.lit(0), F.lit(hyperminhash.N_REGISTERS // band_width - 1))
    )
    band_bytes = 2 * band_width
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = nodes.withColumn("band", band).select(
        "node", "n_shingles", "band", bucket.alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialize(
        salted_join(
            disable_broadcast(entries), shared_buckets, ["bucket"], spread_by=["node"]
        ).withColumn("company", F.sum("count").over(Window.partitionBy("node")))
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    return materialize(
        salted_join(
            members.drop("count", "company"), hubs, ["bucket"], spread_by=["node"]
        )
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    joined = nodes.select("node", "senior.document", "n_shingles", "registers").join(
        texts, "document"
    )
    return materialize(joined.dropDuplicates(["document"]).drop("document"))


def _build_hub_tiles(non_hub_members: DataFrame) -> DataFrame:
    """Build one tile per node, with the node in one block and its hubs (at most one per band) in the other."""
    hubs_by_node = non_hub_members.groupBy(F.col("node").alias("tile")).agg(
        F.collect_set("hub").alias("hubs")
    )
    return materialize(
        hubs_by_node.select(
            "tile", F.explode(F.array_append("hubs", F.col("tile"))).alias("node")
        ).withColumns(
            {
                "label": F.col("node"),
                "block": (F.col("node") != F.col("tile")).cast("long"),
                "band": F.lit(ANY_BAND),
                "within_block": F.lit(False),
            }
        )
    )


def _assign_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Return the members of buckets with multiple labels, each assigned to a ``block``.

    Nodes with the bucket's highest-load label go in the blocks after the first ``n_mixed``. Those blocks need
    no comparison with each other, so each block is paired with only the first ``n_partners`` blocks.
    """
    load = F.least(F.greatest("n_shingles", F.lit(_MIN_LOAD)), F.lit(block_load))
    n_mixed, n_heaviest = (
        F.ceil(group_load / block_load)
        for group_load in (F.sum("load") - F.max("load"), F.max("load"))
    )
    multi_label_buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum(load).alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "label"))["label"].alias("heaviest"),
            n_mixed.alias("n_mixed"),
            n_heaviest.alias("n_heaviest"),
        )
        .filter(F.col("n_mixed") > 0)
    )
    is_mixed = F.col("label") != F.col("heaviest")
    node_hash = F.xxhash64("node")
    block = F.when(is_mixed, F.pmod(node_hash, "n_mixed")).otherwise(
        F.col("n_mixed") + F.pmod(node_hash, "n_heaviest")
    )
    n_partners = F.col("n_mixed") + F.when(is_mixed, F.col("n_heaviest")).otherwise(0)
    return materialize(
        salted_join(
            members, multi_label_buckets, ["bucket"], spread_by=["node"]
        ).select(
            *members.columns,
            block.alias("block"),
            "n_mixed",
            n_partners.alias("n_partners"),
        )
    )


def _build_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile for each pair of blocks that must be compared."""
    return materialize(
        blocks.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
        ).select(
            F.concat_ws(
                " ",
                "bucket",
                F.least("block", "partner"),
                F.greatest("block", "partner"),
            ).alias("tile"),
            "node",
            "label",
            "block",
            "band",
            (F.col("block") == F.col("partner")).alias("within_block"),
        )
    )


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = salted_join(rows, components, ["label"], "left", spread_by=["node"])
    return materialize(
        joined.withColumn("label", F.coalesce("component", "label")).drop("component")
    )


def _build_dedup_results(sketches: DataFrame, clusters: DataFrame) -> DataFrame:
    canonical_docs = clusters.groupBy("label").agg(
        F.min("senior")["document"].alias("keeper")
    )
    canonical_by_words = salted_join(
        clusters, canonical_docs, ["label"], spread_by=["node"]
    ).select("words", "keeper")
    documents = sketches.select("document", "words", "n_shingles")
    canonical_key = F.coalesce("keeper", "document")
    return (
        salted_join(
            documents, canonical_by_words, ["words"], "left", spread_by=["document"]
        )
        .withColumns(
            {
                "component_id": canonical_key["doc_id"],
                "kept": canonical_key == F.col("document"),
            }
        )
        .drop("words", "keeper")
        .dropDuplicates(["document"])
    )
