"""Exact deduplication that is unaffected by hash collisions.

Based on Karp, Miller and Rosenberg, "Rapid identification of repeated patterns" (STOC 1972). Texts are
split into fixed-size blocks, and sorting assigns each distinct block a unique integer id, its *name*.
Adjacent names are then paired and named in the same way, halving each document until one name
remains. The text is shuffled once, and row size is bounded by the block size for any document length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import WHITE_SPACE, let, materialize, text_or_empty
from tillbook.llm.keys import KeyedDocuments
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import find_hot_keys, salt_bucket_count, salted_join


def normalize_white_space(text: Column) -> Column:
    """Normalize text for comparison by removing ASCII whitespace."""
    return F.regexp_replace(F.replace(text, F.lit(" ")), WHITE_SPACE, "")


def mark_exact_copies(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group rows with identical text, ignoring ASCII whitespace, and add ``keep_id``, ``group_size`` and ``kept``.

    Exactly one row per group is kept: the one with the most code points, then the smallest id (nulls last).
    Null, empty and blank texts form one group. Duplicate rows are all counted, and at most one is kept.
    Text is never truncated, empty input produces empty output, and added columns overwrite any of the same name.
    """
    keyed = KeyedDocuments(docs)
    texts = keyed.texts()
    doc_stats = texts.groupBy(
        "document", F.length(text_or_empty()).alias("length")
    ).agg(F.sum("copies").alias("count"))
    with_content_ids = materialize(
        doc_stats.join(assign_content_ids(texts, block_bytes), "document")
    )
    sort_key = F.struct(-F.col("length"), F.col("document.doc_id").isNull(), "document")
    groups = with_content_ids.groupBy("level", "name").agg(
        F.min(sort_key)["document"].alias("keeper"), F.sum("count").alias("group_size")
    )
    results = salted_join(
        with_content_ids, groups, ["level", "name"], spread_by=["document"]
    ).select(
        "document",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
    )
    return keyed.attach_verdicts(results)


def assign_content_ids(texts: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Assign each ``document`` key a (``level``, ``name``) that uniquely identifies its text, ignoring whitespace."""

    def split_into_blocks(data: Column) -> Column:
        last_index = F.greatest(
            F.floor((F.length(data) - 1) / block_bytes), F.lit(0)
        ).cast("int")

        def build_block(index: Column) -> Column:
            content = F.substring(data, index * block_bytes + 1, block_bytes)
            return F.struct(
                index.alias("place"), last_index.alias("last"), content.alias("block")
            )

        return F.transform(F.sequence(F.lit(0), last_index), build_block)

    blocks = let(
        normalize_white_space(text_or_empty()).cast("binary"), split_into_blocks
    )
    levels = [
        _assign_block_names(texts.select("document", F.inline(blocks)), ["block"])
    ]
    max_block_index = levels[0].agg(F.max("last")).first()[0] or 0
    for _ in range(max_block_index.bit_length()):
        levels.append(
            _assign_block_names(
                _pair_adjacent_names(levels[-1].filter(F.col("last") > 0)),
                ["left", "right"],
            )
        )
    return union_by_name(
        names.filter(F.col("last") == 0).select(
            "document", F.lit(level).alias("level"), "name"
        )
        for level, names in enumerate(levels)
    ).dropDuplicates(["document"])


def _pair_adjacent_names(names: DataFrame) -> DataFrame:
    """Pair the name at each even index with the next; ``right`` is null at the end of an odd-length sequence."""
    is_left = F.col("place") % 2 == 0
    return names.groupBy(
        "document",
        *(F.shiftright(column, 1).alias(column) for column in ("place", "last"))
    ).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    )


def _assign_block_names(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Replace ``key_cols`` with ``name``, the position of the key's first row after sorting.

    Hot keys are salted across tasks to avoid skew. Each salt bucket gets a name, and the minimum is used for all.
    """
    hot_keys = find_hot_keys(df, key_cols)
    n_buckets = salt_bucket_count(hot_keys, key_cols)
    salted_key = [*key_cols, "salt"]
    named = materialize(
        df.withColumn("salt", F.pmod(F.hash("document", "place"), n_buckets))
        .repartition(*salted_key)
        .sortWithinPartitions(*salted_key)
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("name", F.min("position").over(Window.partitionBy(*salted_key)))
        .withColumn(
            "dealt",
            F.when(
                (n_buckets > 1) & (F.col("name") == F.col("position")),
                F.struct(*key_cols),
            ),
        )
        .select("document", "place", "last", "name", "dealt")
    )
    if hot_keys:
        # Safe to broadcast: one row per salt bucket of a hot key, at most 16 times the shuffle partition count.
        aliases = named.filter(F.col("dealt").isNotNull()).select(
            "name", F.min("name").over(Window.partitionBy("dealt")).alias("least")
        )
        named = named.join(F.broadcast(aliases), "name", "left").withColumn(
            "name", F.coalesce("least", "name")
        )
    return named.select("document", "place", "last", "name")
