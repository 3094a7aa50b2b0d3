"""Exact substring deduplication: remove long repeated passages from a corpus using sharded suffix arrays.

A corpus-wide suffix array does not fit in memory, and arbitrary sharding would miss duplicates
across shards, so the data is sharded by content:

1. Group consecutive windows into runs that share an anchor (``anchors.py``). A run whose anchor is
   unique in the corpus cannot contain a repeated window.
2. Extract the remaining runs as byte segments and deduplicate them, keeping an occurrence count.
3. Partition the segments by anchor. Within each shard, a suffix array and its longest common prefix
   (LCP) array (``induced_sorting.py``) group byte-identical windows.
4. Recursively split skewed anchors using longer anchors until their segments fit in a shard.

Hashes only determine partitioning, so collisions can add work but cannot cause false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import ragged
from tillbook.llm.anchors import find_anchor_runs
from tillbook.llm.documents import let, materialize, text_or_empty
from tillbook.llm.induced_sorting import permuted_lcp, suffix_array
from tillbook.llm.keys import KeyedDocuments
from tillbook.llm.workers import Columns, map_batches, map_groups
from tillbook.operators.joins import salted_join

_INITIAL_ANCHOR_BYTES = 64


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including those in other rows, in duplicate rows and overlapping within
    one text. Matches never span rows and are computed on the original input.

    Adds ``removed_spans`` (``start`` and ``stop`` of each maximal span, as UTF-8 byte offsets) and
    ``kept_bytes``, which may contain partial characters. In ``text`` these are replaced with U+FFFD.
    Null or empty texts are unchanged and have empty ``kept_bytes``. Long texts are not truncated, empty
    input gives empty output, and added columns overwrite existing columns of the same name.
    """
    keyed_docs = KeyedDocuments(docs)
    text_bytes = text_or_empty().cast("binary")
    texts = keyed_docs.texts().select(
        F.col("document").alias("owner"), text_bytes.alias("data"), "copies"
    )
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, min(_INITIAL_ANCHOR_BYTES, (min_bytes + 1) // 2), shard_bytes
    )
    spans = repeated_spans.groupBy(F.col("owner").alias("document")).agg(
        let(F.sort_array(F.collect_set(F.struct("start", "stop"))), _merged).alias(
            "removed_spans"
        )
    )
    return (
        keyed_docs.attach(materialize(spans))
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .withColumn(
            "kept_bytes",
            let(text_bytes, lambda data: _remove_spans(data, F.col("removed_spans"))),
        )
        .withColumn(
            "text",
            F.when(
                F.col("text").isNotNull(),
                F.make_valid_utf8(F.col("kept_bytes").cast("string")),
            ),
        )
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ``start`` and ``stop`` of each run of repeated windows, given ``owner``, ``data`` and ``copies``."""
    segment_id = F.unhex(F.sha2("data", 256))
    candidates = materialize(_find_candidate_segments(texts, window, anchor_bytes))
    segments = materialize(
        candidates.groupBy("anchor", "data")
        .agg(F.sum("copies").alias("copies"))
        .withColumns({"owner": segment_id, "size": F.length("data")})
    )
    # A window-length anchor identifies a single string, whose few segments cannot be split further.
    splittable = F.lit(anchor_bytes < window)
    anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors = materialize(
        anchor_sizes.filter(splittable & (F.col("size") > shard_bytes)).select("anchor")
    )

    def search_segments(df: DataFrame) -> DataFrame:
        search_func = partial(_search_shards, window=window, shard_bytes=shard_bytes)
        return map_groups(
            df, ["anchor"], search_func, "owner binary, start int, stop int"
        )

    if skewed_anchors.isEmpty():
        matches = search_segments(segments)
    else:
        within_limit, oversized = (
            salted_join(segments, skewed_anchors, ["anchor"], how, spread_by=["owner"])
            for how in ("left_anti", "left_semi")
        )
        next_anchor_bytes = window - (window - anchor_bytes) // 4
        oversized_matches = _find_repeated_spans(
            materialize(oversized.select("owner", "data", "copies")),
            window,
            next_anchor_bytes,
            shard_bytes,
        )
        matches = search_segments(within_limit).unionByName(oversized_matches)

    locations = candidates.select("owner", "offset", segment_id.alias("segment"))
    matches = materialize(matches.withColumnRenamed("owner", "segment"))
    return salted_join(
        locations, matches, ["segment"], spread_by=["owner", "offset"]
    ).select(
        "owner",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "stop")),
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the ``anchor``, ``offset`` and ``data`` of each run of windows that may contain a duplicate."""

    def compute_anchor_runs(batch: pa.RecordBatch) -> Columns:
        rows, *run_columns = find_anchor_runs(
            *ragged.flatten_bytes(batch["data"]), window, anchor_bytes
        )
        return batch["owner"].take(rows), batch["copies"].take(rows), *run_columns

    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, copies long, anchor long, offset int, length int, recurs boolean"
    runs = materialize(map_batches(texts, compute_anchor_runs, schema))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("count")
    )
    repeated_anchors = anchor_counts.filter(F.col("count") > 1).select("anchor")
    candidate_runs = (
        salted_join(
            runs,
            repeated_anchors,
            ["anchor"],
            "left_semi",
            spread_by=["owner", "offset"],
        )
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_set(F.struct("offset", "length", "anchor"))).alias(
                "runs"
            )
        )
    )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "data", data.substr(run["offset"] + 1, run["length"])
            ),
        )

    segments = texts.join(materialize(candidate_runs), "owner").select(
        "owner", "copies", F.inline(let(F.col("data"), extract_segments))
    )
    return segments.drop("length")


def _search_shards(
    batch: pa.RecordBatch, anchors: np.ndarray, window: int, shard_bytes: int
) -> Iterator[Columns]:
    for shard in ragged.chunk_slices(
        ragged.flatten_bytes(batch["data"])[1][anchors], shard_bytes
    ):
        segments = batch[anchors[shard.start] : anchors[shard.stop]]
        rows, starts, stops = _find_shard_repeats(
            *ragged.flatten_bytes(segments["data"]),
            segments["copies"].to_numpy(),
            window,
        )
        yield segments["owner"].take(rows), starts, stops


def _find_shard_repeats(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and stop of each run of repeated windows in one shard."""
    suffixes = suffix_array(data)
    group_ids = np.cumsum(permuted_lcp(data, suffixes)[suffixes] < window)
    rows = ragged.row_indices(offsets)
    in_bounds = np.arange(len(data)) + window <= offsets[rows + 1]
    occurrences = np.bincount(group_ids, (copies[rows] * in_bounds)[suffixes])
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffixes] = occurrences[group_ids] > 1

    starts = np.flatnonzero(is_repeated & in_bounds)
    is_run_start = ragged.run_start_mask(starts - np.arange(len(starts)), rows[starts])
    first = starts[is_run_start]
    last = starts[np.roll(is_run_start, -1)]
    return (
        rows[first],
        first - offsets[rows[first]],
        last + window - offsets[rows[first]],
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["start"] > F.get(spans, i - 1)["stop"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["stop"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(data))
    # Spark can only join arrays of strings. Casts between string and binary do not validate or alter the bytes.
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", parts).cast("binary")
