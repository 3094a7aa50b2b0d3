"""Compute exact token counts, distributing long documents across tasks.

Long texts are split into overlapping chunks that are tokenized independently, with offsets. A chunk
that starts mid-word begins with incorrect tokens, but realigns with the previous chunk somewhere in
their overlap. The counts are merged at that point.

Matching tokens alone do not prove alignment, so the merge point must be a pre-token boundary in both
encodings: no BPE merge crosses it, and the pre-tokenizer continues from it without lookbehind. By
induction, the earlier chunk is correct up to that boundary, provided it is far enough from the chunk's
truncated end, so the later chunk is correct from there on. If an overlap has no such boundary, the
document is retried with larger overlaps, in the worst case as a single chunk.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding

from tillbook.llm.documents import materialize, text_or_empty
from tillbook.llm.keys import DOCUMENT_KEY, KeyedDocuments
from tillbook.llm.vocabulary import TokenizerFile, library_encoder, library_tokenizer
from tillbook.llm.workers import Columns, map_batches, map_partitions, make_arrow_udf
from tillbook.operators.frames import union_by_name

_OVERLAP_GROWTH_FACTOR = 8
# Maximum number of characters the pre-tokenizer reads past a pre-token to determine where it ends.
_LOOK_AHEAD = 3
_BOUNDARY_MAP_TYPE = "map<bigint, int>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 2**15, overlap: int = 128
) -> DataFrame:
    """Add ``n_tokens``: the ``tokenizers`` library's count for each full text, without adding special tokens.

    Null or empty texts count as 0, and duplicate rows get the same count. The result is independent of
    ``chunk_chars`` and the initial ``overlap``. Single-chunk texts need no merging and are not shuffled.
    The tokenizer must not have a normalizer, since a split could then affect text far from the boundary.
    Long texts are not truncated, empty input gives empty output, and an existing ``n_tokens`` is overwritten.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    file = TokenizerFile(docs.sparkSession, tokenizer_path)
    if file.load(library_tokenizer).normalizer:
        raise ValueError(
            f"{tokenizer_path} normalises its input; count the ids of bpe.encode instead"
        )
    text = F.make_valid_utf8(text_or_empty())
    is_long = F.octet_length(text_or_empty()) > chunk_chars

    keyed_docs = KeyedDocuments(docs)
    pending = long_texts = (
        keyed_docs.texts().filter(is_long).select("document", text.alias("text"))
    )
    count_dfs = []
    while True:
        attempt = materialize(
            _merge_chunk_counts(
                _tokenize_chunks(pending, file, max(chunk_chars, overlap), overlap)
            )
        )
        count_dfs.append(attempt.filter("aligned").drop("aligned"))
        unaligned = attempt.filter(~F.col("aligned"))
        if unaligned.isEmpty():
            break
        pending = long_texts.join(unaligned, "document", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR

    count_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: file.load(library_encoder).encode(texts).value_lengths(),
        "int",
    )
    short_docs = (
        docs.filter(~is_long)
        .drop("n_tokens")
        .withColumn("n_tokens", count_udf(text).cast("long"))
    )
    return short_docs.union(
        keyed_docs.attach(union_by_name(count_dfs), onto=docs.filter(is_long))
    )


def _tokenize_chunks(
    texts: DataFrame, file: TokenizerFile, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's ``n_tokens`` and, for both overlaps, a map of pre-token text offset to token index."""

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = [
                (row, start, text[start : start + stride + overlap])
                for row, text in enumerate(batch["text"].to_pylist())
                for start in range(0, max(1, len(text) - overlap), stride)
            ]
            rows, starts, chunk_texts = zip(*chunks)
            yield batch["document"].take(np.array(rows)), starts, chunk_texts

    chunks = map_partitions(
        texts, split_into_chunks, f"document {DOCUMENT_KEY}, start long, text string"
    )
    return map_batches(
        chunks.repartition("document", "start"),
        partial(_encode_batch, file=file, stride=stride, overlap=overlap),
        f"document {DOCUMENT_KEY}, start long, n_tokens int, head {_BOUNDARY_MAP_TYPE}, tail {_BOUNDARY_MAP_TYPE}",
    )


def _encode_batch(
    batch: pa.RecordBatch, file: TokenizerFile, stride: int, overlap: int
) -> Columns:
    tokenizer = file.load(library_tokenizer)
    max_added_token_chars = max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    safe_overlap = overlap - max_added_token_chars - _LOOK_AHEAD
    counts, heads, tails = [], [], []
    for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        counts.append(len(encoding))
        heads.append(
            [
                (start + offset, index)
                for offset, index in _iter_pretoken_boundaries(
                    encoding, 0, safe_overlap
                )
            ]
        )
        tails.append(
            [
                (start + offset, index)
                for offset, index in _iter_pretoken_boundaries(
                    encoding, stride, stride + safe_overlap
                )
            ]
        )
    return batch["document"], batch["start"], counts, heads, tails


def _iter_pretoken_boundaries(
    encoding: Encoding, start: int, stop: int
) -> Iterator[tuple[int, int]]:
    """Yield the character offset and token index of each pre-token that begins in ``[start, stop)``."""

    def get_char_offset(index: int) -> int:
        return encoding.token_to_chars(index)[0]

    indices = range(len(encoding))
    for index in indices[
        bisect_left(indices, start, key=get_char_offset) : bisect_left(
            indices, stop, key=get_char_offset
        )
    ]:
        if index == 0 or encoding.token_to_word(index) != encoding.token_to_word(
            index - 1
        ):
            yield get_char_offset(index), index


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum ``n_tokens`` per document, counting overlaps once, and flag whether all adjacent chunks are ``aligned``."""
    # Duplicate input rows produce duplicate chunks.
    chunks = chunks.repartition("document").dropDuplicates(["document", "start"])
    chunks_with_next = chunks.withColumn(
        "next", F.lead("head").over(Window.partitionBy("document").orderBy("start"))
    )
    boundary = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    is_last = F.col("next").isNull()
    net_tokens = F.when(is_last, F.col("n_tokens")).otherwise(
        F.col("tail")[boundary] - F.col("next")[boundary]
    )
    return chunks_with_next.groupBy("document").agg(
        F.sum(net_tokens).alias("n_tokens"),
        F.bool_and(is_last | boundary.isNotNull()).alias("aligned"),
    )
