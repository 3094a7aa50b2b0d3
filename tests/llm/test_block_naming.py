"""Tests for block-based exact deduplication, checked against direct text comparison."""

import re
from collections import defaultdict
from itertools import product

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tillbook.llm.block_naming import mark_exact_copies


def expected_dedup_rows(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(doc_id)
    by_keep_id = {
        min(ids, key=lambda doc_id: -len(texts[doc_id] or "")): ids
        for ids in groups.values()
    }
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for keep_id, ids in by_keep_id.items()
        for doc_id in ids
    ]


def run_exact_dedup(docs, **options):
    return mark_exact_copies(docs, **options).select(
        "doc_id", "keep_id", "group_size", "kept"
    )


def test_distinguishes_all_short_strings_despite_block_skew(spark, large_run):
    strings = [
        "".join(letters)
        for length in range(10)
        for letters in product("a\0", repeat=length)
    ]
    texts = [
        *strings,
        *(" ".join(string) for string in strings[::3]),
        *["aaaaaaaaa"] * 700,
    ]
    assert_same_rows(
        run_exact_dedup(documents(spark, texts), block_bytes=2),
        expected_dedup_rows(texts),
    )


def test_deduplicates_edge_case_and_long_texts(spark):
    text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text,
        text.replace(" ", "\r\n"),
        text + "x",
        "x" + text[1:],
        "a b",
        "ab",
    ]
    assert_same_rows(
        run_exact_dedup(documents(spark, texts)), expected_dedup_rows(texts)
    )


def test_keeps_one_row_per_text_with_duplicate_rows_and_reused_or_null_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "w"),
        (1, "b", "x"),
        (None, "a", "x"),
        (None, "c", "x"),
        (None, "c", "x"),
    ]
    marked_df = mark_exact_copies(make_df(spark, rows, SCHEMA))
    assert marked_df.count() == len(rows)
    assert_same_rows(
        marked_df.filter("kept").drop("kept"),
        [(1, "a", "w", 1, 3), (1, "b", "x", 1, 1), (None, "c", "x", None, 2)],
    )


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = collect_sorted_by_id(
        run_exact_dedup(documents(spark, ["ab", "a b", "a\tb", None, " "]))
    )
    assert [row.keep_id for row in rows] == [1, 1, 1, 4, 4]
