"""Test suffix arrays against naive suffix sorting, and passage removal against brute-force window counts."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    brute_force_remove_repeats,
)
from tillbook.llm import ragged
from tillbook.llm.anchors import find_anchor_runs
from tillbook.llm.induced_sorting import permuted_lcp, suffix_array
from tillbook.llm.repeated_passages import remove_repeated_passages

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"ab", b"aab", b"abaab" * 5])
).map(b"".join)


def assert_matches_brute_force(docs, window=400, **options):
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            docs.withColumn("original", docs.text), window, **options
        )
    )
    expected = brute_force_remove_repeats([row.original for row in rows], window)
    assert [(row.kept_bytes, row.removed_spans) for row in rows] == expected
    return rows


@settings(max_examples=300)
@given(st.binary() | repetitive_bytes)
def test_suffix_array_and_lcp_match_reference(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert list(order) == sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [text[start:] for start in order]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert list(permuted_lcp(data, order)[order]) == expected_lcp


def test_suffix_array_handles_deep_recursion():
    previous, text = b"b", b"a"
    while len(text) < 5000:
        previous, text = text, text + previous
    text += generate_text(1, 500).encode() * 2
    assert list(suffix_array(np.frombuffer(text, np.uint8))) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(max_examples=200)
@given(st.lists(repetitive_bytes), st.sampled_from([(1, 1), (6, 3), (12, 9), (20, 20)]))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, lengths):
    window, anchor_bytes = lengths
    anchors, positions = {}, []
    runs = find_anchor_runs(
        *ragged.flatten_bytes(pa.array(texts, pa.binary())), window, anchor_bytes
    )
    for row, anchor, run_start, n_bytes, may_repeat in zip(*runs):
        starts = range(run_start, run_start + n_bytes - window + 1)
        windows = [texts[row][start : start + window] for start in starts]
        assert all(anchors.setdefault(content, anchor) == anchor for content in windows)
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(row, start) for start in starts]
    assert positions == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


def test_window_threshold_overlaps_document_boundaries_and_split_characters(spark):
    letters = generate_text(1, 400).replace("é", "e")
    exact = letters[:400]
    short = letters[400:799]
    split_text = letters[800:1300]
    texts = [
        f"A{exact}B",
        f"C{exact}D",
        f"A{short}B",
        f"C{short}D",
        split_text[:250],
        split_text[250:],
        split_text,
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "ab" * 201,
        f"{letters[1300:1700]}é",
        f"{letters[1300:1700]}è",
        *EDGE_CASE_TEXTS,
    ]
    rows = assert_matches_brute_force(documents(spark, texts))
    assert [row.text for row in rows] == [
        "AB",
        "CD",
        *texts[2:8],
        "",
        "",
        "�",
        "�",
        *EDGE_CASE_TEXTS,
    ]


def test_long_texts_and_duplicate_rows(spark):
    passage = generate_text("passage", 90)
    docs = documents(
        spark,
        [
            f"{passage} {generate_text(1, 30_000)} {passage}",
            "z" * 100_000,
            generate_text(2, 100),
        ],
    )
    assert [
        row.text
        for row in assert_matches_brute_force(docs.union(docs.filter("doc_id = 2")))
    ][1:] == [""] * 3


@pytest.mark.parametrize("window, shard_bytes", [(400, 20_000), (12, 50)])
def test_hot_anchors_are_split_without_missing_repeats(
    spark, large_run, window, shard_bytes
):
    rng = random.Random(1)
    passage = generate_text(1, 200)

    def make_noise():
        return "".join(rng.choices("ab", k=window // 2))

    texts = [
        make_noise()
        + passage[rng.randrange(9) :][: window + rng.randint(-9, 3)]
        + make_noise()
        for _ in range(200)
    ]
    assert_matches_brute_force(
        documents(spark, texts + texts[:1] * 100), window, shard_bytes=shard_bytes
    )
