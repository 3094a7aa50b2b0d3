"""Test sketch estimates against exact Jaccard similarity, and connected components against a brute-force reference."""

from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_sorted_by_id,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
    shingles,
)
from tillbook.llm import hyperminhash, near_duplicates, ragged
from tillbook.llm.near_duplicates import mark_near_copies
from tillbook.llm.rare_shingles import rare_shingle_buckets
from tillbook.llm.shingles import WordBatch
from tillbook.llm.tile_links import SimilarityConfig


def make_sketch_pairs(
    n_pairs: int, n_shared: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    sizes = np.full(n_pairs, n_shared + n_unique)
    sides = hashes[:, : sizes[0]], hashes[:, n_unique:]
    return (
        *(
            hyperminhash.sketch(np.sort(side).ravel(), ragged.lengths_to_offsets(sizes))
            for side in sides
        ),
        sizes,
    )


def assert_matches_brute_force(spark, texts, threshold_pct, **options):
    rows = collect_sorted_by_id(
        mark_near_copies(
            documents(spark, texts), SimilarityConfig(threshold_pct), **options
        )
    )
    assert [row.component_id for row in rows] == brute_force_components(
        texts, threshold_pct
    )
    assert [row.n_shingles for row in rows] == [len(shingles(text)) for text in texts]
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


@settings(max_examples=100)
@given(
    st.lists(
        st.none()
        | st.text("aAbÉ\0 \n", max_size=60)
        | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
    )
)
def test_shingle_set_intersections_match_reference(texts):
    words = WordBatch(pa.array(texts, pa.string()))
    expected_sets = [shingles(text, 3) for text in texts]
    for values, offsets in (words.hashed_shingles(3), words.numbered_shingles(3)):
        sets = [set(values[start:stop]) for start, stop in pairwise(offsets)]
        assert list(np.diff(offsets)) == list(map(len, expected_sets))
        assert [len(a & b) for a in sets for b in sets] == [
            len(a & b) for a in expected_sets for b in expected_sets
        ]


@pytest.mark.parametrize(
    "n_shared, n_own", [(16, 2), (160, 20), (8000, 1000), (1000, 2000)]
)
def test_jaccard_estimate_is_unbiased_and_within_error_bound(n_shared, n_own):
    left, right, sizes = make_sketch_pairs(300, n_shared, n_own)
    estimates, n_buckets = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    expected = n_shared / (n_shared + 2 * n_own)
    assert estimates.mean() == pytest.approx(expected, abs=0.005)
    assert (
        abs(estimates - expected) < 4.5 * np.sqrt(expected * (1 - expected) / n_buckets)
    ).all()


def test_expected_collisions_match_observed_collisions():
    left, right, sizes = make_sketch_pairs(3000, 0, 2000)
    assert (left == right).sum() == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes).sum(), rel=0.2
    )


@pytest.mark.parametrize("n_shared, n_own", [(8, 1), (80, 10), (800, 100)])
def test_pairs_at_threshold_share_an_lsh_band(n_shared, n_own):
    left, right, _ = make_sketch_pairs(2000, n_shared, n_own)
    width = hyperminhash.band_width(0.8)
    for a, b, band in zip(
        left, right, hyperminhash.first_shared_band(left, right, width)
    ):
        assert (a == b)[band * width : (band + 1) * width].all()


def test_threshold_boundary_transitive_chains_and_edge_cases(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 60_000)
    boundary_texts = [
        generate_text(3, 24),
        generate_text(3, 21),
        generate_text(4, 23),
        generate_text(4, 20),
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    same_sets = ["a b", "A\tB", "a b c", "É", "é", "x y " * 5, "x y " * 50]
    texts = [
        *boundary_texts,
        *chain,
        *same_sets,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    assert_matches_brute_force(spark, texts, 85)


@pytest.mark.parametrize("crowded_blocks", [1, 99])
def test_skewed_buckets_preserve_components_when_regrouped_or_tiled(
    spark, large_run, monkeypatch, crowded_blocks
):
    monkeypatch.setattr(near_duplicates, "_CROWDED_BLOCKS", crowded_blocks)
    original = generate_text(1, 150)
    variants = [
        replace_random_words(original, seed, 1 + seed % 7) for seed in range(150)
    ]
    derived_variants = [
        replace_random_words(variant, "again", 3) for variant in variants
    ]
    texts = [*variants, *derived_variants, *[original] * 150]
    assert 10 < len(set(brute_force_components(texts, 80))) < 150
    assert_matches_brute_force(spark, texts, 80, block_load=2**12)


def test_rare_shingle_buckets_have_full_recall_and_few_false_positives(spark):
    variants = [
        replace_random_words(generate_text(1, 150), seed, 4 + seed % 3)
        for seed in range(100)
    ]
    texts = variants + [
        " ".join(text.split()[: 110 + i % 40]) for i, text in enumerate(variants)
    ]
    buckets = defaultdict(set)
    sets = [shingles(text) for text in texts]
    for row in rare_shingle_buckets(
        make_df(spark, enumerate(texts), "node long, text string"), SimilarityConfig()
    ).collect():
        buckets[row.node].add(row.bucket)
    pairs = list(combinations(range(len(texts)), 2))
    matches = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    candidates = {(a, b) for a, b in pairs if buckets[a] & buckets[b]}
    assert (
        len(matches) > 50 and matches <= candidates and len(candidates) < len(pairs) / 5
    )


def test_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 100)
    rows = [
        (None, text, "a"),
        (7, replace_random_words(text, 1, 1), "a"),
        (7, replace_random_words(text, 1, 1), "b"),
        (3, "", "a"),
        (3, "", "a"),
    ]
    marked_df = mark_near_copies(make_df(spark, rows, SCHEMA)).select(
        "doc_id", "component_id", "kept"
    )
    assert_same_rows(
        marked_df,
        [(None, 7, False), (7, 7, True), (7, 7, False), (3, 3, True), (3, 3, False)],
    )
