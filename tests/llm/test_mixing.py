"""Tests for source mixing against hand-computed targets, and for the guarantees of pivotal sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import SCHEMA, collect_sorted_by_id, documents
from tillbook.llm import mixing, pivotal

WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_round_robin_in_code_point_order(spark):
    weights = mixing.assign_round_robin_weights(
        documents(spark, "abcde", [None, "a", "B", "é", "a10"]), (5, 2, 1)
    )
    assert_same_rows(
        weights, [("B", 5.0), ("a", 2.0), ("a10", 1.0), ("é", 5.0), (None, 2.0)]
    )


@pytest.mark.parametrize(
    "share, targets",
    [
        (0.01, [5, 2, 1, 2, 0, 0]),
        (1, [30, 330, 640 / 3, 1280 / 3, 0, 0]),
        (9, [30, 330, 1200, 1200, 0, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, share, targets):
    names = ["tiny", "small", "large", None, "empty", "unlisted"]
    sources = make_df(
        spark, zip(names, [10, 110, 400, 400, 0, 80]), "source string, source_size long"
    )
    weights = make_df(spark, zip(names, [5, 2, 1, 2, 5]), WEIGHTS_SCHEMA)
    targets_df = mixing.compute_source_targets(sources, weights, share, max_copies=3)
    assert_same_rows(
        targets_df.select("source", "target"), zip(names, map(float, targets))
    )


def test_pivotal_tournament_preserves_total_mass_and_expected_values():
    sizes = np.array([1.0, 5, 20, 3, 3, 100, 7])
    fractions = np.array([0.5, 0.1, 0.9, 0.3, 0.999, 0.2, 0.6])
    n_nodes = 40_000
    draws = np.random.default_rng(1).integers(0, 2**64, 7 * n_nodes, np.uint64)
    offsets = 7 * np.arange(n_nodes + 1)
    result = pivotal.run_pivotal_tournament(
        draws, np.tile(sizes, n_nodes), np.tile(sizes * fractions, n_nodes), offsets
    )
    masses, undecided = (values.reshape(n_nodes, 7) for values in result)
    assert (undecided.sum(axis=1) == 1).all() and (
        (masses == 0) | (masses == sizes) | undecided
    ).all()
    assert np.allclose(masses.sum(axis=1), sizes @ fractions)
    assert masses.mean(axis=0) / sizes == pytest.approx(fractions, abs=0.01)


def test_multilevel_sample_is_within_half_max_unit_size_of_target(spark, large_run):
    unit_id = F.col("id")
    units_df = spark.range(3000).select(
        F.when(unit_id % 3 > 0, unit_id % 7), unit_id, unit_id % 10 + 1, F.lit(0.37)
    )
    units_df = units_df.toDF("group", "unit", "size", "fraction")
    sampled_df = pivotal.pivotal_sample(units_df, node_bits=4)
    sampled_sizes = dict(
        units_df.join(sampled_df, "unit").groupBy("group").sum("size").collect()
    )
    for group, size in units_df.groupBy("group").sum("size").collect():
        assert abs(sampled_sizes[group] - 0.37 * size) <= 5
    assert_same_rows(
        pivotal.pivotal_sample(units_df.repartition(5), node_bits=4), sampled_df
    )
    assert set(pivotal.pivotal_sample(units_df, seed=1, node_bits=4).collect()) != set(
        sampled_df.collect()
    )


def test_mix_meets_source_targets_with_whole_documents(spark):
    texts = [None, " ", *("word " * (i % 9 + 1) for i in range(600))]
    docs = documents(spark, texts, ["hot"] * 12 + ["rare", None, None, None])
    plan_df = mixing.plan_mix(
        docs, make_df(spark, [("hot", 1), ("rare", 5), (None, 1)], WEIGHTS_SCHEMA)
    )
    rows = collect_sorted_by_id(plan_df)
    sampled_sizes = Counter()
    for row in mixing.explode_copies(plan_df).collect():
        sampled_sizes[row.source] += row.size
    assert [row.copies for row in rows[:2]] == [0, 0]
    for row in rows[2:]:
        assert abs(sampled_sizes[row.source] - row.target) <= 4.5
        assert abs(row.copies - row.target / row.source_size) < 1
    assert {row.copies for row in rows if row.source == "rare"} == {3}


@pytest.mark.parametrize("n_rows, low, high", [(10, 4, 6), (1000, 412, 588)])
def test_copy_counts_of_duplicate_rows_are_rounded_individually(
    spark, large_run, n_rows, low, high
):
    base_rows = [(None, "three short words", "low"), (7, "three short words", "high")]
    docs = make_df(
        spark,
        [(*row, f"{tag:04}") for row in base_rows for tag in range(n_rows)],
        f"{SCHEMA}, tag string",
    )
    weights = make_df(spark, [("low", 0.4123), ("high", 1.5877)], WEIGHTS_SCHEMA)
    rows = sorted(
        mixing.plan_mix(docs.repartition(3), weights).collect(), key=lambda row: row.tag
    )
    assert [row.copies for row in rows if row.source == "low"] == [1] * low + [0] * (
        n_rows - low
    )
    assert [row.copies for row in rows if row.source == "high"] == [2] * high + [1] * (
        n_rows - high
    )
