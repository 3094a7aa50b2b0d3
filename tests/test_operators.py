"""Test the operators against brute-force implementations and check partition balance under key skew."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.planning import physical_plan, spark_settings
from tillbook.operators import nesting, ranking
from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.operators.joins import find_hot_keys, join_on, salted_join
from tillbook.operators.narrowing import filter_by_keys, prefilter_by_keys
from tillbook.operators.quantiles import get_values_at_ranks
from tillbook.sources.dataset import read_collections


def make_skewed_df(spark, num_rows, id_col, hot_key):
    """Build a DataFrame of numbered rows in which every third row has ``hot_key``."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 1000)
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias(id_col))


def max_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key, nulls_match", [(7, False), (None, False), (None, True)]
)
def test_salted_join_matches_unsalted_join(spark, large_run, how, hot_key, nulls_match):
    left = make_skewed_df(spark, 900, "row", hot_key)
    right = make_df(
        spark,
        [(7, "a"), (7, "b"), (None, "c"), (8, "d"), (-1, "e")],
        "key long, label string",
    )
    salted = salted_join(
        left, right, ["key"], how, spread_by=["row"], nulls_match=nulls_match
    )
    assert "_left_salt" in physical_plan(salted)
    assert_same_rows(
        salted, join_on(left, right, ["key"], how, nulls_match=nulls_match)
    )


@pytest.mark.parametrize("right_hot_key", [7, 8])
def test_salted_join_with_hot_keys_on_both_sides(spark, large_run, right_hot_key):
    left = make_skewed_df(spark, 300, "row", 7)
    right = make_skewed_df(spark, 150, "other_row", right_hot_key)
    salted = salted_join(
        left, right, ["key"], spread_by=["row"], spread_right_by=["other_row"]
    )
    assert "_right_salt" in physical_plan(salted)
    assert_same_rows(salted, left.join(right, "key"))


def test_salted_join_balances_skewed_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with spark_settings(spark, settings):
        left = make_skewed_df(spark, 300_000, "row", 7)
        right = spark.range(1000).toDF("key")
        assert max_partition_share(left.join(right, "key")) > 0.33
        assert (
            max_partition_share(salted_join(left, right, ["key"], spread_by=["row"]))
            < 0.07
        )
        assert find_hot_keys(left, ["row"]) == {}


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    left = make_skewed_df(spark, 9, "row", 7)
    with pytest.raises(ValueError):
        salted_join(
            left, spark.range(9).toDF("key"), ["key"], "full", spread_by=["row"]
        )
    with pytest.raises(TypeError):
        salted_join(left, make_df(spark, [(7,)], "key int"), ["key"], spread_by=["row"])


def test_small_side_is_broadcast_instead_of_salted(spark):
    joined = salted_join(
        make_skewed_df(spark, 10**7, "row", 7),
        spark.range(10).toDF("key"),
        ["key"],
        spread_by=["row"],
    )
    assert "BroadcastHashJoin" in physical_plan(joined) and "salt" not in physical_plan(
        joined
    )


def test_rankings_put_nulls_last_and_order_names_by_code_point(spark):
    tied = [
        (name, 2)
        for name in ("Z", "a", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}", None)
    ]
    ordered = [*tied, ("", -1), ("A", None)]
    df = make_df(spark, ordered[::-1], "name string, value int")
    order = ranking.ranking_order("value", "name")
    expected = [(*row, position) for position, row in enumerate(ordered, start=1)]
    assert ranking.with_position(df, order).collect() == expected
    assert ranking.top_k(df, 3, order).collect() == expected[:3]
    assert df.agg(ranking.leader("value", "name")).first()[0] == "Z"


def test_positions_are_consecutive_across_partitions_and_break_ties(spark, large_run):
    ranked = ranking.with_position(
        make_skewed_df(spark, 6000, "row", 7), ranking.ranking_order("key", "row")
    )
    rows = ranked.collect()
    assert [row.position for row in rows] == list(range(1, 6001))
    assert rows == sorted(rows, key=lambda row: (-row.key, row.row))
    assert max_partition_share(ranked) < 0.2


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals(spark, large_run, by):
    df = make_skewed_df(spark, 3000, "row", None).withColumn(
        "value", F.nullif(F.col("row") % 7 - 3, F.lit(0))
    )
    groups = defaultdict(list)
    for row in (
        ranking.with_running_totals(df, ["value"], ["row"], by).orderBy("row").collect()
    ):
        groups[row.key if by else None].append(row)
    assert sum(map(len, groups.values())) == 3000
    for group in groups.values():
        expected = list(accumulate(row.value or 0 for row in group))
        assert [row.running_value for row in group] == expected
        assert {row.overall_value or 0 for row in group} == {expected[-1]}


def test_values_at_ranks(spark, large_run):
    rng = random.Random(1)
    groups = {
        "hot": [rng.randrange(500) for _ in range(1000)],
        None: [3, 1, 2],
        "single": [4],
    }
    rows_with_nulls = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, rows_with_nulls, "key string, value int")
    actual = get_values_at_ranks(
        df, ["key"], "value", lambda n: {"first": F.lit(1), "middle": n / 2, "last": n}
    )
    expected = [
        (key, min(values), median_low(values), max(values))
        for key, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_lookup_then_unwind_matches_flat_join(spark, awkward_dir):
    sales, customers = read_collections(spark, awkward_dir)
    args = (sales.drop("price"), customers, "customer_id", "id", "buyer")
    nested = nesting.lookup(*args)
    joined = nesting.lookup_and_unwind(*args)
    assert nested.schema["buyer"].dataType.elementType.names == customers.columns
    assert nested.count() == sales.count()
    assert_same_rows(nesting.unwind(nested, "buyer").select(*joined.columns), joined)


def component_sets(spark, edges):
    groups = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "node long, neighbour long")
    ).collect():
        groups[component].add(node)
    assert all(component in members for component, members in groups.items())
    return sorted(groups.values(), key=min)


def test_connected_components_of_long_sorted_chain_and_star(spark):
    chain = [(node, node + 1) for node in range(2000)]
    star = [(5000, leaf) for leaf in range(4000, 6000)]
    assert component_sets(spark, [*chain, *star, (9, 9), (9999, 9999)]) == [
        set(range(2001)),
        set(range(4000, 6000)),
    ]


def test_connected_components_of_random_graph(spark, large_run):
    rng = random.Random(2)
    edges = [rng.sample(range(400), 2) for _ in range(170)] + [
        (0, node) for node in range(1, 400, 5)
    ]
    expected = []
    for edge in edges:
        overlapping = [group for group in expected if group & set(edge)]
        expected = [group for group in expected if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    assert component_sets(spark, edges) == sorted(expected, key=min)


@pytest.mark.parametrize("min_count, block_size", [(1, 2048), (3, 7), (5, 16)])
def test_frequent_pairs_match_brute_force_with_large_baskets(
    spark, min_count, block_size
):
    rng = random.Random(3)
    baskets = [
        range(60),
        range(55),
        range(5, 60),
        *(rng.sample(range(30), rng.randrange(1, 8)) for _ in range(60)),
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [(owner, item) for owner, basket in enumerate(baskets) for item in basket]
    df = make_df(spark, rows, "owner int, item int")
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_count
    ]
    assert_same_rows(find_frequent_pairs(df, min_count, block_size), expected)


@pytest.mark.parametrize(
    "batch_size, pushed", [(3, "In(id, "), (2000, "GreaterThanOrEqual(id,")]
)
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, tmp_path, large_run, batch_size, pushed
):
    spark.range(100_000).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    batch = spark.range(batch_size + 1).select(
        F.nullifzero(F.col("id") * 37).cast("int").alias("id")
    )
    prefiltered = prefilter_by_keys(df, batch, "id")
    assert pushed in physical_plan(
        prefiltered
    ) and "SortMergeJoin" not in physical_plan(prefiltered)
    assert batch_size <= prefiltered.count() <= 1.01 * batch_size
    assert_same_rows(filter_by_keys(df, batch, "id"), batch.dropna())
