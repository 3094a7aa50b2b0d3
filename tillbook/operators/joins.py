"""Equi-joins that salt hot keys to distribute them across tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which
is not the case when one side has just been aggregated on the join key. These joins do not rely on AQE.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sizing import fits_broadcast, get_shuffle_partitions

_PROBE_FRACTION = 0.01
_MIN_PROBE_HITS = 20

# Hashes of the keys that would overload a shuffle partition, grouped by their number of salt buckets.
HotKeys = dict[int, list[int]]


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared column names, optionally with null-safe equality."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    spread_right_by: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Join with salting to handle key skew on the left side. Returns the same rows as ``join_on``.

    Left rows with a hot key are assigned to salt buckets by hashing their ``spread_by`` columns, and the
    matching right rows are replicated to every bucket. For an inner join, pass ``spread_right_by`` to
    handle skew on both sides. Salting is skipped if either side is small enough to broadcast.

    Hot key detection scans the key columns an extra time, so checkpoint inputs that are expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        spread_right_by and how != "inner"
    ):
        raise ValueError(f"a {how} join would return the copied rows")
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            "equal keys hash alike only if they have the same type on both sides"
        )
    salt_cols = []
    if fits_broadcast(right):
        right = F.broadcast(right)
    elif not fits_broadcast(left):
        left_hot_keys = find_hot_keys(left, keys)
        right_hot_keys = find_hot_keys(right, keys) if spread_right_by else {}
        if left_hot_keys:
            salt_cols.append("_left_salt")
            left, right = _add_salt(
                left, right, keys, left_hot_keys, spread_by, salt_cols[-1]
            )
        if right_hot_keys:
            salt_cols.append("_right_salt")
            right, left = _add_salt(
                right, left, keys, right_hot_keys, spread_right_by, salt_cols[-1]
            )
    return join_on(left, right, [*keys, *salt_cols], how, nulls_match=nulls_match).drop(
        *salt_cols
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys whose row count exceeds a quarter of an average shuffle partition.

    This threshold allows at most four hot keys per partition, which bounds the data collected to the driver.
    Frequencies are estimated from a sample; sampling error affects only load balance, never correctness.
    """
    max_hot_keys = 4 * get_shuffle_partitions(df)
    sampled_keys = (
        df.select(*keys)
        .sample(_PROBE_FRACTION, seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"))
    )
    frequent_keys = (
        sampled_keys.rollup("key_hash")
        .count()
        .filter(F.col("count") >= _MIN_PROBE_HITS)
    )
    key_counts = dict(
        frequent_keys.orderBy(F.desc("count")).limit(max_hot_keys + 1).collect()
    )
    sample_size = key_counts.pop(None, 0)
    hot_keys = {}
    for key_hash, count in sorted(key_counts.items()):
        if count * max_hot_keys > sample_size:
            # Powers of two limit the number of distinct bucket counts, which keeps the salting expression small.
            n_buckets = 2 ** math.ceil(
                math.log2(2 * max_hot_keys * count / sample_size)
            )
            hot_keys.setdefault(n_buckets, []).append(key_hash)
    return hot_keys


def salt_bucket_count(hot: HotKeys, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
    key_hash = F.xxhash64(*keys)
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), n_buckets)
            for n_buckets, hashes in hot.items()
        ),
        F.lit(1),
    )


def _add_salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    n_buckets = salt_bucket_count(hot, keys)
    # Use a hash rather than a random number so the salt is deterministic across task retries.
    return (
        skewed.withColumn(salt_col, F.pmod(F.hash(*spread_by), n_buckets)),
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))),
    )
