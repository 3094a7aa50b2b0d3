"""Filter a large table by the keys of a smaller batch without shuffling the whole table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sizing import fits_broadcast

_MAX_IN_LIST_KEYS = 256
# Maximum number of 64-bit words in the Bloom filter, which bounds the broadcast size.
_BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 4


def prefilter_by_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose non-null ``key`` occurs in ``batch``. Follow it with an exact join.

    An IN list for a few keys, or a range predicate otherwise, is pushed down so the scan skips most files
    and pages. Within the range, a Bloom filter drops nearly all non-matching rows map-side.
    """
    # Keys take several times more space in a hash table than in a compressed file.
    if fits_broadcast(df, times=5):
        return df
    batch_keys = batch.select(F.col(key).cast(df.schema[key].dataType)).dropna()
    if len(key_rows := batch_keys.take(_MAX_IN_LIST_KEYS + 1)) <= _MAX_IN_LIST_KEYS:
        return df.filter(F.col(key).isin([value for [value] in key_rows]))

    key_hash = F.xxhash64(key)
    word_idx = F.pmod(F.shiftright(key_hash, 32), F.lit(_BLOOM_FILTER_WORDS))
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), bit) for bit in bit_offsets),
    )
    bloom = F.broadcast(
        batch_keys.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    in_range = df.filter(
        F.col(key).between(*batch_keys.agg(F.min(key), F.max(key)).first())
    )
    return in_range.join(
        bloom,
        (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "left_semi",
    )


def filter_by_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` occurs in ``batch``."""
    return (
        prefilter_by_keys(df, batch, key)
        .join(batch.select(key).distinct(), key, "left_semi")
        .select(*df.columns)
    )
