"""Helpers that reduce data movement in joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

_BLOOM_FILTER_WORDS = 1 << 20


def force_shuffle_join(df: DataFrame, unless: bool = False) -> DataFrame:
    """Hint a sort-merge join for the next join, even if one side looks small enough to broadcast.

    A broadcast passes through the driver. That is worthwhile when it avoids shuffling a much larger table, but not
    for similarly sized tables, or when a growing table would be rebroadcast for every small batch.
    """
    return df if unless else df.hint("merge")


def with_bloom_filter_flag(
    df: DataFrame, key: Sequence[str | Column], keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for every row whose `key` may be in `keys`. The key types must match.

    `df` is not shuffled: the keys populate a fixed-size Bloom filter of 2^26 bits, which is broadcast.
    The false positive rate equals the fraction of bits set, so callers must follow up with an exact match.
    """
    word_index = expr(f"pmod(shiftright(_hash, 6), {_BLOOM_FILTER_WORDS})")
    hashed = keys.select(xxhash64(*keys.columns).alias("_hash"))
    bloom = hashed.groupBy(word_index.alias("_word")).agg(
        expr("bit_or(shiftleft(1L, int(_hash & 63))) AS _bits")
    )
    joined = df.withColumn("_hash", xxhash64(*key)).join(
        broadcast(bloom), word_index == col("_word"), "left"
    )
    return joined.select(
        *df.columns, expr("bit_get(_bits, int(_hash & 63)) <=> 1").alias(flag_col)
    )
