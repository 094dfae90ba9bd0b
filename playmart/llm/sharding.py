"""Sharding by jump consistent hashing.

The hash is from Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). Each key seeds an
increasing pseudorandom sequence of shard ids and is assigned the last one in range. No lookup table is needed,
and growing from n to m shards moves only the fraction (m - n) / m of keys that belong in the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from playmart.operators.numbering import number_rows

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id, from 0 to `n_shards` - 1, of each unsigned 64-bit key."""
    shards = np.zeros(len(keys), np.int32)
    active, states = np.arange(len(keys)), keys
    while len(active):
        states = states * _MULTIPLIER + 1
        next_shards = (shards[active] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = next_shards < n_shards
        active = active[in_range]
        states = states[in_range]
        shards[active] = next_shards[in_range]
    return shards


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard id for a key of any type. Equal keys map to the same shard, as do all nulls."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row number within the shard, ordered by `key`.

    Existing columns with those names are replaced. Null keys sort first, ties are broken deterministically by row
    content, and empty input gives empty output. Rows are numbered using range partitioning, so neither a shard
    nor a hot key has to be processed by a single task.
    """
    packed = df.drop("shard", "slot").select(
        col(key).alias("key"), struct("*").alias("row")
    )
    sharded = packed.withColumns(
        {
            "shard": shard_for_key("key", n_shards),
            "tie": xxhash64(col("row").cast("string")),
        }
    )
    numbered = number_rows(sharded, ["shard", "key", "tie"], "position")
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (col("position") - col("first")).alias("slot")
    return numbered.join(broadcast(shard_offsets), "shard").select(
        "row.*", "shard", slot
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write Parquet files partitioned into `shard=<n>` directories under `path`, which must not exist yet."""
    sharded = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def find_rows_to_reshard(
    sharded: DataFrame, n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose `shard` changes when resharding to `n_shards`, with their `new_shard`."""
    return sharded.withColumn("new_shard", shard_for_key(key, n_shards)).filter(
        "new_shard <> shard"
    )
