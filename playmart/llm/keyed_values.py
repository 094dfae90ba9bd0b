"""Distributed lookup table from 64-bit keys to numeric vectors, which need not fit in a single process.

Keys are sharded modulo the shard count. All lookups or updates from one block of rows to one shard are packed
into a single row of arrays, so Spark shuffles one row per (block, shard) instead of one per (block, key).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from playmart.llm.arrays import (
    to_binary_array,
    from_binary_array,
    parent_indices,
    find_run_offsets,
)
from playmart.llm.blocks import Columns, map_blocks

KEY, VALUE = np.int64, np.float32
SHARD_CHUNK_SCHEMA = "shard long, keys binary, vectors binary"
_BATCH_BYTES = 8 << 20

_Groups = Iterator[tuple[int, Iterator[pa.RecordBatch]]]


def _map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    func: Callable[[_Groups], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Repartition by `key` and apply `func` to each partition's (key, batches) groups, with rows sorted by `order_by`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(find_run_offsets(batch[key].to_numpy()))
        )
        return func(groupby(runs, lambda run: run[key][0].as_py()))

    return map_blocks(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        process_partition,
        schema,
        "vectors",
        _BATCH_BYTES,
    )


def argsort_by_shard(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return np.argsort(keys % n_shards, kind="stable")


def to_shard_chunks(
    keys: np.ndarray, vectors: np.ndarray, n_shards: int, first_shard: int = 0
) -> Columns:
    """Pack keys and their vectors into `SHARD_CHUNK_SCHEMA` rows, one per non-empty shard."""
    order = argsort_by_shard(keys, n_shards)
    keys = keys[order].astype(KEY)
    vectors = vectors.astype(VALUE)[order]
    offsets = find_run_offsets(keys % n_shards)
    return {
        "shard": first_shard + keys[offsets[:-1]] % n_shards,
        "keys": to_binary_array(keys, offsets),
        "vectors": to_binary_array(vectors.ravel(), offsets * vectors.shape[1]),
    }


def from_shard_chunks(
    chunks: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return from_binary_array(chunks["keys"], KEY)[0], from_binary_array(
        chunks["vectors"], VALUE
    )[0].reshape(-1, width)


def sum_vectors_by_key(chunks: DataFrame, width: int) -> DataFrame:
    """Sum vectors by key into one chunk per shard, with the sum of all the shard's vectors in `total`."""

    def aggregate_shards(shards: _Groups) -> Iterator[Columns]:
        for shard, batches in shards:
            keys, sums = np.empty(0, KEY), np.empty((0, width))
            for batch in batches:
                batch_keys, vectors = from_shard_chunks(batch, width)
                key_indices, keys = pd.factorize(np.append(keys, batch_keys))
                updated_sums = np.column_stack(
                    [
                        np.bincount(key_indices[len(sums) :], values, len(keys))
                        for values in vectors.T
                    ]
                )
                updated_sums[: len(sums)] += sums
                sums = updated_sums
            yield {**to_shard_chunks(keys, sums, 1, shard), "total": [sums.sum(axis=0)]}

    return _map_groups(
        chunks,
        "shard",
        [],
        aggregate_shards,
        f"{SHARD_CHUNK_SCHEMA}, total array<double>",
    )


@dataclass(frozen=True)
class KeyedValues:
    """Materialized output of `sum_vectors_by_key`, with vectors of length `width`."""

    shards: DataFrame
    n_shards: int
    width: int

    def total(self) -> np.ndarray:
        return np.array(
            self.shards.select(
                [F.sum(col("total")[dim]) for dim in range(self.width)]
            ).first()
        )

    def look_up(
        self,
        df: DataFrame,
        order_by: Column,
        func: Callable[
            [Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]], Iterable[Columns]
        ],
        schema: str | StructType,
    ) -> DataFrame:
        """Look up each `block`'s keys and apply `func` to each partition's (rows, keys, vectors) tuples.

        Rows are sorted by `order_by`, and missing keys get NaN vectors. `df` must be materialized. One row per
        block holds all of its `keys`, in `argsort_by_shard` order; `keys` is null in the other rows.
        """
        width = self.width
        payload_columns = df.drop("block", "keys").columns

        def assemble_blocks(
            blocks: _Groups,
        ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
            for _, batches in blocks:
                block = pa.concat_batches(list(batches))
                yield block.select(payload_columns)[
                    : block["shard"].null_count
                ], *from_shard_chunks(block, width)

        with_responses = df.unionByName(self._answers(df), allowMissingColumns=True)
        return _map_groups(
            with_responses,
            "block",
            ["shard", order_by],
            lambda blocks: func(assemble_blocks(blocks)),
            schema,
        )

    def _answers(self, df: DataFrame) -> DataFrame:
        n_shards, width = self.n_shards, self.width

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                keys, offsets = from_binary_array(batch["keys"], KEY)
                blocks = batch["block"].to_numpy()[parent_indices(np.diff(offsets))]
                shards = keys % n_shards
                offsets = find_run_offsets(blocks, shards)
                yield {
                    "shard": shards[offsets[:-1]],
                    "block": blocks[offsets[:-1]],
                    "keys": to_binary_array(keys, offsets),
                }

        def resolve_requests(shards: _Groups) -> Iterator[Columns]:
            for _, batches in shards:
                for batch_index, batch in enumerate(batches):
                    # The shard's data chunk, if present, has a null `block` and therefore sorts first.
                    n_data_rows = batch["block"].null_count
                    if batch_index == 0:
                        shard_keys, vectors = from_shard_chunks(
                            batch[:n_data_rows], width
                        )
                        shard_keys = pd.Index(shard_keys)
                        vectors = np.vstack([vectors, np.full(width, np.nan, VALUE)])
                    request_batch = batch[n_data_rows:]
                    keys, offsets = from_binary_array(request_batch["keys"], KEY)
                    packed_vectors = to_binary_array(
                        vectors.take(shard_keys.get_indexer(keys), axis=0).ravel(),
                        offsets * width,
                    )
                    yield {
                        "block": request_batch["block"],
                        "shard": request_batch["shard"],
                        "vectors": packed_vectors,
                    }

        lookup_keys = df.select("block", "keys").dropna()
        requests = map_blocks(
            lookup_keys, build_requests, "shard long, block long, keys binary", "keys"
        )
        chunks_and_requests = self.shards.drop("total").unionByName(
            requests, allowMissingColumns=True
        )
        return _map_groups(
            chunks_and_requests,
            "shard",
            ["block"],
            resolve_requests,
            "block long, shard long, vectors binary",
        )
