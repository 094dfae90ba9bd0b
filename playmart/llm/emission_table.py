"""Hidden Markov models whose vocabulary does not fit in the memory of a single process.

A bounded number of symbols is kept in an in-memory `HiddenMarkovModel` that is sent to every task. The remaining
emissions are stored in a keyed table, and each block of sequences looks up only the rows it uses. Within a block,
symbol IDs beyond the in-memory range index the block's keys. Missing keys fall back to the last in-memory symbol.
"""

from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.folders import OwnFolder, create_scratch_dir
from playmart.llm.arrays import from_binary_array, find_run_offsets
from playmart.llm.blocks import Columns, materialize_to
from playmart.llm.hmm import (
    PSEUDO_COUNT,
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    perturb_counts,
)
from playmart.llm.keyed_values import (
    SHARD_CHUNK_SCHEMA,
    KeyedValues,
    sum_vectors_by_key,
    to_shard_chunks,
    from_shard_chunks,
)

_DRAWN_TOGETHER, _PART_SYMBOLS = 1 << 16, 1 << 19
# The in-memory model's counts are aggregated alongside the table's, in this many shards with negative IDs.
_IN_MEMORY_SHARDS = 64


@dataclass(frozen=True)
class SequenceBlock:
    """Sequences sorted by ascending length, and a `model` whose last emission rows correspond to the block's `keys`."""

    rows: pa.RecordBatch
    keys: np.ndarray
    model: HiddenMarkovModel

    def parts(self) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield row batches sized for the forward-backward passes, with their `model` symbol IDs and offsets."""
        symbols, offsets = from_binary_array(self.rows["symbols"], SYMBOL_DTYPE)
        symbol_map = np.arange(len(self.model.emissions), dtype=SYMBOL_DTYPE)
        symbol_map[np.isnan(self.model.emissions[:, 0])] = (
            len(symbol_map) - len(self.keys) - 1
        )
        for start, end in pairwise(find_run_offsets(offsets[1:] // _PART_SYMBOLS)):
            symbol_start = offsets[start]
            symbol_end = offsets[end]
            yield self.rows[start:end], symbol_map[
                symbols[symbol_start:symbol_end]
            ], offsets[start : end + 1] - symbol_start


@dataclass(frozen=True)
class EmissionTable:
    """Emission probabilities for `size` symbols: a key's `weights` plus `floor`, divided by the per-state `totals`."""

    folder: OwnFolder
    weights: KeyedValues
    size: int
    floor: float
    totals: np.ndarray

    def map_blocks(
        self,
        in_memory_model: HiddenMarkovModel,
        sequences: DataFrame,
        func: Callable[[Iterator[SequenceBlock]], Iterable[Columns]],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply `func` to each partition's blocks. `sequences` needs `symbols` and the `KeyedValues.look_up` inputs."""
        floor, totals = self.floor, self.totals

        def build_block(
            rows: pa.RecordBatch, keys: np.ndarray, weights: np.ndarray
        ) -> SequenceBlock:
            return SequenceBlock(
                rows,
                keys,
                replace(
                    in_memory_model,
                    emissions=np.vstack(
                        [in_memory_model.emissions, (weights + floor) / totals]
                    ),
                ),
            )

        return self.weights.look_up(
            sequences,
            length("symbols"),
            lambda results: func(build_block(*result) for result in results),
            schema,
        )


def initialize_model(
    in_memory_counts: np.ndarray,
    table_symbols: DataFrame,
    n_shards: int,
    n_states: int,
    seed: int,
) -> tuple[HiddenMarkovModel, EmissionTable]:
    """Initialize as `HiddenMarkovModel.initial` would with `table_symbols` inserted before the last in-memory symbol.

    `table_symbols` has `key`, `count` and a zero-based `place`. The driver snapshots the RNG state at the start of each
    batch and tasks sample from those snapshots, so the model does not depend on how many symbols are kept in memory.
    """
    size = table_symbols.count()
    rng = np.random.default_rng(seed)
    rng_snapshots = []
    weights = perturb_counts(in_memory_counts[:-1], n_states, rng)
    for offset in range(0, size, _DRAWN_TOGETHER):
        rng_snapshots.append(deepcopy(rng))
        perturb_counts(np.zeros(min(_DRAWN_TOGETHER, size - offset)), n_states, rng)
    weights = np.vstack([weights, perturb_counts(in_memory_counts[-1:], n_states, rng)])
    schema = to_arrow_schema(StructType.fromDDL(SHARD_CHUNK_SCHEMA))

    def sample_weights(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("place")
        batch_weights = perturb_counts(
            batch["count"].to_numpy(),
            n_states,
            deepcopy(rng_snapshots[batch["run"][0].as_py()]),
        )
        return pa.table(
            to_shard_chunks(batch["key"].to_numpy(), batch_weights, n_shards), schema
        )

    batches = table_symbols.selectExpr(
        "key", "count", "place", f"place div {_DRAWN_TOGETHER} AS run"
    ).groupBy("run")
    scratch_dir = create_scratch_dir(table_symbols.sparkSession, "emissions")
    table_weights = KeyedValues(
        materialize_to(
            scratch_dir,
            sum_vectors_by_key(
                batches.applyInArrow(sample_weights, SHARD_CHUNK_SCHEMA), n_states
            ),
        ),
        n_shards,
        n_states,
    )
    totals = weights.sum(axis=0) + table_weights.total()
    return HiddenMarkovModel.long_lived(weights / totals), EmissionTable(
        scratch_dir, table_weights, size, 0.0, totals
    )


def reestimate_model(
    in_memory_model: HiddenMarkovModel, table: EmissionTable, sequences: DataFrame
) -> tuple[HiddenMarkovModel, EmissionTable]:
    """Run one Baum-Welch iteration over all `sequences`. Only the in-memory model's counts are collected to the driver."""
    n_states = len(in_memory_model.start)
    n_shards = table.weights.n_shards
    n_in_memory_rows = 1 + n_states + len(in_memory_model.emissions)

    def compute_expected_counts(blocks: Iterator[SequenceBlock]) -> Iterator[Columns]:
        in_memory_counts = np.zeros((n_in_memory_rows, n_states))
        for block in blocks:
            counts = np.zeros((n_in_memory_rows + len(block.keys), n_states))
            for _, symbols, offsets in block.parts():
                block.model.add_expected_counts(counts, symbols, offsets)
            in_memory_counts += counts[:n_in_memory_rows]
            in_table = ~np.isnan(
                block.model.emissions[len(in_memory_model.emissions) :, 0]
            )
            yield to_shard_chunks(
                block.keys[in_table], counts[n_in_memory_rows:][in_table], n_shards
            )
        nonzero_rows = np.flatnonzero(in_memory_counts.any(axis=1))
        yield to_shard_chunks(
            nonzero_rows,
            in_memory_counts[nonzero_rows],
            _IN_MEMORY_SHARDS,
            -_IN_MEMORY_SHARDS,
        )

    scratch_dir = create_scratch_dir(sequences.sparkSession, "emissions")
    summed_counts = materialize_to(
        scratch_dir,
        sum_vectors_by_key(
            table.map_blocks(
                in_memory_model, sequences, compute_expected_counts, SHARD_CHUNK_SCHEMA
            ),
            n_states,
        ),
    )
    counts = np.zeros((n_in_memory_rows, n_states))
    for chunks in summed_counts.where("shard < 0").toArrow().to_batches():
        rows, sums = from_shard_chunks(chunks, n_states)
        counts[rows] = sums
    table_weights = KeyedValues(summed_counts.where("shard >= 0"), n_shards, n_states)
    weights = counts[1 + n_states :] + PSEUDO_COUNT
    totals = weights.sum(axis=0) + table_weights.total() + PSEUDO_COUNT * table.size
    model = replace(HiddenMarkovModel.from_counts(counts), emissions=weights / totals)
    return model, EmissionTable(
        scratch_dir, table_weights, table.size, PSEUDO_COUNT, totals
    )
