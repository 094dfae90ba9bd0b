"""Hidden Markov models: the scaled forward-backward algorithm and Baum-Welch training on Spark.

Scaling follows Rabiner, "A Tutorial on Hidden Markov Models" (1989). All sequences in a block are processed as one
batch, longest first, so each time step takes a few matrix operations regardless of the number of sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.folders import scratch_scope
from playmart.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
)
from playmart.llm.blocks import Columns, map_blocks, materialize_and_cleanup

SYMBOL_DTYPE = np.uint32
# Additive smoothing applied to every expected count to avoid zero probabilities.
PSEUDO_COUNT = 0.1
_INITIAL_SELF_TRANSITION_PROB = 0.95
_BLOCK_BYTES, _BATCH_ROWS = 2 << 20, 1 << 16


def perturb_counts(
    symbol_counts: np.ndarray, n_states: int, rng: np.random.Generator
) -> np.ndarray:
    """Scale the smoothed symbol counts by a random factor for each symbol and state."""
    return (symbol_counts[:, None] + PSEUDO_COUNT) * (
        rng.gamma(0.5, size=(len(symbol_counts), n_states)) + 1e-3
    )


class _PackedSequences:
    """Non-empty sequences packed in time-major order: all first symbols, then all second symbols, and so on."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        self.widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.sequence = np.argsort(-lengths, kind="stable")[
            concat_ranges(0, self.widths)
        ]
        self.symbols = symbols[
            offsets[self.sequence] + parent_indices(self.widths)
        ].astype(np.intp)
        self.extents = list(pairwise(lengths_to_offsets(self.widths).tolist()))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM. `transitions[i, j]` is P(next state j | state i) and `emissions[s, i]` is P(symbol s | state i)."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Build a model by normalizing a count matrix with one start row, one row per state and one row per symbol."""
        start, transitions, emissions = np.split(
            counts + PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(
            start[0] / start.sum(), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with high self-transition probabilities and randomly perturbed symbol frequencies per state."""
        weights = perturb_counts(symbol_counts, n_states, np.random.default_rng(seed))
        return cls.long_lived(weights / weights.sum(0))

    @classmethod
    def long_lived(cls, emissions: np.ndarray) -> "HiddenMarkovModel":
        n_states = emissions.shape[1]
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(np.full(n_states, 1 / n_states), transitions, emissions)

    def _forward(self, packed: _PackedSequences, beliefs: np.ndarray) -> np.ndarray:
        """Convert emission probabilities to filtered state probabilities in place, and return each P(symbol | history)."""
        transitions = self.transitions.astype(beliefs.dtype)
        ones = np.ones((len(self.start), 1), beliefs.dtype)
        predicted = self.start[None]
        scales = np.empty((len(beliefs), 1), beliefs.dtype)
        for start, end in packed.extents:
            current = beliefs[start:end]
            current *= predicted[: end - start]
            current /= current.dot(ones, scales[start:end])
            predicted = current.dot(transitions)
        return scales

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        packed = _PackedSequences(symbols, offsets)
        scales = self._forward(packed, self.emissions.take(packed.symbols, axis=0))
        return np.bincount(packed.sequence, np.log10(scales[:, 0]))

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the expected start, transition and emission counts (E-step), in the layout used by `from_counts`."""
        packed = _PackedSequences(symbols, offsets)
        evidence = self.emissions.astype(np.float32).take(packed.symbols, axis=0)
        forward = evidence.copy()
        backward = np.ones_like(evidence)
        evidence /= self._forward(packed, forward)
        transitions_t = np.ascontiguousarray(self.transitions.T, np.float32)
        for (start, end), (prev_start, _) in pairwise(reversed(packed.extents)):
            current = evidence[start:end]
            current *= backward[start:end]
            current.dot(transitions_t, backward[prev_start : prev_start + end - start])

        n_sequences = packed.widths[0]
        posterior = np.multiply(backward, forward, out=backward)
        prev_forward = forward.take(
            concat_ranges(lengths_to_offsets(packed.widths)[:-2], packed.widths[1:]),
            axis=0,
        )
        transitions = self.transitions * (prev_forward.T @ evidence[n_sequences:])
        emissions = [
            np.bincount(packed.symbols, state_posterior, len(self.emissions))
            for state_posterior in posterior.T
        ]
        return np.vstack(
            [posterior[:n_sequences].sum(0), transitions, np.transpose(emissions)]
        )

    def add_expected_counts(
        self, counts: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Accumulate `expected_counts` into `counts` in place, at a cost independent of the vocabulary size."""
        codes, unique_symbols = pd.factorize(symbols)
        submodel = replace(self, emissions=self.emissions[unique_symbols])
        emission_offset = 1 + len(self.start)
        counts[
            np.append(np.arange(emission_offset), emission_offset + unique_symbols)
        ] += submodel.expected_counts(codes, offsets)


def baum_welch_step(
    model: HiddenMarkovModel, sequences: DataFrame
) -> HiddenMarkovModel:
    """Re-estimate a model from all `sequences`, whose binary column `symbols` holds arrays of `SYMBOL_DTYPE`.

    Each partition accumulates its expected counts in a model-sized matrix, and Spark sums the partial results.
    For models too large to broadcast, see `emission_table`.
    """
    state_cols = [f"state_{state}" for state in range(len(model.start))]
    shape = (1 + len(state_cols) + len(model.emissions), len(state_cols))
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(
        replace(model, emissions=model.emissions.astype(np.float32))
    )

    def compute_expected_counts(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for block in blocks:
            broadcast_model.value.add_expected_counts(
                counts, *from_binary_array(block["symbols"], SYMBOL_DTYPE)
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        for batch in np.split(
            nonzero_rows, range(_BATCH_ROWS, len(nonzero_rows), _BATCH_ROWS)
        ):
            yield {
                "row": batch,
                **dict(
                    zip(state_cols, counts[batch].astype(np.float32).T, strict=True)
                ),
            }

    schema = ", ".join(["row long", *(f"{name} float" for name in state_cols)])
    partial_counts = map_blocks(
        sequences, compute_expected_counts, schema, "symbols", _BLOCK_BYTES
    )
    # Each partition emits a row at most once, so map-side aggregation before the shuffle would gain nothing.
    summed_counts = (
        partial_counts.repartition("row")
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
    )
    try:
        with scratch_scope():
            totals = materialize_and_cleanup(summed_counts, "expected-counts").toArrow()
    finally:
        broadcast_model.destroy()
    counts = np.zeros(shape)
    rows = totals["row"].to_numpy()
    for state, name in enumerate(state_cols):
        counts[rows, state] = totals[name].to_numpy()
    return HiddenMarkovModel.from_counts(counts)
