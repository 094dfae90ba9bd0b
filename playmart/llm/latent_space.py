"""Latent semantic analysis on Spark, using a randomized SVD of the corpus's TF-IDF passage vectors.

The full passage-term matrix A is never materialized. Following Halko, Martinsson and Tropp, "Finding Structure with
Randomness" (2011), a tall-and-skinny random matrix is multiplied by A'A, with each partition contributing the partial
product for its own passages. The singular vectors are then recovered with the Nystrom method. Only matrices with
one row per term leave the executors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
)
from playmart.llm.blocks import Columns, map_blocks

TERM_DTYPE = np.int32
PASSAGE_WORDS = 32
_PADDING = -1
_OVERSAMPLING = 8
_GATHER_ROWS = 512
_BLOCK_BYTES, _SLICE_ROWS = 4 << 20, 32


def _weighted_sums(
    indices: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the `dense` rows selected by each row of `indices`, in CPU-cache-sized chunks."""
    sums = np.empty((len(indices), 1, dense.shape[1]), np.float32)
    chunk_size = max(1, _GATHER_ROWS // indices.shape[1])
    for start in range(0, len(indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.matmul(weights[chunk, None], dense.take(indices[chunk], axis=0), sums[chunk])
    return sums[:, 0]


class Passages:
    """A sparse passage-term matrix whose rows are slices of a term sequence, padded to the longest slice."""

    def __init__(
        self, terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        positions = np.arange(lengths.max(initial=1))
        rows = terms.take(starts[:, None] + positions, mode="clip")
        self.terms = np.sort(np.where(positions < lengths[:, None], rows, _PADDING))
        run_starts = np.flatnonzero(np.diff(self.terms, prepend=_PADDING - 1))
        # Store the sublinear term frequency at a term's first position in the row, and 0 at its duplicates.
        self.weights = np.zeros(self.terms.shape, np.float32)
        self.weights.ravel()[run_starts] = 1 + np.log(
            np.diff(run_starts, append=self.terms.size), dtype=np.float32
        )
        self.weights *= self.terms != _PADDING

    def weighted(self, idf: np.ndarray) -> "Passages":
        """Convert the rows to L2-normalized TF-IDF vectors in place."""
        self.weights *= idf[self.terms]
        self.weights /= np.linalg.norm(self.weights, axis=1, keepdims=True)
        return self

    def times(self, dense: np.ndarray) -> np.ndarray:
        return _weighted_sums(self.terms, self.weights, dense)

    def transposed_times(self, dense: np.ndarray, n_terms: int) -> np.ndarray:
        """Multiply the transpose by `dense`, summing terms with similar nonzero counts together in padded buckets."""
        entries = np.flatnonzero(self.weights)
        terms = self.terms.ravel()[entries]
        entries = np.sort(terms.astype(np.int64) << 32 | entries) & 2**32 - 1
        counts = np.bincount(terms, minlength=n_terms)
        rows = entries // self.terms.shape[1]
        weights = self.weights.ravel()[entries]
        offsets = lengths_to_offsets(counts)
        product = np.zeros((n_terms, dense.shape[1]), np.float32)
        size_buckets = np.ceil(4 * np.log1p(counts))
        for bucket in np.unique(size_buckets[counts > 0]):
            term_ids = np.flatnonzero(size_buckets == bucket)
            positions = np.arange(counts[term_ids].max())
            indices = offsets[term_ids, None] + np.minimum(
                positions, counts[term_ids, None] - 1
            )
            product[term_ids] = _weighted_sums(
                rows[indices],
                weights[indices] * (positions < counts[term_ids, None]),
                dense,
            )
        return product


def split_passages(
    offsets: np.ndarray, stride: int = PASSAGE_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and length of passages that begin every `stride` words and cover all words."""
    n_words = np.diff(offsets)
    n_passages = np.maximum(-((PASSAGE_WORDS - n_words) // stride) + 1, 1) * (
        n_words > 0
    )
    text_indices = parent_indices(n_passages)
    starts = offsets[text_indices] + stride * concat_ranges(0, n_passages)
    return (
        text_indices,
        starts,
        np.minimum(offsets[text_indices + 1] - starts, PASSAGE_WORDS),
    )


def _sum_over_passages(
    corpus: DataFrame,
    compute_matrix: Callable[[Passages], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum `compute_matrix` over all blocks. Partition totals are shuffled in slices and summed incrementally."""
    n_slices = -(-shape[0] // _SLICE_ROWS)
    schema = "slice long, cells binary"
    cells_per_slice = _SLICE_ROWS * shape[1]

    def serialize_slices(total: np.ndarray) -> Columns:
        nonzero_slices = np.flatnonzero(total.any(axis=1))
        cells = total[nonzero_slices].astype(np.float32).ravel()
        return {
            "slice": nonzero_slices,
            "cells": to_binary_array(
                cells, np.arange(len(nonzero_slices) + 1) * cells_per_slice
            ),
        }

    def sum_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((n_slices * _SLICE_ROWS, shape[1]))
        for block in blocks:
            terms, offsets = from_binary_array(block["terms"], TERM_DTYPE)
            if len(terms):
                total[: shape[0]] += compute_matrix(
                    Passages(terms, *split_passages(offsets)[1:])
                )
        yield serialize_slices(total.reshape(n_slices, cells_per_slice))

    def sum_slices(blocks: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((n_slices, cells_per_slice))
        for block in blocks:
            cells = from_binary_array(block["cells"], np.float32)[0].reshape(
                -1, cells_per_slice
            )
            for index, values in zip(block["slice"].to_numpy(), cells, strict=True):
                total[index] += values
        return total

    partial_sums_df = map_blocks(
        corpus.select("terms"), sum_partition, schema, "terms", _BLOCK_BYTES
    ).repartition("slice")
    totals_df = map_blocks(
        partial_sums_df,
        lambda blocks: [serialize_slices(sum_slices(blocks))],
        schema,
        "cells",
    )
    return sum_slices(totals_df.toArrow().to_batches()).reshape(-1, shape[1])[
        : shape[0]
    ]


@dataclass(frozen=True)
class LatentSpace:
    """The IDF weight of each term and the top right singular vectors, stored as columns."""

    idf: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        return passages.weighted(self.idf).times(self.vectors)


def fit_latent_space(
    corpus: DataFrame,
    n_terms: int,
    queries: Passages,
    rank: int,
    passes: int = 2,
    seed: int = 0,
) -> LatentSpace:
    """Fit an SVD to `queries` and all passages of `corpus`, whose binary `terms` column holds `TERM_DTYPE` arrays.

    The queries get the same total weight as the corpus. Otherwise the top components would reflect only the most
    frequent words and would not distinguish the queries' rare words from any others.
    """

    def count_doc_freqs(passages: Passages) -> np.ndarray:
        doc_freqs = np.bincount(passages.terms[passages.weights > 0], minlength=n_terms)
        return np.append(doc_freqs, len(passages.terms))[:, None]

    *doc_freqs, n_passages = _sum_over_passages(
        corpus, count_doc_freqs, (n_terms + 1, 1)
    )[:, 0]
    idf = np.log((n_passages + 2) / (np.array(doc_freqs) + 1)).astype(np.float32)
    queries = queries.weighted(idf)

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        def compute_partial_product(passages: Passages) -> np.ndarray:
            return passages.transposed_times(passages.times(matrix), n_terms)

        corpus_product = _sum_over_passages(
            corpus,
            lambda passages: compute_partial_product(passages.weighted(idf)),
            matrix.shape,
        )
        return corpus_product / max(n_passages, 1) + compute_partial_product(
            queries
        ) / len(queries.terms)

    sketch = np.random.default_rng(seed).standard_normal(
        (n_terms, rank + _OVERSAMPLING)
    )
    for _ in range(passes):
        basis = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        sketch = multiply_by_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    vectors, singular_values, _ = np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )
    return LatentSpace(
        idf, np.ascontiguousarray(vectors[:, :rank], np.float32), singular_values[:rank]
    )
