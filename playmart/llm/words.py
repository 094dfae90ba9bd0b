"""Vectorized word tokenization and n-gram hashing for a block of texts."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    hash_slices,
    mix64,
    parent_indices,
    concat_ranges,
)

WORD_BYTES = bytes(byte for byte in range(256) if byte not in b" \t\n\v\f\r")


def flag_duplicates_within_texts(
    hashes: np.ndarray, text_indices: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Flag hashes that occurred earlier in the same text. With `first_too`, also flag their first occurrence."""
    return (
        pd.Series(hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64)
        .duplicated(not first_too and "first")
        .to_numpy()
    )


class TextBuffer:
    """Texts concatenated into one UTF-8 buffer, each newline-terminated so that no word or line spans two texts."""

    def __init__(self, column: pa.Array, word_bytes: bytes = WORD_BYTES) -> None:
        terminated = pc.binary_join_element_wise(
            column.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.bounds = from_binary_array(terminated)
        self.word_bytes = word_bytes

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that are in `byte_values`."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(
            self.data.tobytes().translate(lookup_table.tobytes()), bool
        )

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.bincount(self.text_of_word[mask], minlength=len(self))

    @cached_property
    def in_word(self) -> np.ndarray:
        return self.among(self.word_bytes)

    @cached_property
    def word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end offsets of each word in `data`."""
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        return edges[0::2].copy(), edges[1::2].copy()

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.word_edges[0], self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return parent_indices(self.n_words)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        starts, ends = self.word_edges
        return hash_slices(self.data, starts, ends - starts)

    def windows(
        self, ngram_size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram of `ngram_size` words within a text.

        With `keep_short`, a text with at least one word but fewer than `ngram_size` yields a single shorter n-gram.
        """
        counts = np.maximum(
            self.n_words - ngram_size + 1, keep_short & (self.n_words > 0)
        )
        starts = concat_ranges(self.word_bounds[:-1], counts)
        lengths = np.repeat(np.minimum(self.n_words, ngram_size), counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(ngram_size):
            hashes = hashes * GOLDEN_RATIO_64 + self.word_hashes.take(
                starts + offset, mode="clip"
            ) * (offset < lengths)
        return starts, mix64(hashes)
