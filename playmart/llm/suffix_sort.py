"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over all groups in a block.

Multikey quicksort orders suffixes by their first few bytes, which is enough for typical text. Groups that are
still tied have long common prefixes, where quicksort is slow, so they are finished with a blind trie sort.

A suffix's rank is the number of suffixes known to sort before it, so a tied group shares one rank and can be
refined without moving any data.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playmart.llm.arrays import sliding_uint64, find_run_offsets

_KEY_BYTES = 8


def _has_tied_rank(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks)[ranks] > 1


def _run_starts(values: np.ndarray) -> np.ndarray:
    offsets = find_run_offsets(values)
    return np.repeat(offsets[:-1], np.diff(offsets))


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    """Three-way partition each group around a random pivot; the equal partition advances to the next eight bytes."""
    uint64_view = sliding_uint64(data)
    pivots = np.zeros(len(starts), np.uint64)
    active = np.random.default_rng(0).permutation(np.flatnonzero(_has_tied_rank(ranks)))
    sorted_depth = np.zeros(len(active), np.int64)
    while depth and len(active):
        group = ranks[active]
        keys = uint64_view[starts[active] + sorted_depth].byteswap()
        pivots[group] = keys
        side = (keys >= pivots[group]).astype(np.int64) + (keys > pivots[group])
        sizes = np.bincount(3 * group + side, minlength=3 * len(starts))
        ranks[active] = (
            group + (side > 0) * sizes[3 * group] + (side > 1) * sizes[3 * group + 1]
        )
        sorted_depth += _KEY_BYTES * (side == 1)
        is_tied = (sizes[3 * group + side] > 1) & (sorted_depth < depth)
        active = active[is_tied]
        sorted_depth = sorted_depth[is_tied]


def _blind_trie_sort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, length: int
) -> None:
    """Refine `ranks` in place with one blind trie per group, tracking only branch positions and branch bytes.

    Suffixes that reach the same leaf are compared with it once and branch off its path at the first mismatch.
    Branches on smaller bytes sort first, by increasing depth, then the leaf, then branches on larger bytes, by
    decreasing depth. Each branch becomes a leaf in the next pass.
    """
    windows = sliding_window_view(data, length)
    leaves = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(_has_tied_rank(ranks))
    while len(active):
        group = ranks[active]
        active_starts = starts[active]
        leaves[group] = active_starts
        mismatch_offset = (windows[active_starts] != windows[leaves[group]]).argmax(
            axis=1
        )
        byte = data[active_starts + mismatch_offset].astype(np.int64)
        side = np.sign(byte - data[leaves[group] + mismatch_offset])
        branch_key = (
            group * (2 * length + 1) + length + side * (length - mismatch_offset)
        ) * 256 + byte
        order = np.argsort(branch_key)
        ranks[active[order]] += _run_starts(branch_key[order]) - _run_starts(
            group[order]
        )
        active = active[(side != 0) & _has_tied_rank(ranks[active])]


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    length: int,
    shallow_depth: int = 16,
) -> np.ndarray:
    """Rank the suffixes at `starts` by bucket, then by their first `length` bytes. None may be shorter than `length`.

    Suffixes with the same bucket and prefix share a rank; `np.argsort` of the ranks is the suffix array.
    """
    bucket_sizes = np.bincount(buckets)
    ranks = (np.cumsum(bucket_sizes) - bucket_sizes)[buckets]
    depth = min(shallow_depth, length) // _KEY_BYTES * _KEY_BYTES
    _multikey_quicksort(data, starts, ranks, depth)
    if depth < length and len(starts):
        _blind_trie_sort(data, starts + depth, ranks, length - depth)
    return ranks
