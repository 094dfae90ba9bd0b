"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A window is the first `min_length` bytes of a suffix. Its anchor is a shorter, content-defined substring (a
minimizer), so equal windows have the same anchor at the same offset. Consecutive windows usually share an
anchor and are shuffled together as one segment of text. Each anchor's suffixes are sorted in a single task:

1. Count the anchors. Windows with a unique anchor cannot be duplicates, so they are not shuffled.
2. Mark identical segments as duplicates and pass on only one copy.
3. Split skewed anchors, which still have too many segments, using more of the surrounding text.
4. Run a deep-shallow suffix sort and mark suffixes with tied ranks as duplicates.
"""

from collections.abc import Iterator
from functools import reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, first, struct, xxhash64

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    sliding_uint64,
    from_binary_array,
    hash_slices,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from playmart.llm.blocks import (
    Columns,
    map_blocks,
    document_join_condition,
    materialize_and_cleanup,
    compute_and_materialize,
    text_checksum,
)
from playmart.llm.suffix_sort import rank_suffixes

_SCAN_WINDOWS = 1 << 17
_SORT_BYTES = 1 << 17
_POSITION_MASK = np.uint64(2**32 - 1)

_DOCUMENT_KEY = ["doc_id", "text_check"]
# A run is consecutive windows from byte `start` of a document. A segment adds their bytes and anchor offset `lead`.
_RUN_SCHEMA = "doc_id long, text_check int, start int, n_windows int"
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, key long, lead int, bytes binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


class _Stretches(NamedTuple):
    """Segments stored as parallel arrays. Positions are offsets into the block's buffer."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def only(self, selection: np.ndarray) -> "_Stretches":
        return _Stretches(*(values[selection] for values in self))


def _anchor_length(min_length: int) -> int:
    return max(8, 2 * min_length // 5)


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[_Stretches]:
    """Yield the segments of a block, scanning at most `_SCAN_WINDOWS` windows at a time."""
    anchor_length = _anchor_length(min_length)
    n_candidates = min_length - anchor_length + 1
    for chunk_start in range(0, len(data) - min_length + 1, _SCAN_WINDOWS):
        chunk = data[chunk_start : chunk_start + _SCAN_WINDOWS + min_length - 1]
        positions = np.arange(len(chunk) - anchor_length + 1, dtype=np.uint64)
        minimizers = (
            sliding_uint64(chunk)[: len(positions)] * GOLDEN_RATIO_64 & ~_POSITION_MASK
            | positions
        )
        width = 1
        while step := min(width, n_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        run_offsets = find_run_offsets(minimizers)
        anchors = (minimizers[run_offsets[:-1]] & _POSITION_MASK).view(np.int64)
        keys = hash_slices(chunk, anchors, np.full(len(anchors), anchor_length)).view(
            np.int64
        )
        rows = np.searchsorted(offsets, chunk_start + anchors, "right") - 1
        starts = np.maximum(chunk_start + run_offsets[:-1], offsets[rows])
        counts = (
            np.minimum(
                chunk_start + run_offsets[1:], offsets[rows + 1] - min_length + 1
            )
            - starts
        )
        yield _Stretches(rows, starts, counts, chunk_start + anchors, keys).only(
            counts > 0
        )


def _take_document_keys(block: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: block[name].take(rows) for name in _DOCUMENT_KEY}


def _merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping buffer intervals within each row. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def _find_unique_anchors(docs: DataFrame, min_length: int) -> DataFrame:
    """Return, per document, the positions of anchors that occur only once in the corpus."""

    def extract_anchors(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            data, offsets = from_binary_array(block["text"])
            for segments in _find_segments(data, offsets, min_length):
                yield {
                    **_take_document_keys(block, segments.row),
                    "key": segments.key,
                    "anchor": segments.anchor - offsets[segments.row],
                }

    anchors = map_blocks(
        docs.select("*", text_checksum(docs)),
        extract_anchors,
        "doc_id long, text_check int, key long, anchor int",
    )
    anchor_counts = anchors.groupBy("key").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in [*_DOCUMENT_KEY, "anchor"])
    )
    return (
        anchor_counts.filter("n = 1")
        .groupBy(_DOCUMENT_KEY)
        .agg(collect_list("anchor").alias("lone"))
    )


def _extract_candidate_segments(
    docs: DataFrame, unique_anchors: DataFrame, min_length: int
) -> DataFrame:
    """Extract the segments whose anchor is not unique.

    Periodic text produces one segment per period, so duplicates within a scan chunk are emitted immediately as
    runs with null `bytes`. Only the first copy is emitted with its bytes.
    """

    def extract_segments(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            data, offsets = from_binary_array(block["text"])
            raw, is_candidate = data.tobytes(), np.ones(len(data), bool)
            is_candidate[
                offsets[pc.list_parent_indices(block["lone"])]
                + block["lone"].flatten().to_numpy()
            ] = False
            for segments in _find_segments(data, offsets, min_length):
                segments = segments.only(is_candidate[segments.anchor])
                extents = zip(
                    segments.start.tolist(),
                    (segments.n_windows + min_length - 1).tolist(),
                    strict=True,
                )
                texts = pa.array(
                    [raw[start : start + size] for start, size in extents], pa.binary()
                ).dictionary_encode()
                _, first_indices, counts = np.unique(
                    texts.indices, return_index=True, return_counts=True
                )
                distinct = segments.only(first_indices)
                duplicates = segments.only(counts[texts.indices] > 1)
                yield {
                    **_take_document_keys(block, distinct.row),
                    **{
                        "start": distinct.start - offsets[distinct.row],
                        "n_windows": distinct.n_windows,
                    },
                    **{
                        "key": distinct.key,
                        "lead": distinct.anchor - distinct.start,
                        "bytes": texts.dictionary,
                    },
                }
                if len(duplicates.row):
                    rows, starts, ends = _merge_intervals(
                        duplicates.row,
                        duplicates.start,
                        duplicates.start + duplicates.n_windows,
                    )
                    yield {
                        **_take_document_keys(block, rows),
                        **{"start": starts - offsets[rows], "n_windows": ends - starts},
                        **dict.fromkeys(("key", "lead", "bytes"), pa.nulls(len(rows))),
                    }

    docs_with_anchors = docs.join(
        unique_anchors, document_join_condition(docs, unique_anchors), "left"
    ).select(docs["doc_id"], text_checksum(docs), "text", "lone")
    return map_blocks(docs_with_anchors, extract_segments, _SEGMENT_SCHEMA)


def _split_by_context(
    segments: DataFrame, band_size: int, min_length: int
) -> DataFrame:
    """Split segments into bands of anchor offsets, rekeying each band by all the bytes its windows share."""
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence((lead - n_windows + 1) div {band_size}, lead div {band_size})) AS band",
        )
        .selectExpr(
            "*",
            f"int(band * {band_size}) AS low",
            f"int(least(lead, band * {band_size} + {band_size - 1})) AS high",
        )
        .selectExpr("*", "high - greatest(low, lead - n_windows + 1) + 1 AS kept")
        .selectExpr(
            *_DOCUMENT_KEY,
            "start + lead - high AS start",
            "kept AS n_windows",
            f"xxhash64(band, substring(bytes, lead - low + 1, {min_length - band_size + 1})) AS key",
            "high AS lead",
            f"substring(bytes, lead - high + 1, kept + {min_length - 1}) AS bytes",
        )
    )


def _rebatch_by_key(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch blocks sorted by `key` so that no key spans two blocks."""
    carryover = []
    for block in blocks:
        block = pa.concat_batches([*carryover, block])
        if last_group_start := find_run_offsets(block["key"].to_numpy())[-2]:
            yield block.slice(0, last_group_start)
        carryover = [block.slice(last_group_start)]
    yield from carryover


def _find_duplicate_windows(segments: DataFrame, min_length: int) -> DataFrame:
    """Return the runs of windows that duplicate another window with the same key."""

    def find_duplicates(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _rebatch_by_key(blocks):
            data, offsets = from_binary_array(block["bytes"])
            group_sizes = np.diff(find_run_offsets(block["key"].to_numpy()))
            counts = block["n_windows"].to_numpy() * np.repeat(
                group_sizes > 1, group_sizes
            )
            rows = parent_indices(counts)
            window_offsets = concat_ranges(0, counts)
            buckets = (
                parent_indices(group_sizes) * min_length + block["lead"].to_numpy()
            )[rows] - window_offsets
            suffixes = offsets[rows] + window_offsets
            ranks = rank_suffixes(data, suffixes, buckets, min_length)
            is_tied = np.bincount(ranks)[ranks] > 1
            rows, starts, ends = _merge_intervals(
                rows[is_tied], suffixes[is_tied], suffixes[is_tied] + 1
            )
            starts_in_doc = block["start"].to_numpy()[rows] + starts - offsets[rows]
            yield {
                **_take_document_keys(block, rows),
                "start": starts_in_doc,
                "n_windows": ends - starts,
            }

    return map_blocks(
        segments.repartition("key").sortWithinPartitions("key"),
        find_duplicates,
        _RUN_SCHEMA,
        "bytes",
        _SORT_BYTES,
    )


def _find_repeated_runs(
    docs: DataFrame, min_length: int, skew_threshold: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of runs whose union covers exactly the windows that occur more than once."""
    candidates = materialize_and_cleanup(
        _extract_candidate_segments(
            docs,
            materialize_and_cleanup(
                _find_unique_anchors(docs, min_length), "lone-anchors"
            ),
            min_length,
        ),
        "stretches",
    )
    yield candidates.filter("bytes IS NULL")
    pending = candidates.filter("bytes IS NOT NULL")
    band_sizes = [isqrt(min_length - _anchor_length(min_length) + 1), 1]
    while True:
        first_location = [first(name).alias(name) for name in [*_DOCUMENT_KEY, "start"]]
        grouped = pending.groupBy("key", "lead", "n_windows", "bytes").agg(
            count("*").alias("copies"), *first_location
        )
        distinct = materialize_and_cleanup(grouped, "distinct-stretches")
        content_hash = xxhash64("lead", "bytes").alias("content")
        yield pending.select("*", content_hash).join(
            distinct.filter("copies > 1").select("key", content_hash),
            ["key", "content"],
        )
        # With a band size of 1, all segments of a key are identical, so no key is skewed after the last split.
        skewed_keys = materialize_and_cleanup(
            distinct.groupBy("key").count().filter(col("count") > skew_threshold),
            "crowded-keys",
        )
        if not band_sizes or skewed_keys.isEmpty():
            yield _find_duplicate_windows(distinct, min_length)
            return
        yield _find_duplicate_windows(
            distinct.join(skewed_keys, "key", "anti"), min_length
        )
        pending = _split_by_context(
            distinct.join(skewed_keys, "key", "semi"), band_sizes.pop(0), min_length
        )


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, skew_threshold: int = 500
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Matches never span documents.
    Returns one row per input row: `doc_id`, the UTF-8 length `n_bytes`, the maximal `removed` spans (end-exclusive)
    and the `kept` bytes, which may be split mid-character. Anchors with more than `skew_threshold` segments are
    split, which never affects the result.

    Null text is treated as empty, and empty or short texts are unchanged. Ids may be null or duplicated; duplicate
    rows count as repeats too. Other columns are ignored, and empty input gives empty output.
    """
    if min_length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    docs = docs.select("doc_id", "text")

    def group_runs_by_document() -> DataFrame:
        run_dfs = (
            runs.select(*_DOCUMENT_KEY, "start", "n_windows")
            for runs in _find_repeated_runs(docs, min_length, skew_threshold)
        )
        runs_agg = collect_list(struct("start", "n_windows")).alias("runs")
        return (
            reduce(DataFrame.union, run_dfs)
            .distinct()
            .groupBy(_DOCUMENT_KEY)
            .agg(runs_agg)
        )

    repeated_runs = compute_and_materialize(
        docs.sparkSession, group_runs_by_document, "repeated-runs"
    )

    def remove_spans(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            data, offsets = from_binary_array(block["text"])
            rows = pc.list_parent_indices(block["runs"]).to_numpy()
            runs = block["runs"].flatten()
            starts = offsets[rows] + runs.field("start").to_numpy()
            ends = starts + runs.field("n_windows").to_numpy() + min_length - 1
            order = np.argsort(starts)
            rows, starts, ends = _merge_intervals(
                rows[order], starts[order], ends[order]
            )
            spans = pa.StructArray.from_arrays(
                [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
            )
            span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
            slice_lengths = np.diff(
                np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
            )
            kept_bytes = data[
                np.repeat(np.arange(len(slice_lengths)) % 2 == 0, slice_lengths)
            ]
            yield {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }

    docs_with_runs = docs.join(
        repeated_runs, document_join_condition(docs, repeated_runs), "left"
    ).select(docs["doc_id"], "text", "runs")
    return map_blocks(docs_with_runs, remove_spans, _RESULT_SCHEMA)
