"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Overlapping passages of each document are compared with benchmark items by cosine similarity in a latent semantic
space, which ignores word order. Each candidate passage is then verified in context: how much of the item appears in
order (word-level longest common subsequence), and whether its answer is present. Matching ignores case and punctuation.
A verbatim excerpt may be too short to reach the similarity threshold, so excerpts are found by exact n-gram lookup.

The benchmark is the smaller dataset, so it is sent to tasks in size-bounded blocks and document text is not shuffled.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from playmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    mix64,
    parent_indices,
    concat_ranges,
)
from playmart.llm.blocks import (
    Columns,
    add_computed_columns,
    map_blocks,
    document_join_condition,
    materialize_and_cleanup,
    compute_and_materialize,
    text_checksum,
)
from playmart.llm.latent_space import (
    PASSAGE_WORDS,
    TERM_DTYPE,
    Passages,
    split_passages,
    fit_latent_space,
)
from playmart.llm.words import TextBuffer
from playmart.sources.literals import create_local_df

_TERM_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
# Each benchmark word gets its own term ID; out-of-vocabulary words are hashed into this many buckets.
_NUM_HASH_BUCKETS = 4096
_CHUNK_WORDS = 48
_FALLBACK_ANSWER_WORDS = 3
_SEARCH_CELLS = 1 << 18


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a passage as a leak. Long items are split into chunks, and any chunk can match."""

    # Minimum cosine similarity for a candidate. Scaled down for items under `verbatim_words`, which fill less of a passage.
    cosine: float = 0.3
    # Minimum fraction of the item's words that must appear in order, without and with its answer present.
    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    # This many consecutive words from anywhere in the item count as a leak regardless of cosine similarity.
    verbatim_words: int = 13
    # Shorter items appear in clean text by chance, so they require an exact match and an explicit answer.
    min_item_words: int = 6


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming (one integer per column)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for term in right:
        matches = unmatched & position_masks.get(term, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def _has_common_ngram(left: Sequence[int], right: Sequence[int], length: int) -> bool:
    def iter_ngrams(terms: Sequence[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(terms[offset:] for offset in range(length)), strict=False)

    return not set(iter_ngrams(left)).isdisjoint(iter_ngrams(right))


def _hash_ngrams(terms: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + terms[starts + offset].astype(np.uint64))
    return hashes


def _words(column: pa.Array) -> TextBuffer:
    """Tokenize into lowercase alphanumeric words. Latin-1 symbols and U+2000 to U+203F also count as punctuation."""
    texts = TextBuffer(pc.utf8_lower(column), _TERM_BYTES)
    data = texts.data = texts.data.copy()
    latin = np.flatnonzero(data[:-1] == 0xC2)
    general = np.flatnonzero(data[:-2] == 0xE2)
    general = general[data[general + 1] == 0x80]
    data[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = ord(
        " "
    )
    return texts


def _get_explicit_answer(item: Row) -> str:
    """Return the item's answer, falling back to the text after its last "answer:", then to an empty string."""
    *question, inline_answer = re.split(r"(?i)\banswer\s*:", item.text)
    return item.answer or (inline_answer if question else "")


def _get_answer(item: Row) -> str:
    return _get_explicit_answer(item) or " ".join(
        item.text.split()[-_FALLBACK_ANSWER_WORDS:]
    )


class _BenchmarkBlock:
    """A block of benchmark items, encoded as term IDs and split into chunks of nearly equal length."""

    def __init__(self, items: Sequence[Row], thresholds: LeakThresholds) -> None:
        self.ids = [item.item_id for item in items]
        self.limits = thresholds
        texts = _words(pa.array([item.text for item in items]))
        answers = _words(pa.array(map(_get_answer, items)))
        self.vocabulary = pd.Index(np.union1d(texts.word_hashes, answers.word_hashes))
        self.terms = self.terms_of(texts)
        self.n_words = texts.n_words
        self.answers = np.split(self.terms_of(answers), answers.word_bounds[1:-1])
        self.is_short = self.n_words < thresholds.min_item_words
        is_eligible = ~self.is_short | [
            bool(_get_explicit_answer(item)) for item in items
        ]
        n_chunks = -(-self.n_words // _CHUNK_WORDS) * is_eligible
        self.item_of_part = item = parent_indices(n_chunks)
        chunk_starts, chunk_ends = (
            (concat_ranges(0, n_chunks) + offset) * self.n_words[item] // n_chunks[item]
            for offset in (0, 1)
        )
        self.starts = texts.word_bounds[item] + chunk_starts
        self.lengths = chunk_ends - chunk_starts
        # An n-gram belongs to the chunk it starts in and may extend past that chunk, up to the end of the item.
        self.reaches = (
            np.minimum(chunk_ends + thresholds.verbatim_words - 1, self.n_words[item])
            - chunk_starts
        )
        n_ngrams = np.maximum(self.reaches - thresholds.verbatim_words + 1, 0)
        hashes = _hash_ngrams(
            self.terms, concat_ranges(self.starts, n_ngrams), thresholds.verbatim_words
        )
        order = np.argsort(hashes)
        self.run_hashes = hashes[order]
        self.part_of_run = parent_indices(n_ngrams)[order]

    def terms_of(self, texts: TextBuffer) -> np.ndarray:
        vocab_ids = self.vocabulary.get_indexer(texts.word_hashes)
        return np.where(
            vocab_ids < 0,
            (texts.word_hashes % _NUM_HASH_BUCKETS).astype(TERM_DTYPE),
            vocab_ids + _NUM_HASH_BUCKETS,
        ).astype(TERM_DTYPE)

    def parts(self) -> Passages:
        """Build one query per chunk. Short items may contain only common words, so their answer is appended."""
        queries = [
            self.terms[start:][:length]
            for start, length in zip(self.starts, self.lengths, strict=True)
        ]
        for chunk in np.flatnonzero(self.is_short[self.item_of_part]):
            queries[chunk] = np.append(
                queries[chunk], self.answers[self.item_of_part[chunk]]
            )[:_CHUNK_WORDS]
        lengths = np.array([len(query) for query in queries])
        return Passages(
            np.concatenate(queries), lengths_to_offsets(lengths)[:-1], lengths
        )

    def excerpts(
        self, terms: np.ndarray, passage_starts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return (passage, chunk) pairs where an n-gram starting in the passage matches one of the chunk's by hash."""
        length = self.limits.verbatim_words
        in_vocab_cumsum = lengths_to_offsets(terms >= _NUM_HASH_BUCKETS)
        starts = np.flatnonzero(
            in_vocab_cumsum[length:] - in_vocab_cumsum[:-length] == length
        )
        hashes = _hash_ngrams(terms, starts, length)
        lower_bounds, upper_bounds = (
            np.searchsorted(self.run_hashes, hashes, side) for side in ("left", "right")
        )
        has_match = lower_bounds < upper_bounds
        passages = np.searchsorted(passage_starts, starts[has_match], "right") - 1
        matches = set(
            zip(
                passages.tolist(),
                lower_bounds[has_match].tolist(),
                upper_bounds[has_match].tolist(),
                strict=True,
            )
        )
        return {
            (passage, chunk)
            for passage, lo, hi in matches
            for chunk in self.part_of_run[lo:hi].tolist()
        }

    def check(
        self, chunk: int, document: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Verify `chunk` around the passage at `start`. Return (overlap, has_answer) for a leak, otherwise None."""
        item = self.item_of_part[chunk]
        chunk_terms = self.terms[self.starts[chunk] :][: self.lengths[chunk]].tolist()

        def get_context(margin: int) -> list[int]:
            return document[
                max(0, start - margin) : start + PASSAGE_WORDS + margin
            ].tolist()

        # Allow paraphrases up to 1.5x as long. In a wider window, common words would inflate the overlap by chance.
        context = get_context(len(chunk_terms))
        window_size = 3 * len(chunk_terms) // 2
        windows = (
            context[offset : offset + window_size]
            for offset in range(0, len(context), max(1, len(chunk_terms) // 4))
        )
        overlap = max(lcs_length(chunk_terms, window) for window in windows) / len(
            chunk_terms
        )
        answer = self.answers[item].tolist()
        answer_context = get_context(self.n_words[item] + len(answer) + PASSAGE_WORDS)
        has_answer = _has_common_ngram(answer, answer_context, len(answer))
        if self.is_short[item]:
            is_leak = has_answer and _has_common_ngram(
                chunk_terms, answer_context, len(chunk_terms)
            )
        else:
            min_overlap = (
                self.limits.overlap_with_answer if has_answer else self.limits.overlap
            )
            extended_terms = self.terms[self.starts[chunk] :][
                : self.reaches[chunk]
            ].tolist()
            ngram_size = self.limits.verbatim_words
            is_leak = overlap >= min_overlap or _has_common_ngram(
                extended_terms,
                get_context(max(len(chunk_terms), ngram_size)),
                ngram_size,
            )
        return (overlap, has_answer) if is_leak else None


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = (
        benchmark.where("text <> ''")
        .select("item_id", "text", answer.cast("string").alias("answer"))
        .distinct()
    )
    block, size = [], 0
    for item in items.orderBy(items.columns).toLocalIterator():
        block.append(item)
        size += len(item.text) + len(item.answer or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find_block_leaks(
    docs: DataFrame, items: _BenchmarkBlock, rank: int, schema: str
) -> DataFrame:
    def encode(column: pa.Array) -> Columns:
        texts = _words(column)
        return {"terms": to_binary_array(items.terms_of(texts), texts.word_bounds)}

    corpus = materialize_and_cleanup(
        add_computed_columns(
            docs.select("*", text_checksum(docs)),
            encode,
            "terms binary",
            keep_input=False,
        ),
        "terms",
    )
    space = fit_latent_space(
        corpus, _NUM_HASH_BUCKETS + len(items.vocabulary), items.parts(), rank
    )
    queries = space.project(items.parts())
    min_cosines = items.limits.cosine * np.sqrt(
        np.minimum(items.lengths / items.limits.verbatim_words, 1), dtype=np.float32
    )
    query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1e-6)
    scaled_queries = np.ascontiguousarray(queries.T / query_norms**2)

    def find_similar_pairs(embeddings: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, chunk, cosine) for pairs that meet the threshold. The passage norm is clamped to at least
        the chunk norm, because the direction of a near-zero embedding is determined by only one or two words.
        """
        batch_size = max(1, _SEARCH_CELLS // len(queries))
        for offset in range(0, len(embeddings), batch_size):
            upper_bounds = embeddings[offset : offset + batch_size] @ scaled_queries
            passages, chunks = np.divmod(
                np.flatnonzero(upper_bounds >= min_cosines), len(queries)
            )
            norm_ratios = np.maximum(
                np.linalg.norm(embeddings[offset + passages], axis=1)
                / query_norms[chunks],
                1,
            )
            cosines = upper_bounds[passages, chunks] / norm_ratios
            is_similar = cosines >= min_cosines[chunks]
            yield from zip(
                offset + passages[is_similar],
                chunks[is_similar],
                cosines[is_similar],
                strict=True,
            )

    def find_candidates(
        terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the similar pairs, followed by any remaining pairs with a verbatim n-gram match."""
        embeddings = space.project(Passages(terms, starts, lengths))
        ngram_matches = items.excerpts(terms, starts)
        for passage, chunk, cosine in find_similar_pairs(embeddings):
            ngram_matches.discard((passage, chunk))
            yield passage, chunk, cosine
        for passage, chunk in ngram_matches:
            norm_ratio = max(
                np.linalg.norm(embeddings[passage]) / query_norms[chunk], 1
            )
            yield passage, chunk, embeddings[passage] @ scaled_queries[
                :, chunk
            ] / norm_ratio

    def search_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            terms, offsets = from_binary_array(block["terms"], TERM_DTYPE)
            rows, starts, lengths = split_passages(offsets, PASSAGE_WORDS // 2)
            leaks = []
            for passage, chunk, cosine in find_candidates(terms, starts, lengths):
                doc_start, doc_end = offsets[rows[passage] :][:2]
                if evidence := items.check(
                    chunk, terms[doc_start:doc_end], starts[passage] - doc_start
                ):
                    leaks.append(
                        (
                            rows[passage],
                            items.ids[items.item_of_part[chunk]],
                            float(cosine),
                            *evidence,
                        )
                    )
            if leaks:
                leak_rows, *leak_columns = map(list, zip(*leaks, strict=True))
                yield {
                    **{
                        name: block[name].take(leak_rows)
                        for name in ("doc_id", "text_check")
                    },
                    **dict(
                        zip(
                            ("item_id", "cosine", "overlap", "answered"),
                            leak_columns,
                            strict=True,
                        )
                    ),
                }

    return map_blocks(corpus, search_partition, schema, "terms")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    rank: int = 120,
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Return one row per document and leaked item: `doc_id`, `text_check`, `item_id`, `cosine`, `overlap`, `answered`.

    `benchmark` has `item_id`, `text` and optionally `answer`, and is processed in blocks of about `block_chars`.
    Null and empty texts on either side never match. IDs may be null or duplicated, duplicate rows produce a single
    result, and extra columns are ignored. The result is empty if either input is empty.
    """
    docs, item_type = (
        docs.select("doc_id", "text"),
        benchmark.schema["item_id"].dataType.simpleString(),
    )
    schema = f"doc_id long, text_check int, item_id {item_type}, cosine double, overlap double, answered boolean"

    def search_block(items: _BenchmarkBlock) -> DataFrame:
        """Materialize a block's leaks before the next block is read, to release its model and its copy of the corpus."""
        return compute_and_materialize(
            docs.sparkSession,
            lambda: _find_block_leaks(docs, items, rank, schema),
            "block-leaks",
        )

    def compute_leaks() -> DataFrame:
        blocks = (
            _BenchmarkBlock(block, thresholds)
            for block in _iter_benchmark_blocks(benchmark, block_chars)
        )
        block_leaks = [search_block(items) for items in blocks if len(items.starts)]
        passage_leaks = reduce(
            DataFrame.union, block_leaks, create_local_df(docs.sparkSession, [], schema)
        )
        agg_exprs = [
            F.max(name).alias(name) for name in ("cosine", "overlap", "answered")
        ]
        return passage_leaks.groupBy("doc_id", "text_check", "item_id").agg(*agg_exprs)

    return compute_and_materialize(docs.sparkSession, compute_leaks, "leaks")


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the leaked `item_ids` and the maximum `overlap` for each row of `docs`."""
    agg_exprs = sort_array(collect_list("item_id")).alias("item_ids"), F.max(
        "overlap"
    ).alias("overlap")
    leaks_by_doc = leaks.groupBy(struct("doc_id", "text_check").alias("key")).agg(
        *agg_exprs
    )
    doc_keys = docs.select(struct("doc_id", text_checksum(docs)).alias("key"))
    return doc_keys.join(leaks_by_doc, "key", "left").selectExpr(
        "key.doc_id",
        "overlap IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(overlap, 0) AS overlap",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no leaks, preserving all columns."""
    return docs.join(leaks, document_join_condition(docs, leaks), "anti")
