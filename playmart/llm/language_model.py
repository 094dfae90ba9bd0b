"""Score texts with a hidden Markov language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token, and tokens are identified by 64-bit
hashes. Every token seen more than once has its own emission symbol. Singletons and unseen tokens share a pooled
symbol, whose probability mass is divided among them by count. Every token therefore has its own probability, and
the scores are comparable with those of a unigram model built from the same counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, log10, when
from pyspark.sql.types import StructType

from playmart.folders import create_scratch_dir, scratch_scope
from playmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
)
from playmart.llm.blocks import (
    Columns,
    add_computed_columns,
    map_blocks,
    materialize_and_cleanup,
    materialize_to,
    compute_and_materialize,
)
from playmart.llm.emission_table import (
    SequenceBlock,
    EmissionTable,
    initialize_model,
    reestimate_model,
)
from playmart.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch_step
from playmart.llm.keyed_values import argsort_by_shard
from playmart.llm.words import TextBuffer
from playmart.operators.numbering import number_rows

_END_TOKEN = 0
# Additive smoothing: a pseudocount for every token and for one extra token that represents all unseen ones.
SMOOTHING = 0.5
_BLOCK_BYTES = 4 << 20
# Target number of tokens per block joined to the emission table, and of token occurrences per table shard.
_JOINED_TOKENS, _SHARD_TOKENS = 1 << 21, 1 << 19


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the offsets of each text."""
    texts = TextBuffer(pc.ascii_lower(column))
    tokens = np.insert(
        texts.word_hashes.view(np.int64), texts.word_bounds[1:], _END_TOKEN
    )
    return tokens, texts.word_bounds + np.arange(len(texts) + 1)


@dataclass(frozen=True)
class FrequentTokens:
    """Tokens by descending count. The first `n_symbols` have their own symbols; all others share the next symbol."""

    tokens: pd.Index
    counts: np.ndarray
    n_symbols: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Tokens missing from the index have a count of 0."""
        indices = self.tokens.get_indexer(tokens)
        indices[indices < 0] = len(self.tokens)
        return (
            np.minimum(indices, self.n_symbols).astype(SYMBOL_DTYPE),
            np.append(self.counts, 0)[indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `chain` and `frequent` have bounded size; data that grows with the corpus stays in tables.

    `rare_counts` holds the `count` of each `token` not in `frequent`, and whether it is `pooled` in the last symbol.
    The unpooled ones have their emissions in `table`, and `n_tabled_tokens` counts their occurrences.
    """

    chain: HiddenMarkovModel
    frequent: FrequentTokens
    rare_counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_tabled_tokens: int
    table: EmissionTable | None


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct `token` in the texts with its `count`."""

    def count_per_block(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            tokens, counts = np.unique(_tokenize(block["text"])[0], return_counts=True)
            yield {"token": tokens, "count": counts}

    partial_counts = map_blocks(
        docs.select("text"),
        count_per_block,
        "token long, count long",
        block_bytes=_BLOCK_BYTES,
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def train_language_model(
    docs: DataFrame,
    n_states: int = 8,
    n_symbols: int | None = None,
    iterations: int = 5,
    max_frequent: int | None = None,
    seed: int = 0,
    held_tokens: int = 1 << 17,
) -> LanguageModel:
    """Count all tokens and run `iterations` rounds of Baum-Welch over the full, untruncated corpus.

    By default, every token seen more than once is frequent and has its own symbol. The top `held_tokens` are sent to
    all tasks and the rest are joined from a table; this split does not affect the model. For a smaller model,
    `n_symbols` pools all but that many tokens, and `max_frequent` requires frequent tokens to have a relative
    frequency above `1 / max_frequent`. A null text is treated as empty and still has an end token. Duplicate rows
    are counted each time, and a model trained on no rows contains only the unseen token.
    """
    counts = materialize_and_cleanup(count_tokens(docs), "token-counts")
    n_tokens, n_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    # Always pool singletons so that the states learn how often unseen tokens occur.
    is_frequent = col("count") > (
        max(1, n_tokens // max_frequent) if max_frequent else 1
    )
    ranked_df = number_rows(
        counts.where(is_frequent).selectExpr("*", "-count AS rarity"),
        ["rarity", "token"],
        "rank",
        0,
    )
    top_tokens = ranked_df.where(col("rank") < held_tokens).toArrow().sort_by("rank")
    token_index = pd.Index(top_tokens["token"].to_numpy())
    frequent = FrequentTokens(
        token_index, top_tokens["count"].to_numpy(), len(token_index[:n_symbols])
    )

    is_pooled = lit(False) if n_symbols is None else col("rank") >= n_symbols
    overflow_df = ranked_df.where(col("rank") >= held_tokens).withColumn(
        "pooled", is_pooled
    )
    rare_counts = counts.where(~is_frequent).withColumn("pooled", lit(True))
    rare_counts = rare_counts.union(overflow_df.select(rare_counts.columns))
    table_tokens_df = overflow_df.where("NOT pooled").selectExpr(
        "token AS key", "count", f"rank - {held_tokens} AS place"
    )
    (n_tabled_tokens,) = table_tokens_df.selectExpr("coalesce(sum(count), 0)").first()
    symbol_counts = frequent.counts[: frequent.n_symbols]
    n_other_tokens = n_tokens - symbol_counts.sum()
    in_memory_counts = np.append(symbol_counts, n_other_tokens - n_tabled_tokens)
    texts = docs.select("text")

    if n_tabled_tokens:
        n_shards = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            ceil(n_other_tokens / _SHARD_TOKENS),
        )
        initial_model = initialize_model(
            in_memory_counts, table_tokens_df, n_shards, n_states, seed
        )
        hmm, table = _train_with_table(texts, frequent, *initial_model, iterations)
    else:
        initial_model = HiddenMarkovModel.initial(in_memory_counts, n_states, seed)
        hmm = _train_in_memory(texts, frequent, initial_model, iterations)
        table = None
    return LanguageModel(
        hmm, frequent, rare_counts, n_tokens, n_distinct, n_tabled_tokens, table
    )


def _train_in_memory(
    texts: DataFrame, frequent: FrequentTokens, hmm: HiddenMarkovModel, iterations: int
) -> HiddenMarkovModel:
    def encode(column: pa.Array) -> Columns:
        tokens, offsets = _tokenize(column)
        return {"symbols": to_binary_array(frequent.look_up(tokens)[0], offsets)}

    with scratch_scope():
        # Sort by length, because a block takes one step per token of its longest text.
        encoded_df = add_computed_columns(
            texts, encode, "symbols binary", keep_input=False
        )
        sequences = materialize_and_cleanup(
            encoded_df.sortWithinPartitions(length("symbols")), "sequences"
        )
        for _ in range(iterations):
            hmm = baum_welch_step(hmm, sequences)
    return hmm


def _train_with_table(
    texts: DataFrame,
    frequent: FrequentTokens,
    hmm: HiddenMarkovModel,
    table: EmissionTable,
    iterations: int,
) -> tuple[HiddenMarkovModel, EmissionTable]:
    scratch_dir = create_scratch_dir(texts.sparkSession, "sequences")
    sequences = materialize_to(
        scratch_dir, _build_keyed_sequences(texts, frequent, table.weights.n_shards)
    )
    for _ in range(iterations):
        previous_table_dir = table.folder
        hmm, table = reestimate_model(hmm, table, sequences)
        previous_table_dir.remove()
    scratch_dir.remove()
    return hmm, table


def _build_keyed_sequences(
    docs: DataFrame, frequent: FrequentTokens, n_shards: int
) -> DataFrame:
    """Replace `text` with `symbols` and group rows into blocks whose `keys` are their tokens not in `frequent`."""
    passthrough_schema = docs.drop("text").schema

    def tokenize_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[tuple]]:
        chunks, n_tokens = [], 0
        for batch in batches:
            tokens, offsets = _tokenize(batch["text"])
            symbols, counts = frequent.look_up(tokens)
            chunks.append(
                (
                    symbols,
                    np.diff(offsets),
                    tokens[counts == 0],
                    *(batch[name] for name in passthrough_schema.names),
                )
            )
            if (n_tokens := n_tokens + len(tokens)) >= _JOINED_TOKENS:
                yield chunks
                chunks, n_tokens = [], 0
        if chunks:
            yield chunks

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, chunks in enumerate(
            tokenize_into_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            columns = list(zip(*chunks, strict=True))
            symbols, lengths, rare_tokens = map(np.concatenate, columns[:3])
            key_indices, keys = pd.factorize(rare_tokens)
            order = argsort_by_shard(keys, n_shards)
            symbols[symbols == frequent.n_symbols] = (
                frequent.n_symbols + 1 + np.argsort(order)[key_indices]
            )
            yield {
                **dict(
                    zip(
                        passthrough_schema.names,
                        map(pa.concat_arrays, columns[3:]),
                        strict=True,
                    )
                ),
                "block": np.full(len(lengths), block_id),
                "keys": [keys[order].tobytes(), *[None] * (len(lengths) - 1)],
                "symbols": to_binary_array(symbols, lengths_to_offsets(lengths)),
            }

    added_schema = StructType.fromDDL("block long, keys binary, symbols binary")
    return map_blocks(docs, encode, StructType([*passthrough_schema, *added_schema]))


def _score_with_frequent_counts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text assuming a count of 0 for tokens not in `model.frequent`, which are returned in `unlisted`."""
    hmm = model.chain
    frequent = model.frequent
    table = model.table
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    table_mass = model.n_tabled_tokens + SMOOTHING * table.size if table else 0
    pooled_mass = (
        total_mass
        - (frequent.counts[: frequent.n_symbols] + SMOOTHING).sum()
        - table_mass
    )

    def score_sequences(
        hmm: HiddenMarkovModel,
        symbols: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
        rare_tokens: np.ndarray,
    ) -> Columns:
        log_counts = np.log10(counts + SMOOTHING)
        pooled_log_probs = (log_counts - np.log10(pooled_mass)) * (
            symbols == frequent.n_symbols
        )
        return {
            "n_tokens": np.diff(offsets),
            "unigram_score": np.add.reduceat(
                log_counts - np.log10(total_mass), offsets[:-1]
            ),
            "score": hmm.log10_likelihoods(symbols, offsets)
            + np.add.reduceat(pooled_log_probs, offsets[:-1]),
            "unlisted": to_list_array(
                rare_tokens, np.searchsorted(np.flatnonzero(counts == 0), offsets)
            ),
        }

    def score_column(column: pa.Array) -> Columns:
        tokens, offsets = _tokenize(column)
        symbols, counts = frequent.look_up(tokens)
        return score_sequences(hmm, symbols, counts, offsets, tokens[counts == 0])

    def score_blocks(blocks: Iterator[SequenceBlock]) -> Iterator[Columns]:
        for block in blocks:
            for batch, symbols, offsets in block.parts():
                stored_symbols, _ = from_binary_array(batch["symbols"], SYMBOL_DTYPE)
                counts = np.append(frequent.counts, 0).take(stored_symbols, mode="clip")
                rare_tokens = block.keys[
                    stored_symbols[counts == 0] - frequent.n_symbols - 1
                ]
                yield {
                    "doc_id": batch["doc_id"],
                    **score_sequences(
                        block.model, symbols, counts, offsets, rare_tokens
                    ),
                }

    schema = "n_tokens long, unigram_score double, score double, unlisted array<long>"
    if not table:
        return add_computed_columns(
            docs, score_column, schema, keep_input=False, block_bytes=_BLOCK_BYTES
        )
    sequences = materialize_and_cleanup(
        _build_keyed_sequences(docs, frequent, table.weights.n_shards), "sequences"
    )
    output_schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(schema)])
    return table.map_blocks(hmm, sequences, score_blocks, output_schema)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `unigram_score` and `score` for each row.

    Both scores are base-10 log probabilities of the full text. A null or empty text consists of just the end
    token. IDs may be null or duplicated, other columns are ignored, and empty input gives an empty result.
    """

    def score_with_row_ids() -> DataFrame:
        scored_df = _score_with_frequent_counts(docs.select("doc_id", "text"), model)
        return scored_df.selectExpr(
            "*",
            "n_tokens - size(unlisted) AS n_listed",
            "monotonically_increasing_id() AS row",
        )

    base_scores_df = compute_and_materialize(
        docs.sparkSession, score_with_row_ids, "scores"
    )

    # A token's actual count scales its unigram probability and its share of the pooled symbol by the same factor.
    rare_tokens_df = base_scores_df.select(
        "row", explode("unlisted").alias("token")
    ).join(model.rare_counts, "token")
    gain = log10(col("count") / SMOOTHING + 1)
    gain_aggs = F.sum(gain).alias("gain"), F.sum(when(col("pooled"), gain)).alias(
        "pooled_gain"
    )
    return base_scores_df.join(
        rare_tokens_df.groupBy("row").agg(count("*").alias("n_rare"), *gain_aggs),
        "row",
        "left",
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_listed + coalesce(n_rare, 0) AS n_known",
        "unigram_score + coalesce(gain, 0) AS unigram_score",
        "score + coalesce(pooled_gain, 0) AS score",
    )
