"""SentencePiece encoding and decoding of full texts.

Each block of texts is split into words, which are deduplicated and encoded in batches of equal length. The token
IDs are then gathered for each text. Long words are split into fixed-length sections, which are batched in the
same way. No shuffle is required.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    find_run_offsets,
)
from playmart.llm.blocks import Columns, add_computed_columns
from playmart.llm.piece_model import (
    UNKNOWN,
    PieceModel,
    Viterbi,
    character_keys,
    code_points,
)

# Large blocks benefit more from word deduplication; the search uses smaller batches that fit in the CPU cache.
_BLOCK_BYTES, _BATCH_WORDS = 4 << 20, 8192
# The section length is a multiple of common repeat periods, so periodic runs produce identical sections.
_SECTION, _BATCH_SECTIONS = 48, 2048


def _equal_length_batches(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield matrices of character positions for batches of equal-length words, one word per row."""
    order = np.argsort(lengths, kind="stable")
    for batch_start, batch_end in pairwise(
        find_run_offsets(lengths[order], np.arange(len(order)) // _BATCH_WORDS)
    ):
        yield starts[order[batch_start:batch_end], None] + np.arange(
            lengths[order[batch_start]]
        )


def _find_best_pieces(
    char_keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: PieceModel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of character positions covering all words, with the best piece ending at each position."""
    viterbi = Viterbi(model)
    is_long = lengths > _SECTION
    for positions in _equal_length_batches(starts[~is_long], lengths[~is_long]):
        yield positions, viterbi.backpointers(char_keys[positions])

    n_sections = -(-lengths[is_long] // _SECTION)
    state = viterbi.word_start
    word_indices = np.repeat(np.flatnonzero(is_long), n_sections)
    offsets = concat_ranges(0, n_sections) * _SECTION
    for batch_start in range(0, len(word_indices), _BATCH_SECTIONS):
        batch_words, batch_offsets = (
            values[batch_start : batch_start + _BATCH_SECTIONS]
            for values in (word_indices, offsets)
        )
        positions_with_context = (starts[batch_words] + batch_offsets)[
            :, None
        ] + np.arange(-model.longest, _SECTION)
        pieces, state = viterbi.section_backpointers(
            char_keys.take(positions_with_context, mode="clip"),
            batch_offsets == 0,
            state,
        )
        positions = positions_with_context[:, model.longest :]
        in_word = positions < (starts[batch_words] + lengths[batch_words])[:, None]
        yield positions[in_word], pieces[in_word]


def _encode_words(words: pa.Array, model: PieceModel) -> pa.Array:
    """Encode each word as a list of token IDs."""
    data, byte_offsets = from_binary_array(words)
    char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    word_offsets = np.searchsorted(char_offsets, byte_offsets)
    char_keys = character_keys(code_points(data.tobytes().decode()))

    # A character bigram that occurs in no piece forces a token boundary. Splitting there breaks up most long words.
    is_boundary = np.ones(len(char_keys) + 1, bool)
    is_known_bigram = pc.is_in(
        pa.array(char_keys[:-1] * GOLDEN_RATIO_64 + char_keys[1:]),
        pa.array(model.neighbour_keys),
    )
    is_boundary[1:-1] = ~is_known_bigram.to_numpy(zero_copy_only=False)
    is_boundary[word_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)

    last_pieces = np.empty(len(char_keys), np.int32)
    for positions, pieces in _find_best_pieces(
        char_keys, segment_offsets[:-1], np.diff(segment_offsets), model
    ):
        last_pieces[positions] = pieces
    on_path = np.zeros(len(char_keys), bool)
    ends = segment_offsets[1:]
    while len(ends):
        on_path[ends - 1], pieces = True, last_pieces[ends - 1]
        ends = ends - np.where(pieces == UNKNOWN, 1, model.lengths[pieces])
        ends = ends[~is_boundary[ends]]

    is_unknown = on_path & (last_pieces == UNKNOWN)
    bytes_per_char = np.diff(char_offsets)
    n_ids = np.where(is_unknown, bytes_per_char, on_path)
    ids = np.repeat(last_pieces, n_ids)
    ids[ids == UNKNOWN] = model.byte_ids[
        data[concat_ranges(char_offsets[:-1][is_unknown], bytes_per_char[is_unknown])]
    ]
    return to_list_array(ids, lengths_to_offsets(n_ids)[word_offsets])


def encode_block(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Encode each text as a list of token IDs."""
    texts = texts.cast(pa.string())
    if model.leading_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    data, text_offsets = from_binary_array(texts)
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary_array(data, word_offsets).dictionary_encode()
    ids = _encode_words(words.dictionary, model).take(words.indices)
    return to_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
    )


def decode_block(ids: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of token IDs to text."""
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(model.surfaces))),
        flat_ids,
        None,
    )
    data, piece_offsets = from_binary_array(model.surfaces.take(valid_ids))
    utf8_texts = to_binary_array(
        data,
        piece_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ],
    )
    prefix = b" " if model.leading_space else b""
    return pa.array(
        [
            text.removeprefix(prefix).decode(errors="replace")
            for text in utf8_texts.to_pylist()
        ],
        pa.string(),
    )


def encode_texts(
    docs: DataFrame, model: PieceModel, verify: bool = False, keep_text: bool = True
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full text, without start or end tokens.

    Out-of-vocabulary characters fall back to byte pieces, as does U+2581, which SentencePiece would read as a
    space. Encoding is therefore lossless; `verify` checks this by decoding and adds the result as `round_trip`.

    Rows are encoded independently, so document IDs may be null or duplicated. A null or empty text has no tokens.
    Ties between unigram paths go to the one with the shorter last piece. Existing columns with the output names
    are replaced, and empty input gives an empty result.
    """

    def encode(texts: pa.Array) -> Columns:
        ids = encode_block(texts, model)
        columns = {"token_ids": ids, "n_tokens": pc.list_value_length(ids)}
        if verify:
            columns["round_trip"] = pc.equal(
                decode_block(ids, model), texts.fill_null("")
            )
        return columns

    schema = "n_tokens long, token_ids array<int>" + ", round_trip boolean" * verify
    return add_computed_columns(
        docs, encode, schema, keep_input=keep_text, block_bytes=_BLOCK_BYTES
    )


def decode_tokens(
    df: DataFrame, model: PieceModel, column: str = "token_ids"
) -> DataFrame:
    """Add or replace `text` by decoding the token IDs in `column`.

    A null list decodes to an empty string. Control IDs, nulls and out-of-vocabulary IDs are skipped, and byte
    pieces that are not valid UTF-8 become U+FFFD.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_block(ids, model)

    return df.withColumn("text", decode(column))
