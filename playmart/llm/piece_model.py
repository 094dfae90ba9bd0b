"""A SentencePiece vocabulary stored as sorted hash keys, and a batched Viterbi search over it.

For a unigram model, the best path has the highest total score. A byte-pair encoding (BPE) model's scores only
rank its merges, but its segmentation is the unique path on which every pair of adjacent pieces is unchanged when
re-encoded in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). All other transitions
are therefore excluded from the lattice, so the same search returns the same IDs as the model's own encoder.
"""

from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

UNKNOWN = -1
_SPACE_MARKER = "▁"
# SentencePiece scores an out-of-vocabulary character this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CACHE_SLOTS = 1_000_003
_DIRECTORY_BITS = 18


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_keys(characters: np.ndarray) -> np.ndarray:
    """Hash single characters. A string's key is the polynomial hash of these keys with base `GOLDEN_RATIO_64`."""
    return mix64(characters.astype(np.uint64) + GOLDEN_RATIO_64)


def _find_last_merge(
    piece: str, piece_to_id: dict[str, int], scores: Sequence[float]
) -> tuple[int, int]:
    """Return the two piece IDs in the final BPE merge that forms `piece`, or `UNKNOWN` if BPE never forms it."""
    parts = list(piece)
    while len(parts) > 2:
        merges = [
            (-scores[piece_to_id[a + b]], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in piece_to_id
        ]
        if not merges:
            break
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (
        tuple(piece_to_id.get(part, UNKNOWN) for part in parts)
        if len(parts) == 2
        else (UNKNOWN, UNKNOWN)
    )


def load_piece_model(path: str) -> "PieceModel":
    """Load a unigram or BPE `.model` file. It must be lossless, with byte fallback and no text normalization."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    normalizer = proto.normalizer_spec
    model_type = proto.trainer_spec.model_type
    texts = [
        (
            piece.piece.replace(_SPACE_MARKER, " ")
            if piece.type == piece_types.NORMAL
            else ""
        )
        for piece in proto.pieces
    ]
    byte_to_id = {
        int(piece.piece[1:-1], 16): piece_id
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type == piece_types.BYTE
    }
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or len(byte_to_id) < 256
    ):
        raise ValueError(f"{path} normalizes texts or has no byte pieces")
    if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE) or any(
        p.type == piece_types.USER_DEFINED for p in proto.pieces
    ):
        raise ValueError(f"{path} is not a plain unigram or byte-pair model")
    if any(" " in text.lstrip(" ") for text in texts):
        raise ValueError(f"{path} has pieces that span words")
    scores = [piece.score for piece in proto.pieces]
    byte_ids = [byte_to_id[byte] for byte in range(256)]
    return PieceModel(
        texts,
        scores,
        byte_ids,
        normalizer.add_dummy_prefix,
        model_type == TrainerSpec.BPE,
    )


class PieceModel:
    """A SentencePiece vocabulary. `texts` and `scores` are indexed by ID; control and byte pieces have empty text."""

    def __init__(
        self,
        texts: list[str],
        scores: list[float],
        byte_ids: list[int],
        leading_space: bool,
        byte_pair: bool,
    ) -> None:
        self.leading_space = leading_space
        self.byte_pair = byte_pair
        self.byte_ids = np.array(byte_ids, np.int32)
        id_to_byte = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        self.surfaces = pa.array(
            [
                id_to_byte.get(piece_id, text.encode())
                for piece_id, text in enumerate(texts)
            ]
        )
        self.lengths = np.array([len(text) for text in texts])
        self.longest = int(self.lengths.max())
        self.powers = np.cumprod(
            np.array([1] + [GOLDEN_RATIO_64] * self.longest, np.uint64)
        )

        char_keys = character_keys(code_points("".join(texts)))
        chars_remaining = (
            np.repeat(self.lengths, self.lengths) - 1 - concat_ranges(0, self.lengths)
        )
        prefix_sums = np.insert(
            np.cumsum(char_keys * self.powers[chars_remaining]), 0, 0
        )
        self.keys = np.diff(prefix_sums[lengths_to_offsets(self.lengths)])
        normal_ids = np.flatnonzero(self.lengths).astype(np.int32)
        self.sorted_ids = np.append(
            normal_ids[np.argsort(self.keys[normal_ids])], np.int32(UNKNOWN)
        )
        self.sorted_keys = np.append(self.keys[self.sorted_ids[:-1]], ~np.uint64(0))
        bucket_min_keys = (
            np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << 64 - _DIRECTORY_BITS
        )
        self.directory = np.searchsorted(self.sorted_keys, bucket_min_keys)
        self.neighbour_keys = np.unique(
            (char_keys[:-1] * GOLDEN_RATIO_64 + char_keys[1:])[chars_remaining[:-1] > 0]
        )

        # The last score, at index `UNKNOWN`, applies to out-of-vocabulary characters.
        self.scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])
        if byte_pair:
            piece_to_id = {text: piece_id for piece_id, text in enumerate(texts)}
            self.halves = np.array(
                [_find_last_merge(text, piece_to_id, scores) for text in texts]
            )
            self.merged = self.halves.min(axis=1) != UNKNOWN
            self.reachable = self.merged | (self.lengths == 1)

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the piece ID for each key, or `UNKNOWN`. A key's high bits select where its linear scan starts."""
        query_keys = keys.ravel()
        slots = self.directory[(query_keys >> 64 - _DIRECTORY_BITS).view(np.int64)]
        pending = np.flatnonzero(self.sorted_keys[slots] < query_keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.sorted_keys[slots[pending]] < query_keys[pending]]
        return np.where(
            self.sorted_keys[slots] == query_keys, self.sorted_ids[slots], UNKNOWN
        ).reshape(keys.shape)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the concatenated text of each pair as those same two pieces.

        Their merges are undone in reverse order. At no step may a merge across the boundary outrank the
        merge that was applied next; ties go to the leftmost merge.
        """
        is_merged = self.merged
        is_compatible = self.reachable[left] & self.reachable[right]
        active = np.flatnonzero(is_compatible)
        left = left[active]
        right = right[active]
        score_limits = np.full(len(active), -np.inf)
        while len(active):
            spanning_ids = self.probe(
                self.keys[left] * self.powers[self.lengths[right]] + self.keys[right]
            )
            is_compatible[active] = (spanning_ids == UNKNOWN) | (
                self.scores[spanning_ids] <= score_limits
            )
            still_active = is_compatible[active] & (is_merged[left] | is_merged[right])
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
            undo_left = is_merged[left] & (
                ~is_merged[right] | (self.scores[left] < self.scores[right])
            )
            score_limits = np.where(
                undo_left, self.scores[left], np.nextafter(self.scores[right], -np.inf)
            )
            left = np.where(undo_left, self.halves[left, 1], left)
            right = np.where(undo_left, right, self.halves[right, 0])
        return is_compatible


class Viterbi:
    """Batched Viterbi search with a fixed-size cache of which transitions between pieces are allowed."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.memo_pairs = np.full(_CACHE_SLOTS, -1)
        self.memo_allowed = np.zeros(_CACHE_SLOTS, bool)
        # Initial state for a word: no piece can start before the next character.
        self.word_start = np.array(
            [-np.inf] * (model.longest - 1) + [0.0] + [UNKNOWN] * model.longest
        ).tobytes()

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self.model.lengths) + right
        slots = pair_keys % _CACHE_SLOTS
        is_allowed = self.memo_allowed[slots]
        cache_misses = np.flatnonzero(self.memo_pairs[slots] != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            is_compatible = self.model.stay_apart(
                *np.divmod(new_keys, len(self.model.lengths))
            )
            (
                self.memo_pairs[new_keys % _CACHE_SLOTS],
                self.memo_allowed[new_keys % _CACHE_SLOTS],
            ) = (new_keys, is_compatible)
            is_allowed[cache_misses] = is_compatible[inverse]
        return is_allowed

    def _advance(
        self, words: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best score and last piece at each character. `states` supplies both for a prefix of each row."""
        model, (n_words, length), prefix_len = (
            self.model,
            words.shape,
            states.shape[1] // 2,
        )
        best_scores = np.zeros((n_words, length + 1))
        last_pieces = np.full((n_words, length + 1), UNKNOWN, np.int32)
        best_scores[:, 1 : prefix_len + 1], last_pieces[:, 1 : prefix_len + 1] = (
            states[:, :prefix_len],
            states[:, prefix_len:],
        )
        # Column j holds the hash key of the j + 1 characters ending at the current position.
        suffix_keys = np.zeros((n_words, min(length, model.longest)), np.uint64)
        row_indices = np.arange(n_words)
        for end in range(1, length + 1):
            width = min(end, model.longest)
            suffix_keys[:, 1:width] = (
                suffix_keys[:, : width - 1] * GOLDEN_RATIO_64 + words[:, end - 1, None]
            )
            suffix_keys[:, 0] = words[:, end - 1]
            if end <= prefix_len:
                continue
            pieces = model.probe(suffix_keys[:, :width])
            is_valid = pieces != UNKNOWN
            if model.byte_pair:
                previous_pieces = last_pieces[:, end - width : end][:, ::-1]
                is_known_pair = is_valid & (previous_pieces != UNKNOWN)
                is_valid[is_known_pair] = self._may_follow(
                    previous_pieces[is_known_pair], pieces[is_known_pair]
                )
            is_valid[:, 0] |= pieces[:, 0] == UNKNOWN
            path_scores = np.where(
                is_valid,
                best_scores[:, end - width : end][:, ::-1] + model.scores[pieces],
                -np.inf,
            )
            best_indices = path_scores.argmax(axis=1)
            best_scores[:, end], last_pieces[:, end] = (
                path_scores[row_indices, best_indices],
                pieces[row_indices, best_indices],
            )
        return best_scores[:, 1:], last_pieces[:, 1:]

    def backpointers(self, words: np.ndarray) -> np.ndarray:
        """Return the best piece ending at each character, given equal-length words as rows of character keys."""
        return self._advance(words, np.empty((len(words), 0)))[1]

    def section_backpointers(
        self, sections: np.ndarray, is_word_start: Sequence[bool], initial_state: bytes
    ) -> tuple[np.ndarray, bytes]:
        """Search consecutive sections of long words from `initial_state`; return the backpointers and final state.

        Each row starts with the `model.longest` characters preceding its section, and a state holds the relative
        scores and backpointers for that context. All sections are searched together from guessed entry states, then
        rerun wherever the previous section's exit state differs, until all guesses match. Exit states rarely depend
        on entry states in ordinary text, and periodic runs, where they do, have few distinct subproblems, so this
        converges in a few passes regardless of word length.
        """
        context_len = self.model.longest
        section_keys = [section.tobytes() for section in sections]
        backpointer_cache = {}
        exit_states = {}
        guessed_states = [self.word_start] * len(sections)
        while True:
            cache_keys, state = [], initial_state
            for section_key, starts_word, guessed_state in zip(
                section_keys, is_word_start, guessed_states, strict=True
            ):
                cache_keys.append(
                    (section_key, self.word_start if starts_word else state)
                )
                state = exit_states.get(cache_keys[-1], guessed_state)
            cache_misses = {
                key: row
                for row, key in enumerate(cache_keys)
                if key not in backpointer_cache
            }
            if not cache_misses:
                return np.array([backpointer_cache[key] for key in cache_keys]), state
            entry_states = np.array(
                [np.frombuffer(entry_state) for _, entry_state in cache_misses]
            )
            best_scores, last_pieces = self._advance(
                sections[list(cache_misses.values())], entry_states
            )
            new_states = np.hstack(
                [
                    best_scores[:, -context_len:] - best_scores[:, -1:],
                    last_pieces[:, -context_len:],
                ]
            )
            backpointer_cache.update(
                zip(cache_misses, last_pieces[:, context_len:], strict=True)
            )
            exit_states.update(
                zip(cache_misses, map(np.ndarray.tobytes, new_states), strict=True)
            )
            guessed_states = [exit_states[key] for key in cache_keys]
