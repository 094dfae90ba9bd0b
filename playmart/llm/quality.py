"""Quality rules applied as a short-circuit cascade.

Rules are profiled on a sample and ordered by how many documents they reject per second. Each rule is evaluated
only on the documents that passed the preceding rules. The order affects the cost and which rule is reported
for a document that fails several, but never whether a document is kept.
"""

import string
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from playmart.llm.arrays import hash_slices
from playmart.llm.blocks import Columns, add_computed_columns, map_blocks
from playmart.llm.words import TextBuffer, flag_duplicates_within_texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_MAX_RULES = 16


def _find_nonblank_lines(
    texts: TextBuffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and length of each line that contains a word."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    nonblank = np.logical_or.reduceat(texts.in_word, starts)
    return (
        np.searchsorted(texts.bounds, starts[nonblank], "right") - 1,
        starts[nonblank],
        (ends - starts)[nonblank],
    )


def _count_duplicate_lines(texts: TextBuffer) -> np.ndarray:
    text_indices, starts, lengths = _find_nonblank_lines(texts)
    is_duplicate = flag_duplicates_within_texts(
        hash_slices(texts.data, starts, lengths), text_indices
    )
    return np.bincount(text_indices[is_duplicate], minlength=len(texts))


def _count_repeated_ngram_words(texts: TextBuffer) -> np.ndarray:
    starts, hashes = texts.windows(REPEAT_WINDOW)
    repeated_starts = starts[
        flag_duplicates_within_texts(hashes, texts.text_of_word[starts], first_too=True)
    ]
    in_repeated_ngram = np.zeros(texts.word_bounds[-1], bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + offset] = True
    return texts.count_words(in_repeated_ngram)


def _count_consecutive_repeats(texts: TextBuffer) -> np.ndarray:
    is_repeat = np.diff(texts.text_of_word, prepend=-1) == 0
    is_repeat[1:] &= texts.word_hashes[1:] == texts.word_hashes[:-1]
    return texts.count_words(is_repeat)


METRICS: Mapping[str, Callable[[TextBuffer], np.ndarray]] = {
    "n_words": lambda texts: texts.n_words,
    # Code points within words, counted by skipping UTF-8 continuation bytes.
    "word_chars": lambda texts: texts.count_bytes(
        texts.in_word & (texts.data >> 6 != 2)
    ),
    "n_symbols": lambda texts: texts.count_bytes(texts.among(SYMBOLS)),
    "n_capitals": lambda texts: texts.count_bytes(
        texts.among(string.ascii_uppercase.encode())
    ),
    "n_digits": lambda texts: texts.count_bytes(texts.among(string.digits.encode())),
    # Non-blank lines, and those that duplicate an earlier line.
    "n_lines": lambda texts: np.bincount(
        _find_nonblank_lines(texts)[0], minlength=len(texts)
    ),
    "n_dup_lines": _count_duplicate_lines,
    # Words in an n-gram that occurs more than once in the text, including its first occurrence.
    "n_repeat_words": _count_repeated_ngram_words,
    # Words that equal the previous word.
    "n_stutters": _count_consecutive_repeats,
}


class Measures:
    """Lazily computed, cached `METRICS` for a batch of texts, looked up by name."""

    def __init__(
        self, column: pa.Array, cache: dict[str, np.ndarray] | None = None
    ) -> None:
        self.column = column
        self.texts = TextBuffer(column)
        self.known = cache or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = METRICS[name](self.texts)
        return self.known[name]

    def only(self, mask: np.ndarray) -> "Measures":
        return Measures(
            self.column.filter(mask),
            {name: values[mask] for name, values in self.known.items()},
        )


class QualityRule(NamedTuple):
    name: str
    rejects: Callable[[Measures], np.ndarray]


RULES = (
    QualityRule(
        "repeated_passages",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
    ),
    QualityRule("repeated_lines", lambda m: m["n_dup_lines"] > 0.5 * m["n_lines"]),
    QualityRule("repeated_words", lambda m: m["n_stutters"] > 0.3 * m["n_words"]),
    QualityRule("too_short", lambda m: m["n_words"] < MIN_WORDS),
    QualityRule(
        "word_length",
        lambda m: (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 15 * m["n_words"]),
    ),
    QualityRule("symbols", lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    QualityRule("shouting", lambda m: m["n_capitals"] > 0.5 * m["word_chars"]),
    QualityRule("mostly_digits", lambda m: m["n_digits"] > 0.5 * m["word_chars"]),
)


def order_rules(
    rules: Sequence[QualityRule], seconds: Sequence[float], outcomes: Mapping[int, int]
) -> list[QualityRule]:
    """Order rules greedily by the number of remaining documents they reject per second.

    `outcomes` maps a rejection bitmask (bit i is set if rule i rejects) to a document count. Documents rejected
    by an earlier rule do not count towards later ones, and ties go to the cheaper rule.
    """
    remaining = set(range(len(rules)))
    ordered_rules = []

    def get_priority(index: int) -> tuple[float, float, int]:
        n_rejected = sum(
            count for outcome, count in outcomes.items() if outcome >> index & 1
        )
        return n_rejected / max(seconds[index], 1e-9), -seconds[index], -index

    while remaining:
        best = max(remaining, key=get_priority)
        remaining.remove(best)
        ordered_rules.append(rules[best])
        outcomes = {
            outcome: count
            for outcome, count in outcomes.items()
            if not outcome >> best & 1
        }
    return ordered_rules


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_size: int = 5000
) -> list[QualityRule]:
    """Order the rules by their cost and selectivity on about `sample_size` documents."""
    if len(rules) > _MAX_RULES:
        raise ValueError(f"a cascade takes at most {_MAX_RULES} rules")

    def profile_rules(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            outcomes = np.zeros(len(block), np.int64)
            seconds = []
            for index, rule in enumerate(rules):
                metrics = Measures(block["text"])
                start_time = time.thread_time()
                outcomes[rule.rejects(metrics)] += 1 << index
                seconds.append((time.thread_time() - start_time) / len(block))
            yield {"outcome": outcomes, "seconds": [seconds] * len(block)}

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    rule_seconds = array(*(F.sum(col("seconds")[index]) for index in range(len(rules))))
    profiled = map_blocks(sample, profile_rules, "outcome long, seconds array<double>")
    totals = (
        profiled.groupBy("outcome")
        .agg(F.count("*").alias("documents"), rule_seconds.alias("seconds"))
        .collect()
    )
    seconds = [sum(row.seconds[index] for row in totals) for index in range(len(rules))]
    return order_rules(rules, seconds, {row.outcome: row.documents for row in totals})


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[QualityRule],
    metric_names: Sequence[str] = (),
    keep_text: bool = True,
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first failing rule) and the `METRICS` listed in `metric_names`.

    Each row is evaluated independently on its full text, so ids may be null or duplicated. A null or empty text
    scores 0 on every metric and is too short. Existing output columns are replaced; empty input gives empty output.
    """

    def evaluate_rules(column: pa.Array) -> Columns:
        metrics, active_rows = Measures(column), np.arange(len(column))
        metric_columns = {name: metrics[name] for name in metric_names}
        rejected_by = np.full(len(column), None)
        for rule in cascade:
            if len(active_rows) and (rejected := rule.rejects(metrics)).any():
                rejected_by[active_rows[rejected]] = rule.name
                active_rows, metrics = active_rows[~rejected], metrics.only(~rejected)
        return {
            **metric_columns,
            "kept": pd.isna(rejected_by),
            "rejected_by": rejected_by,
        }

    schema = (
        "".join(f"{name} long, " for name in metric_names)
        + "kept boolean, rejected_by string"
    )
    return add_computed_columns(docs, evaluate_rules, schema, keep_input=keep_text)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    metadata = docs.drop("text")
    evaluated = apply_cascade(
        docs.select("text", struct(metadata["*"]).alias("others")),
        plan_cascade(docs, rules),
    )
    return (
        evaluated.where("kept").select("text", "others.*").to(docs.schema.toNullable())
    )
