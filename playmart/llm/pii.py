"""Finding personal data by weak supervision, without hand-labelled spans.

Labelers vote on every candidate span of the corpus. Expectation-maximisation estimates from their agreements
how reliable each one is (Dawid and Skene, 1979), which gives every candidate a probability. A logistic
classifier, which also sees the span's kind and shape, is trained on those probabilities and has the last word.

A candidate is described by a few small categories, so all of them reduce to a table of counts whose size
does not depend on the corpus, and both models are fitted on that table.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.blocks import Columns, add_computed_columns, map_blocks
from playmart.llm.pii_labelers import PII_KINDS, LABELERS, Candidate, find_candidates

# Before any evidence, a labeler counts as having been right in 18 of 20 votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 18, 20
# However common a kind is, a span on which all labelers abstain is no personal data; however rare, votes can win.
_CLASS_PRIOR_RANGE = (0.15, 0.4)
_L2_PENALTY = 5.0
_N_SHAPE_FEATURES = 4

_SPANS_SCHEMA = "personal_data array<struct<kind string, start long, end long, certain boolean, probability double>>"


def _extract_span_features(span: Candidate) -> tuple[int, ...]:
    """The span's kind, whether it is certain, the votes on it and its shape."""
    shape = (
        len(span.value) > 15,
        span.value.isalnum(),
        span.before.rstrip(" ")[-1:] in ".!?\n",
        span.after[:1] in ".,;\n",
    )
    return (
        PII_KINDS.index(span.kind),
        int(span.certain),
        *(vote(span) for vote in LABELERS),
        *map(int, shape),
    )


class _SpanFeatures:
    def __init__(self, rows: Sequence[Sequence[int]]) -> None:
        table = np.array(rows, np.int64).reshape(
            -1, 2 + len(LABELERS) + _N_SHAPE_FEATURES
        )
        self.kinds = np.eye(len(PII_KINDS))[table[:, 0]]
        self.certain = table[:, 1] == 1
        self.votes = table[:, 2:-_N_SHAPE_FEATURES]
        self.features = np.hstack([self.kinds, table[:, 2:]])


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(
    kinds: np.ndarray,
    votes: np.ndarray,
    certain: np.ndarray,
    counts: np.ndarray,
    iterations: int = 200,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each labeler's accuracy, each kind's share of true spans, and each row's probability of being true.

    A row stands for `counts` candidates; `kinds` is one-hot. Certain rows are known to be true.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    shares = np.full(kinds.shape[1], np.mean(_CLASS_PRIOR_RANGE))
    for _ in range(iterations):
        truth = np.where(
            certain, 1.0, _sigmoid(kinds @ _logit(shares) + votes @ _logit(accuracy))
        )
        right = (counts * truth) @ (votes > 0) + (counts * (1 - truth)) @ (votes < 0)
        accuracy = (right + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        shares = np.clip(
            ((counts * truth) @ kinds + 1) / (counts @ kinds + 4), *_CLASS_PRIOR_RANGE
        )
    return accuracy, shares, truth


def _fit_logistic(
    features: np.ndarray, truth: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Newton's method on soft labels. Weights are drawn toward `prior`, which features never seen keep."""
    weights = prior
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - truth)) + _L2_PENALTY * (
            weights - prior
        )
        curvature = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(curvature, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """The final classifier, with the accuracy that was estimated for each labeler on the way."""

    weights: np.ndarray
    reliabilities: dict[str, float]

    def spans(
        self, text: str | None, threshold: float
    ) -> list[tuple[str, int, int, bool, float]]:
        """All certain spans and, likeliest first, the others above `threshold` that cover something new."""
        if not (found := list(find_candidates(text or ""))):
            return []
        described = _SpanFeatures([_extract_span_features(span) for span in found])
        chances = np.where(
            described.certain, 1.0, _sigmoid(described.features @ self.weights)
        ).tolist()
        accepted, covered = [], bytearray(len(text))
        for chance, span in sorted(
            zip(chances, found, strict=True), key=lambda pair: -pair[0]
        ):
            if (
                span.certain
                or chance > threshold
                and not all(covered[span.start : span.end])
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                accepted.append((span.kind, span.start, span.end, span.certain, chance))
        return sorted(
            accepted, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
        )


def train_classifier(docs: DataFrame) -> SpanClassifier:
    """Learn from every candidate span of every text. Without any, all labelers count as equally reliable."""

    def tally(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        texts = (text for block in blocks for text in block["text"].to_pylist() if text)
        seen = Counter(
            _extract_span_features(span)
            for text in texts
            for span in find_candidates(text)
        )
        yield {"description": list(seen), "spans": list(seen.values())}

    tallies = map_blocks(
        docs.select("text"), tally, "description array<tinyint>, spans long"
    )
    rows = sorted(
        tallies.groupBy("description").agg(F.sum("spans").alias("spans")).collect()
    )
    described = _SpanFeatures([row.description for row in rows])
    counts = np.array([row.spans for row in rows], float)
    accuracy, shares, truth = fit_label_model(
        described.kinds, described.votes, described.certain, counts
    )
    label_model = np.concatenate(
        [_logit(shares), _logit(accuracy), np.zeros(_N_SHAPE_FEATURES)]
    )
    reliabilities = dict(
        zip((labeler.__name__ for labeler in LABELERS), accuracy.tolist(), strict=True)
    )
    return SpanClassifier(
        _fit_logistic(described.features, truth, counts, label_model), reliabilities
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add `personal_data`: the spans found in each whole text, by start and then in the order of `KINDS`.

    Offsets count code points and the end is excluded. Validated e-mail addresses, IPv4 addresses, card numbers
    and international phone numbers are `certain` and always reported, even where they overlap.

    Rows are scanned on their own and without a shuffle, so ids may be null or repeated. A null or empty text
    has no spans, a column `personal_data` is replaced, and an empty table stays empty.
    """

    def scan(column: pa.Array) -> Columns:
        return {
            "personal_data": [
                classifier.spans(text, threshold) for text in column.to_pylist()
            ]
        }

    return add_computed_columns(docs, scan, _SPANS_SCHEMA, keep_input=keep_text)


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Replace each span of `find_personal_data` in `text` by its kind, such as `[EMAIL]`.

    Overlapping spans become one marker, named for the first. Null texts and all other columns stay as they are.
    """

    def redact(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end, _, _ in classifier.spans(text, threshold):
            if start >= done:
                parts += [text[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    redacted = add_computed_columns(
        docs,
        lambda column: {"text": [redact(text) for text in column.to_pylist()]},
        "text string",
    )
    return redacted.to(docs.schema.toNullable())
