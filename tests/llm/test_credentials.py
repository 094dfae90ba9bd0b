"""All passwords, keys and tokens in this file are fake test data."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from math import log10

import pytest

from playmart.llm import jobs
from playmart.llm.credentials import find_secrets
from playmart.llm.guess_cost import JOIN_COST, GuessModel, brute_force_cost
from tests.llm.corpora import documents, edge_case_documents

MODEL = GuessModel()


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("xk9xk9xk9", ["repeat"]),
        ("zxcvbnm", ["keyboard"]),
        ("Summer1999q7#pasdfgh", ["word", "date", "brute_force", "keyboard"]),
    ],
)
def test_segments_values_into_lowest_cost_patterns(value, patterns):
    assert [segment.pattern for segment in MODEL.cheapest(value)[1]] == patterns


def test_segmentation_minimizes_guess_cost():
    rng = random.Random(0)
    parts = ["love", "1984", "qwer", "aaa", "Z", "7", "!", "d0g", "abab", "é", "010203"]
    for _ in range(200):
        value = "".join(rng.choices(parts, k=4))

        @cache
        def min_cost_from(start, value=value):
            candidates = [
                (segment.end, segment.cost)
                for segment in MODEL.patterns_at(value, start)
            ]
            candidates += [
                (end, sum(map(brute_force_cost, value[start:end])))
                for end in range(start + 1, len(value) + 1)
            ]
            return min(
                cost + (JOIN_COST + min_cost_from(end) if end < len(value) else 0)
                for end, cost in candidates
            )

        cost, segments = MODEL.cheapest(value)
        assert cost == pytest.approx(min_cost_from(0))
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


@pytest.mark.parametrize(
    ("unit", "copies"),
    [("0", 200), ("12", 5000), ("k3Jx!9qPzm#7w", 2), ("x7" * 40 + "!k", 3)],
)
def test_repeated_substring_is_one_segment_regardless_of_length(unit, copies):
    cost, segments = MODEL.cheapest(unit * copies)
    assert [segment.pattern for segment in segments] == ["repeat"]
    assert cost == pytest.approx(MODEL.cheapest(unit)[0] + log10(copies))


def test_long_keyboard_walk_is_one_segment():
    keyboard_walk = "1234567890-=][poiuytrewqasdfghjkl;'/.,mnbvcxz"
    assert [
        segment.pattern
        for segment in MODEL.cheapest(keyboard_walk + keyboard_walk[-2::-1])[1]
    ] == ["keyboard"]


def test_detects_secrets_by_context_and_ignores_prose_and_placeholders(spark):
    cases = {
        "my password is Dragon1987, sorry": [("Dragon1987", True)],
        "the password is sunshine": [("sunshine", True)],
        "pwd: 'r8$Lq!27vXw#'": [("r8$Lq!27vXw#", False)],
        "db://admin:k3Jx!9qPzm@db.example": [("k3Jx!9qPzm", False)],
        "run --password qwerty123 now": [("qwerty123", True)],
        "a password is important, the token was stolen": [],
        "pwd=******** pwd=${DB_PASSWORD} pwd=your_password_here": [],
    }
    for row in find_secrets(documents(spark, enumerate(cases))).collect():
        assert [
            (row.text[secret.start : secret.end], secret.weak) for secret in row.secrets
        ] == cases[row.text]


def summarize_fixed_format_redaction(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    )
    counts = Counter(kind for _, _, kind in spans)
    return (
        counts["assign"],
        counts["access"],
        counts["hex"],
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_fixed_format_detection_matches_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_Key",
        "ſecret",
        ":",
        " = ",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
        "EXAMPLE0",
        " ",
        "😀",
    ]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(parts, k=40))) for n in range(400)
    ]
    rows.append((400, "token=" + "ab" * 5000))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = Counter(row[:5] for row in jobs.secrets(spark, str(tmp_path)).collect())
    assert actual == Counter(
        (doc_id, *summarize_fixed_format_redaction(text or "")) for doc_id, text in rows
    )
    assert find_secrets(documents(spark, [])).collect() == []
