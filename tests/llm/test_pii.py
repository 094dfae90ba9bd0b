"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from playmart.llm import jobs
from playmart.llm.pii import (
    fit_label_model,
    find_personal_data,
    redact_personal_data,
    train_classifier,
)
from tests.llm.corpora import documents, edge_case_documents, generate_text

PII_CASES = [
    ("Dear {}, thank you", "name", "Sarah Miller"),
    ("signed by Dr. {} today", "name", "Oluwa Adeyemi"),
    ("call {} now", "phone", "(415) 555-0132"),
    ("both {} 192.0.2.17", "phone", "+1 (415) 555-0132"),
    ("SSN: {}", "national_id", "219-09-9999"),
    ("IBAN {} please", "iban", "DE89 3704 0044 0532 0130 00"),
    ("was born on {} in", "birth_date", "14 March 1987"),
    ("lives at {} now", "address", "12 Orchard Lane"),
    ("write to {} soon", "email", "jane [at] example [dot] org"),
    ("client {} connected", "ip", "2001:db8::8a2e:370:7334"),
]
NON_PII_TEXTS = [
    "The United States and New York",
    "published 2021-03-04 and again on 2022-05-06",
    "order 123-456-7890 has shipped",
    "the number 4111111111111112 fails its check",
    "Bakaro Dilemu opens a sentence",
]


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.8, 0.65, 0.9])
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)[:, None]
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < accuracy, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    unlabelled = np.zeros(len(counts), bool)
    estimated_accuracy, priors, _ = fit_label_model(
        np.ones((len(counts), 1)), patterns, unlabelled, counts
    )
    assert estimated_accuracy == pytest.approx(accuracy, abs=0.02)
    assert priors == pytest.approx([0.3], abs=0.02)


@pytest.mark.parametrize("corpus", ["mixed", "sample", "empty"])
def test_classifier_detects_pii_without_false_positives(spark, source_dirs, corpus):
    snippets = [
        template.format(value) for template, _, value in PII_CASES[::2]
    ] + NON_PII_TEXTS[::2]
    mixed_rows = [
        (
            n,
            f"{generate_text(n, 9)} {snippets[n % len(snippets)]} {generate_text(-n, 9)}",
        )
        for n in range(400)
    ]
    sample_df = jobs.read_table(spark, source_dirs["sample"], "documents")
    classifier = train_classifier(
        sample_df
        if corpus == "sample"
        else documents(spark, mixed_rows * (corpus == "mixed"))
    )
    for template, kind, value in PII_CASES:
        text = template.format(value)
        assert (kind, value) in [
            (span[0], text[span[1] : span[2]]) for span in classifier.spans(text, 0.5)
        ]
    assert [text for text in NON_PII_TEXTS if classifier.spans(text, 0.5)] == []


def summarize_strict_format_redaction(text):
    def is_luhn_valid(digits):
        return (
            sum(
                sum(map(int, str(int(d) * (1 + i % 2))))
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    return (
        *(sum(span[0] == kind for span in spans) for kind in formats),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_strict_format_detection_matches_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "a",
        "@b.c",
        "@",
        ".",
        "_",
        "+1",
        "+",
        " ",
        "-",
        "0",
        "255.",
        "256.",
        "0007.",
        "4111",
        "(0)",
        "😀",
        "٣",
    ]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(parts, k=120))) for n in range(600)
    ]
    rows.append((600, "4111 1111-1111 1111@example.org"))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = Counter(
        row[:6] for row in jobs.personal_data(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        (doc_id, *summarize_strict_format_redaction(text or ""))
        for doc_id, text in rows
    )


def test_redaction_changes_only_pii_spans(spark):
    long_runs = "a" * 200_000 + " @ " + "1" * 200_000
    rows = [
        *edge_case_documents(),
        (1, long_runs),
        (2, "é jo@example.org or 4111111111111111@example.org."),
    ]
    docs_df = documents(spark, rows)
    classifier = train_classifier(docs_df)
    redacted_df = redact_personal_data(docs_df, classifier)
    assert redacted_df.columns == docs_df.columns
    assert Counter(row[:2] for row in redacted_df.collect()) == Counter(
        [*rows[:-1], (2, "é [EMAIL] or [EMAIL].")]
    )
    assert find_personal_data(documents(spark, []), classifier).collect() == []
