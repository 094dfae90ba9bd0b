import random
from collections import Counter

import pytest

from playmart.llm import jobs
from playmart.llm.quality import (
    RULES,
    QualityRule,
    apply_cascade,
    drop_low_quality,
    order_rules,
    plan_cascade,
)
from tests.llm.corpora import documents, edge_case_documents, generate_text, tokenize

LOW_QUALITY_TEXTS = {
    "repeated_passages": f"{generate_text(1, 30)} {generate_text(1, 30)}",
    "repeated_lines": generate_text(2, 200) + "\nread more" * 4,
    "repeated_words": " ".join(
        f"{word} {word}" for word in generate_text(3, 40).split()
    ),
    "too_short": generate_text(4, 19),
    "word_length": generate_text(5, 40).replace(" ", "abcdefghijklmnop "),
    "symbols": generate_text(6, 40).replace(" ", "# "),
    "shouting": generate_text(7, 40).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1040))),
}


def reference_quality_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng, parts = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "é ",
        "#",
        "\n",
        "\r\n",
        " ",
        "\xa0",
    ]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(parts, k=rng.randrange(150)))) for n in range(300)
    ]
    rows.append((300, f"{'y' * 600}\n{'y' * 599}z\n{'y' * 600}"))
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = (
        apply_cascade(documents(spark, rows), RULES, metric_names)
        .select("doc_id", *metric_names)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("cascade", [RULES, RULES[::-1]])
def test_each_rule_rejects_its_low_quality_text_in_any_order(spark, cascade):
    docs_df = documents(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(8, 20)])
    )
    actual = (
        apply_cascade(docs_df, cascade)
        .orderBy("doc_id")
        .select("rejected_by", "kept")
        .collect()
    )
    assert actual == [*((name, False) for name in LOW_QUALITY_TEXTS), (None, True)]


def test_cascade_short_circuits_on_rejected_rows(spark):
    def reject_long(metrics):
        if (metrics["n_words"] < 3).any():
            raise ValueError("saw a rejected text")
        return metrics["n_words"] > 3

    cascade = [
        QualityRule("short", lambda metrics: metrics["n_words"] < 3),
        QualityRule("long", reject_long),
    ]
    result_df = apply_cascade(
        documents(spark, enumerate(["a", "a b c", "a b c d"])).coalesce(1), cascade
    )
    assert [row.rejected_by for row in result_df.orderBy("doc_id").collect()] == [
        "short",
        None,
        "long",
    ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        QualityRule(name, None) for name in ("dear", "twin", "cheap", "other", "idle")
    ]
    rejection_mask_counts = {0b00111: 50, 0b00001: 40, 0b01000: 10, 0: 900}
    ordered_rules = order_rules(rules, [100, 2, 1, 1, 3], rejection_mask_counts)
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "other",
        "dear",
        "twin",
        "idle",
    ]


def test_plan_cascade_puts_the_only_rejecting_rule_first(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 60).upper() if n % 2 else generate_text(n, 60))
            for n in range(400)
        ],
    )
    assert plan_cascade(docs_df, sample_size=100)[0].name == "shouting"


def test_filtering_preserves_columns_and_passing_rows(spark):
    docs_df = documents(spark, edge_case_documents())
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(filtered_df.collect()) == Counter(
        row for row in docs_df.collect() if len(tokenize(row.text)) >= 20
    )
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_quality_report_agrees_with_sample_labels(spark, source_dirs):
    labels_df = jobs.read_table(spark, source_dirs["sample"], "labels")
    labelled_rows = (
        jobs.report_quality(spark, source_dirs["sample"])
        .join(labels_df, "doc_id")
        .collect()
    )
    assert not any(row.kept and row.base_failed for row in labelled_rows)
    agreement = [
        row.kept == row.quality for row in labelled_rows if not row.base_failed
    ]
    assert sum(agreement) >= 0.98 * len(agreement)
