"""All benchmark items in this file are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest

from playmart.folders import Folder, get_scratch_root
from playmart.llm import decontamination, jobs
from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.decontamination import (
    LeakThresholds,
    lcs_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from playmart.llm.latent_space import (
    TERM_DTYPE,
    Passages,
    split_passages,
    fit_latent_space,
)
from playmart.sources.literals import create_local_df
from tests.llm.corpora import documents, edge_case_documents, generate_text, mutate_text


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string, answer string")


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices(range(4), k=rng.randrange(80)) for _ in range(2))
        dp = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            dp[i + 1, j + 1] = max(
                dp[i, j] + (left[i] == right[j]), dp[i, j + 1], dp[i + 1, j]
            )
        assert lcs_length(left, right) == dp[-1, -1]


def test_randomized_svd_finds_leading_singular_vectors(spark):
    rng, n_terms = np.random.default_rng(0), 120
    texts = [
        (20 * (n % 6) + rng.integers(0, 20, rng.integers(0, 200))).astype(TERM_DTYPE)
        for n in range(200)
    ]
    terms = np.concatenate(texts)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    _, starts, lengths = split_passages(offsets)
    corpus = create_local_df(
        spark, [(text.tobytes(),) for text in texts], "terms binary"
    ).repartition(3)
    space = fit_latent_space(
        corpus, n_terms, Passages(terms, starts[:30], lengths[:30]), rank=6, passes=3
    )

    counts = np.array(
        [
            np.bincount(terms[start:][:n], minlength=n_terms)
            for start, n in zip(starts, lengths, strict=True)
        ]
    )
    idf = np.log((len(counts) + 2) / ((counts > 0).sum(0) + 1))
    tfidf = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    _, values, vectors = np.linalg.svd(
        np.vstack([tfidf / len(tfidf) ** 0.5, tfidf[:30] / 30**0.5])
    )
    assert space.singular_values == pytest.approx(values[:6], rel=1e-3)
    assert np.linalg.norm(vectors[:6] @ space.vectors, axis=0) == pytest.approx(
        1, abs=1e-3
    )


def test_detects_paraphrased_items_without_flagging_clean_documents(spark):
    rng = random.Random(0)
    items = [generate_text(n, rng.randrange(14, 130), 50_000) for n in range(1, 401)]
    injected = {
        n: mutate_text(item, len(item.split()) // 5 * (n % 2), n)
        for n, item in enumerate(items)
    }
    rows = [
        (
            n,
            f"{generate_text(1000 + n, n % 90, 50_000)} {injected.get(n, '')} {generate_text(2000 + n, 200)}",
        )
        for n in range(900)
    ]
    leaks = find_leaks(
        documents(spark, rows),
        make_benchmark_df(spark, [(n, item, None) for n, item in enumerate(items)]),
    )
    detected = {(row.doc_id, row.item_id) for row in leaks.collect()}
    assert (
        {(n, n) for n in injected if n % 2 == 0}
        <= detected
        <= {(n, n) for n in injected}
    )
    assert sum(doc_id % 2 for doc_id, _ in detected) >= 0.97 * len(injected) / 2


def test_retrieval_has_high_recall_against_exhaustive_search(spark):
    items = [generate_text(n, 15 + n, 50_000) for n in range(1, 41)]
    injected = (
        mutate_text(item, len(item.split()) * (n % 5) // 10, n)
        for n, item in enumerate(items)
    )
    docs = documents(
        spark,
        [
            (n, f"{generate_text(100 + n, n)} {text} {generate_text(200 + n, 20)}")
            for n, text in enumerate(injected)
        ],
    )
    benchmark = make_benchmark_df(
        spark, [(n, item, None) for n, item in enumerate(items)]
    )
    retrieved, exhaustive = (
        set(
            find_leaks(docs, benchmark, thresholds, rank=32)
            .select("doc_id", "item_id")
            .collect()
        )
        for thresholds in (LeakThresholds(), LeakThresholds(cosine=-np.inf))
    )
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive) >= 25


def test_detects_verbatim_ngram_at_every_offset_of_long_item(spark):
    items = {
        n_words: generate_text(n_words, n_words, 50_000).split()
        for n_words in (55, 110)
    }
    cases = [
        (n, offset, length)
        for n in items
        for length in (12, 13)
        for offset in range(n - length + 1)
    ]
    injected = (
        " ".join(items[n][offset : offset + length]) for n, offset, length in cases
    )
    rows = [
        (n, f"{'before ' * (n % 41)}{text}{' after' * (n % 37)}")
        for n, text in enumerate(injected)
    ]
    benchmark = make_benchmark_df(
        spark, [(n, " ".join(words), "unsaid") for n, words in items.items()]
    )
    detected = {
        (row.doc_id, row.item_id)
        for row in find_leaks(documents(spark, rows), benchmark).collect()
    }
    assert detected == {
        (doc_id, n) for doc_id, (n, _, length) in enumerate(cases) if length == 13
    }


def test_detects_all_excerpts_in_full_benchmark_block(spark):
    rng = random.Random(0)
    items = [generate_text(n, rng.randrange(36, 49), 50_000) for n in range(1, 3601)]
    excerpts = (
        " ".join(item.split()[rng.randrange(24) :][:13]) for item in items[:150]
    )
    rare_words = [
        mutate_text(generate_text(n, 20 + n % 16), 20 + n % 16, n) for n in range(300)
    ]
    rows = [
        (n, f"{rare_words[2 * n]} {text} {rare_words[2 * n + 1]}")
        for n, text in enumerate(excerpts)
    ]
    leaks = find_leaks(
        documents(spark, rows),
        make_benchmark_df(spark, [(n, item, None) for n, item in enumerate(items)]),
    )
    assert {(row.doc_id, row.item_id) for row in leaks.collect()} == {
        (n, n) for n, _ in rows
    }


def test_detects_frequent_word_excerpt_from_item_with_mostly_rare_words(spark):
    excerpts = [generate_text(n, 13, 30) for n in range(20)]
    items = [
        (n, f"{mutate_text(generate_text(n, 35), 35, n)} {excerpt}", None)
        for n, excerpt in enumerate(excerpts)
    ]
    rows = [
        (n, f"{generate_text(100 + n, 40 + n)} {text} {generate_text(200 + n, 40)}")
        for n, text in enumerate(excerpts)
    ]
    leaks = find_leaks(documents(spark, rows), make_benchmark_df(spark, items))
    assert {(row.doc_id, row.item_id) for row in leaks.collect()} == {
        (n, n) for n, _ in rows
    }


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = "Which river flows through Quillmarsh before reaching Lake Tarn under seven ancient granite bridges?"
    paraphrase = "WHICH “river” runs through Quillmarsh before meeting Lake Tarn below seven old stone bridges"
    rows = [
        (1, f"{generate_text(1, 50)} {paraphrase}: the Ombra."),
        (2, f"{generate_text(2, 50)} {paraphrase}: nobody knows."),
        (3, "the Ombra"),
    ]
    items = [(7, question, "Ombra"), (8, f"{question} Answer: the Ombra", None)]
    leaks = find_leaks(
        documents(spark, rows), make_benchmark_df(spark, items), block_chars=1
    )
    assert sorted(leaks.select("doc_id", "item_id", "answered").collect()) == [
        (1, 7, True),
        (1, 8, True),
    ]


def test_short_questions_require_exact_match_and_answer(spark):
    items = [
        (n, generate_text(n, 2 + n % 4, 50_000), f"reply{n}") for n in range(1, 61)
    ]
    answered = {n: f"{text}? {answer}" for n, text, answer in items}
    unanswered = {100 + n: text for n, text, _ in items}
    mutated = {
        200 + n: f"{mutate_text(text, 1, n)} {answer}" for n, text, answer in items
    }
    texts = (answered | unanswered | mutated).items()
    docs = documents(
        spark,
        [
            (
                n,
                f"{generate_text(1000 + n, n % 50)} {text} {generate_text(2000 + n, 60)}",
            )
            for n, text in texts
        ],
    )
    detected = {
        (row.doc_id, row.item_id)
        for row in find_leaks(docs, make_benchmark_df(spark, items)).collect()
    }
    assert detected == {(n, n) for n in answered}


def test_scratch_corpus_copies_do_not_accumulate_across_benchmark_blocks(
    spark, monkeypatch
):
    copy_counts = []

    def spy_fit_latent_space(*args):
        copy_counts.append(
            sum(
                name.startswith("terms-")
                for name in Folder(spark, get_scratch_root(spark)).children()
            )
        )
        return fit_latent_space(*args)

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_fit_latent_space)
    rows = [(n, generate_text(n, 30)) for n in (1, 2)]
    leaks = find_leaks(
        documents(spark, rows),
        make_benchmark_df(spark, [(*row, None) for row in rows]),
        rank=8,
        block_chars=1,
    )
    assert copy_counts == [1, 1] and sorted(
        leaks.select("doc_id", "item_id").collect()
    ) == [(1, 1), (2, 2)]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = edge_case_documents()
    contaminated = [rows[6], rows[9], rows[10]]
    items = [
        (n, " ".join(text.split()[-30:]), None)
        for n, (_, text) in enumerate(contaminated)
    ]
    docs = documents(spark, rows)
    edge_case_items = [
        items[0],
        (None, items[1][1], ""),
        (5, None, None),
        (6, "", "x"),
        (7, "One", None),
        (8, "?!", None),
    ]
    leaks = find_leaks(docs, make_benchmark_df(spark, items + edge_case_items))
    assert Counter(
        row[:2] for row in drop_contaminated(docs, leaks).collect()
    ) == Counter(rows) - Counter(contaminated)
    flags = Counter(row[:2] for row in flag_contaminated(docs, leaks).collect())
    assert flags == Counter((row[0], row in contaminated) for row in rows)
    assert find_leaks(docs, make_benchmark_df(spark, [])).collect() == []
    assert (
        find_leaks(
            documents(spark, [(1, None)]), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, source_dirs):
    source_dir = source_dirs["sample"]
    items = [
        row.text for row in jobs.read_table(spark, source_dir, "benchmark").collect()
    ]
    docs = jobs.read_table(spark, source_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.report_benchmark_leaks(spark, source_dir)
        .filter("contaminated")
        .collect()
    }
    assert verbatim_ids <= flagged_ids and len(flagged_ids) <= 1.1 * len(verbatim_ids)
