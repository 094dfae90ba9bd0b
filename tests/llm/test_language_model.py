import zlib
from collections import Counter
from itertools import pairwise, product
from math import log10

import numpy as np
import pytest

from playmart.llm import emission_table, jobs, language_model
from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch_step
from playmart.llm.language_model import score_texts, train_language_model
from playmart.sources.literals import create_local_df
from tests.llm.corpora import documents, edge_case_documents, tokenize

MODEL = HiddenMarkovModel.from_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)))
SEQUENCES = [[0, 1, 3], [2], [3, 3, 0, 1, 2], [1, 0, 0]]
PACKED = np.concatenate(SEQUENCES), lengths_to_offsets(
    np.array([len(sequence) for sequence in SEQUENCES])
)


def enumerate_state_paths(sequence):
    for states in product(range(3), repeat=len(sequence)):
        transition_prob = np.prod(
            [MODEL.transitions[transition] for transition in pairwise(states)]
        )
        yield states, MODEL.start[states[0]] * transition_prob * MODEL.emissions[
            sequence, states
        ].prod()


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(*PACKED) == pytest.approx(expected, rel=1e-12)


def test_distributed_baum_welch_step_matches_brute_force(spark):
    counts = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for states, prob in enumerate_state_paths(sequence):
            row_indices = [
                0,
                *(1 + state for state in states[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (row_indices, states + states), prob / likelihood)
    sequences_df = create_local_df(
        spark,
        [(np.array(sequence, SYMBOL_DTYPE).tobytes(),) for sequence in SEQUENCES],
        "symbols binary",
    )
    actual = baum_welch_step(MODEL, sequences_df.repartition(2))
    expected = HiddenMarkovModel.from_counts(counts)
    for name in ("start", "transitions", "emissions"):
        assert getattr(actual, name) == pytest.approx(getattr(expected, name), rel=1e-5)
    assert (
        actual.log10_likelihoods(*PACKED).sum() > MODEL.log10_likelihoods(*PACKED).sum()
    )


def test_token_probabilities_sum_to_one(spark):
    train_df = documents(spark, enumerate(["a a a b", "a b c", "c d", "e"]))
    model = train_language_model(train_df, n_states=1, n_symbols=2, iterations=1)
    scored = score_texts(
        documents(spark, enumerate(["", "a", "b", "c", "d", "e", "unseen"])), model
    )
    eos_score, *word_scores = (row.score for row in scored.orderBy("doc_id").collect())
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in word_scores
    ) == pytest.approx(1)


def test_edge_case_documents_have_exact_counts_and_finite_scores(spark):
    rows = edge_case_documents()
    train_rows = rows[:4] + rows[7:]
    counts = Counter(
        token for _, text in train_rows for token in [*tokenize(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_expected(doc_id, text):
        token_counts = [counts[token] for token in [*tokenize(text, lower=True), None]]
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(sum(log10((c + 0.5) / smoothed_total) for c in token_counts), 4),
        )

    model = train_language_model(
        documents(spark, train_rows), n_symbols=5, iterations=2, max_frequent=100
    )
    scored = score_texts(documents(spark, rows), model).collect()
    assert Counter(
        (*row[:3], round(row.unigram_score, 4)) for row in scored
    ) == Counter(compute_expected(*row) for row in rows)
    assert all(-np.inf < row.score < 0 for row in scored)


def test_repeated_tokens_have_distinct_emission_probabilities(spark):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    model = train_language_model(
        documents(spark, enumerate([*texts, *texts, "once"])), iterations=1
    )
    symbols, _ = model.frequent.look_up(model.frequent.tokens.to_numpy())
    assert (
        len(np.unique(model.chain.emissions[symbols], axis=0))
        == model.n_distinct - 1
        == 70_001
    )


@pytest.mark.parametrize("n_symbols", [None, 22])
def test_limits_model_size_on_driver_without_changing_scores(
    spark, monkeypatch, n_symbols
):
    monkeypatch.setattr(emission_table, "_DRAWN_TOGETHER", 50)
    monkeypatch.setattr(language_model, "_JOINED_TOKENS", 500)
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{n}" for n in rng.zipf(1.2, length))
        for length in rng.integers(0, 80, 150)
    ]
    rows = [*enumerate(texts), (None, None), (0, texts[0]), (None, "never seen")]

    def train_and_score(**options):
        train_df = documents(spark, rows[20:-1]).repartition(3)
        model = train_language_model(
            train_df, n_symbols=n_symbols, iterations=2, **options
        )
        scored = score_texts(documents(spark, rows).repartition(2), model)
        return model, [
            tuple(row) for row in scored.orderBy("doc_id", "n_tokens").collect()
        ]

    (local_model, expected), (distributed_model, actual) = (
        train_and_score(),
        train_and_score(held_tokens=20),
    )
    assert (
        len(distributed_model.frequent.tokens)
        == len(distributed_model.chain.emissions) - 1
        == 20
    )
    assert len(distributed_model.chain.emissions) + distributed_model.table.size == len(
        local_model.chain.emissions
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, [(1, "a b")]), model).first() == pytest.approx(
        (1, 3, 0, 0, 0)
    )


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, source_dirs):
    scored = jobs.report_language_scores(spark, source_dirs["sample"]).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1)
        for row in scored
    )
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )
