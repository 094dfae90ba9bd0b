from collections import Counter

import pytest

import corpus_pipeline
from playmart.llm.jobs import load_tokenizer
from playmart.llm.pieces import decode_tokens
from playmart.sources.literals import create_local_df
from tests.llm.corpora import documents, edge_case_documents, generate_text, mutate_text

ITEM = generate_text(100, 30)


@pytest.fixture
def run(spark, tmp_path):
    def run_on_rows(rows):
        docs = documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        result = decode_tokens(
            corpus_pipeline.run_pipeline(spark, str(tmp_path)), load_tokenizer()
        )
        assert set(result.columns) == {
            *docs.columns,
            "n_tokens",
            "token_ids",
            "round_trip",
        }
        return result.drop("token_ids").collect()

    return run_on_rows


def test_applies_all_stages_and_preserves_clean_documents(run):
    edge_cases = edge_case_documents()
    clean = [(1, generate_text(1, 300)), (2, generate_text(2, 40))]
    low_quality = generate_text(3, 99).upper()
    near_duplicate = mutate_text(clean[0][1], 2, 0)
    contaminated = f"{generate_text(4, 99)} {ITEM}"
    # The email address is synthetic.
    pii_row = (6, f"{generate_text(6, 50)} jo@example.org")
    result = run(
        [
            *clean,
            (3, low_quality),
            (4, near_duplicate),
            (5, contaminated),
            pii_row,
            *edge_cases,
        ]
    )
    expected = [
        *clean,
        (6, f"{generate_text(6, 50)} [EMAIL]"),
        edge_cases[6],
        *edge_cases[8:12],
    ]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    assert all(
        row.round_trip
        and row.n_chars == len(row.text)
        and row.kept == row.key == "other"
        for row in result
    )


def test_empty_input_returns_no_rows(run):
    assert run([]) == []
