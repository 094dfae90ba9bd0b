import random
from collections import Counter
from itertools import combinations

import pytest

from playmart.llm import jaccard
from playmart.llm.jaccard import (
    SUBSET_COST,
    JaccardJoin,
    choose_boundary,
    drop_near_duplicates,
)
from playmart.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    mutate_text,
    tokenize,
)


def shingles(text, width):
    words = tokenize(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(rows, width, threshold_pct):
    shingle_sets = {shingles(text, width) for _, text in rows} - {frozenset()}
    overlaps = ((a, b, len(a & b)) for a, b in combinations(shingle_sets, 2))
    return [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def brute_force_components(rows, width, threshold_pct):
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    labels = {shingle_set: index for index, (_, shingle_set) in enumerate(doc_shingles)}
    for a, b in brute_force_similar_pairs(rows, width, threshold_pct):
        labels = {
            shingle_set: labels[a] if label == labels[b] else label
            for shingle_set, label in labels.items()
        }

    def get_component_id(shingle_set):
        return min(
            (
                n
                for n, other in doc_shingles
                if n is not None and labels[other] == labels[shingle_set]
            ),
            default=None,
        )

    return Counter(
        (
            doc_id,
            len(shingle_set),
            get_component_id(shingle_set) if shingle_set else doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    )


def generate_near_duplicates():
    """Generate chains of edited, truncated and extended texts of varying lengths, many with a shared footer."""
    rng, texts = random.Random(0), []
    for chain_id in range(40):
        text = generate_text(
            chain_id, rng.choice([2, 6, 10, 20, 40, 150])
        ) + rng.choice(["", f"\n{generate_text(-99, 12)}"])
        for copy_index in range(7):
            texts.append(text)
            variants = [
                text.upper(),
                f"{text} more{copy_index}",
                text.partition(" ")[2] or text,
                mutate_text(text, 1, len(texts)),
            ]
            text = rng.choice(variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(4, 85, None), (5, 80, 0), (2, 50, 12), (3, 70, 1000)],
)
def test_components_and_links_match_brute_force(
    spark, monkeypatch, width, percent, boundary
):
    monkeypatch.setattr(jaccard, "_SLICE_ENTRIES", 3)
    rows = generate_near_duplicates() + edge_case_documents() * (boundary is None)
    join = JaccardJoin(documents(spark, rows), width, percent, boundary)
    assert Counter(
        row[:3] for row in join.components().collect()
    ) == brute_force_components(rows, width, percent)
    first_doc_ids = {shingles(text, width): doc_id for doc_id, text in reversed(rows)}
    expected_links = {
        tuple(sorted([first_doc_ids[a], first_doc_ids[b]])): len(a & b) / len(a | b)
        for a, b in brute_force_similar_pairs(rows, width, percent)
    }
    assert {row[:2]: row.jaccard for row in join.links().collect()} == pytest.approx(
        expected_links
    )
    expected_members = Counter(
        (doc_id, first_doc_ids[shingles(text, width)])
        for doc_id, text in rows
        if tokenize(text)
    )
    assert Counter(map(tuple, join.members().collect())) == expected_members


def test_connects_large_near_duplicate_cluster_without_verifying_all_pairs(
    spark, monkeypatch
):
    base_text = generate_text(1, 200)
    original_verify = JaccardJoin._verify
    pair_counts = []

    def spy_verify(join, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    docs = documents(
        spark, [(n, mutate_text(base_text, n % 4, n)) for n in range(1200)]
    )
    assert {row.component_id for row in JaccardJoin(docs).components().collect()} == {0}
    assert sum(pair_counts) <= 1200


def test_choose_boundary_balances_subset_and_scan_costs(spark):
    rows = [
        ([0] * 3, 10.0 * SUBSET_COST),
        ([0] * 6, 100.0 * SUBSET_COST),
        ([0] * 9, 1.0),
        ([0] * 99, 1e9),
    ]
    assert (
        choose_boundary(
            create_local_df(spark, rows, "prefix array<long>, scan_cost double")
        )
        == 6
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    expected = [
        (3, mutate_text(text, 1, 0)),
        (9, generate_text(2, 50)),
        (10, None),
        (11, ""),
        (None, generate_text(3, 50)),
    ]
    docs = documents(spark, [*expected, (5, text), (None, text), expected[1]])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)
