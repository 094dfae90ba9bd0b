import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from playmart.llm import jobs
from playmart.llm.repeats import remove_repeated_substrings
from playmart.llm.suffix_sort import rank_suffixes
from tests.llm.corpora import documents, edge_case_documents, generate_text, mutate_text


def reference_remove_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hash_counts = Counter(
        hash(data[i : i + length])
        for _, data in texts
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if hash_counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, dropped in zip(data, mask, strict=True) if not dropped
        )


def removed(spark, rows, *args):
    result = remove_repeated_substrings(documents(spark, rows), *args).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@pytest.mark.parametrize(
    ("length", "shallow"), [(5, 16), (16, 16), (45, 16), (45, 0), (200, 64)]
)
def test_suffix_ranks_match_naive_sort(length, shallow):
    rng = random.Random(length)
    data = b"".join(rng.choices([b"a" * 70, b"ab" * 30, b"\xff", b"\0", b"b"], k=120))
    starts = np.arange(len(data) - length + 1)
    keys = [(start % 3, data[start : start + length]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 3, length, shallow
    )
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_edge_case_and_boundary_documents_match_reference(spark):
    passage = generate_text(1, 200)
    original = generate_text(2, 600)
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
    ]
    texts += [
        passage[600:750],
        passage[750:900],
        passage[600:900],
        "é" * 100,
        "ü" * 101,
        "abc" * 60_000,
    ]
    texts += [
        f"é{generate_text(3, 70)}é",
        f"©{generate_text(3, 70)}è",
        *(mutate_text(original, n, n) for n in range(12)),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    assert removed(spark, rows) == Counter(reference_remove_repeats(rows, 200))
    assert removed(spark, []) == Counter()


@pytest.mark.parametrize(("length", "group_size"), [(8, 500), (21, 2), (200, 3)])
def test_skewed_anchors_are_split_without_missing_repeats(spark, length, group_size):
    rng = random.Random(0)
    shared = [
        generate_text(n, 99)[: rng.randrange(length // 3, length + 20)]
        for n in range(4)
    ]
    rows = [
        (
            n,
            "".join(
                rng.choice(shared) + generate_text(rng.random(), 3)[: n % 9]
                for _ in range(4)
            ),
        )
        for n in range(300)
    ]
    assert removed(spark, rows, length, group_size) == Counter(
        reference_remove_repeats(rows, length)
    )


def test_report_matches_reference_on_sample_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    rows = (
        jobs.read_table(spark, source_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        jobs.report_repeated_substrings(spark, source_dir).collect()
    ) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_remove_repeats(
            rows, 200
        )
    )
