import zlib
from collections import Counter

import numpy as np
import pytest

from playmart.llm import jobs
from playmart.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.corpora import documents, edge_case_documents

KEYS = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)


def reference_jump_hash(key: int, n_shards: int) -> int:
    next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 16, 100_000])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    assert jump_hash(KEYS[:500], n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in KEYS[:500].tolist()
    ]


def test_adding_shards_rebalances_with_minimal_key_movement():
    before = jump_hash(KEYS, 16)
    after = jump_hash(KEYS, 20)
    assert (after[before != after] >= 16).all()
    assert (before != after).mean() == pytest.approx(4 / 20, abs=0.01)
    assert np.bincount(after) == pytest.approx(len(KEYS) / 20, rel=0.1)


def test_all_rows_get_contiguous_slots_and_duplicate_ids_share_a_shard(spark):
    rows = edge_case_documents() + [(doc_id, "text") for doc_id in range(300)]
    sharded_rows = assign_shards(documents(spark, rows), 4).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(dict(rows))
    for shard in range(4):
        slots = sorted(row.slot for row in sharded_rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_resharding_moves_rows_only_to_the_new_shard(spark, tmp_path):
    write_shards(spark.range(1000).toDF("doc_id"), str(tmp_path / "out"), 4)
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    rows_to_move = find_rows_to_reshard(stored_df, 5).collect()
    assert stored_df.count() == 1000 and len(list(tmp_path.glob("out/shard=*"))) == 4
    assert {row.new_shard for row in rows_to_move} == {4} and 150 < len(
        rows_to_move
    ) < 250


def test_manifest_has_sizes_and_checksums(spark, tmp_path):
    documents(spark, [(1, None), (2, "é😀")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = jobs.shards(spark, str(tmp_path)).select(
        "doc_id", "size", "text_crc32", "law"
    )
    assert sorted(manifest_df.collect()) == [
        (1, 1, 0, "key"),
        (2, 7, zlib.crc32("é😀".encode()), "key"),
    ]
