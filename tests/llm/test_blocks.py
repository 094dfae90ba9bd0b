import random

import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import to_binary_array, from_binary_array
from playmart.llm.blocks import add_computed_columns
from playmart.llm.words import TextBuffer
from tests.llm.corpora import documents, tokenize


def test_word_hashes_are_consistent_and_collision_free_in_sliced_array():
    rng = random.Random(0)
    stems = ["", "x" * 7, "x" * 8, "é" * 8, "x" * 511, "x" * 512]
    texts = [
        " ".join(rng.choice(stems) + rng.choice("ab\0") for _ in range(n % 7)) or None
        for n in range(200)
    ]
    buffer = TextBuffer(pa.array(texts).slice(33, 150))
    words = [word for text in texts[33:183] for word in tokenize(text)]
    assert buffer.n_words.tolist() == [len(tokenize(text)) for text in texts[33:183]]
    assert (
        len(set(words))
        == len(set(buffer.word_hashes))
        == len(set(zip(words, buffer.word_hashes, strict=True)))
    )


def test_sliced_array_round_trips_through_numpy():
    column = pa.array(["skipped", None, "é", "", "end", "skipped"]).slice(1, 4)
    assert to_binary_array(*from_binary_array(column)).to_pylist() == [
        b"",
        "é".encode(),
        b"",
        b"end",
    ]


def test_blocks_exceed_size_limit_by_at_most_one_row(spark):
    def compute_block_size(column):
        return {"size": [pc.sum(pc.binary_length(column)).as_py()] * len(column)}

    docs = documents(spark, [(n, "x" * 300) for n in range(100)])
    result = add_computed_columns(
        docs, compute_block_size, "size long", block_bytes=1000
    ).collect()
    assert len(result) == 100 and max(row.size for row in result) <= 1300
