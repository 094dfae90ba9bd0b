import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playmart.llm import jobs
from playmart.llm.piece_model import Viterbi, load_piece_model
from playmart.llm.pieces import decode_block, decode_tokens, encode_block, encode_texts
from tests.llm.corpora import documents, edge_case_documents


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def scrambled(model):
    """Generate texts by concatenating random vocabulary pieces and out-of-vocabulary characters."""
    rng = random.Random(0)
    pieces = [piece.decode() for piece in model.surfaces.to_pylist()[259:]]
    return [
        "".join(rng.choices(pieces, k=6)) + rng.choice(["", "\n", "𐍈"])
        for _ in range(5000)
    ]


@pytest.fixture(scope="module")
def unigram_file(model_file, tmp_path_factory) -> Path:
    """Write a unigram model with the BPE model's vocabulary and random scores, and return its path."""
    rng = random.Random(0)
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(2, 12)
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return path


def long_words(length: int) -> list[str]:
    """Generate repeats aligned and misaligned with section boundaries, variable-length runs and a random sequence."""
    rng = random.Random(0)
    units = ["x", " ", "-", "ab", "the", "inter", "é"]
    runs = [
        prefix + unit * (length // len(unit))
        for unit in units
        for prefix in ("", "e", "there")
    ]
    variable_runs = "".join(
        rng.choice("aeo") * rng.randrange(200) for _ in range(length // 100)
    )
    return [*runs, variable_runs, "".join(rng.choices("acgt", k=length))]


def test_bpe_token_ids_match_sentencepiece(model, model_file, scrambled):
    texts = scrambled + [
        character * n + suffix
        for character in " -=a"
        for n in range(50)
        for suffix in ("", "the")
    ]
    assert encode_block(pa.array(texts), model).to_pylist() == SentencePieceProcessor(
        str(model_file)
    ).encode(texts)


def test_unigram_token_ids_match_sentencepiece(unigram_file, scrambled):
    actual = encode_block(
        pa.array(scrambled), load_piece_model(unigram_file)
    ).to_pylist()
    # Ignore order: permutations of the same pieces (e.g. in a run of dashes) have the same score.
    assert list(map(sorted, actual)) == list(
        map(sorted, SentencePieceProcessor(str(unigram_file)).encode(scrambled))
    )


def test_long_words_match_sentencepiece_with_few_viterbi_steps(
    model, model_file, monkeypatch
):
    texts = long_words(20_000)
    original_advance = Viterbi._advance
    step_counts = []

    def spy_advance(viterbi, words, states):
        step_counts.append(words.shape[1])
        return original_advance(viterbi, words, states)

    monkeypatch.setattr(Viterbi, "_advance", spy_advance)
    assert encode_block(pa.array(texts), model).to_pylist() == SentencePieceProcessor(
        str(model_file)
    ).encode(texts)
    assert sum(step_counts) < sum(map(len, texts)) / 100


def test_sectioned_unigram_encoding_matches_whole_word_encoding(
    unigram_file, monkeypatch
):
    texts = pa.array(long_words(700))
    model = load_piece_model(unigram_file)
    monkeypatch.setattr("playmart.llm.pieces._BATCH_SECTIONS", 37)
    sectioned_ids = encode_block(texts, model)
    monkeypatch.setattr("playmart.llm.pieces._SECTION", 10_000)
    assert sectioned_ids == encode_block(texts, model)


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalizes"):
        load_piece_model(tmp_path / "lossy.model")


def test_edge_case_texts_round_trip(spark, model):
    rows = [*edge_case_documents(), (1, "  a ▁ b▁ ")]
    encoded = encode_texts(documents(spark, rows), model, verify=True, keep_text=False)
    decoded = decode_tokens(encoded, model).selectExpr(
        "doc_id", "text", "round_trip AND n_tokens = size(token_ids)"
    )
    assert Counter(map(tuple, decoded.collect())) == Counter(
        (doc_id, text or "", True) for doc_id, text in rows
    )
    assert encode_texts(documents(spark, []), model).collect() == []


def test_null_and_invalid_token_ids_decode_without_error(model):
    ids = pa.array(
        [None, [], [1, 272, None, -5, 10**6, 2], [int(model.byte_ids[0xFF])]],
        pa.list_(pa.int32()),
    )
    assert decode_block(ids, model).to_pylist() == ["", "", "the", "�"]


def test_sample_document_token_ids_match_sentencepiece(spark, source_dirs, model_file):
    texts = dict(
        jobs.read_table(spark, source_dirs["sample"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    processor = SentencePieceProcessor(str(model_file))
    encoded = jobs.token_ids(spark, source_dirs["sample"]).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in encoded} == {
        doc_id: processor.encode(text) for doc_id, text in texts.items()
    }
