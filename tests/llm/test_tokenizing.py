"""Test the lattice tokenizer against the SentencePiece library for BPE and unigram models."""

import itertools
import random
import re
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.errors import ConfigurationError
from starloom.llm import queries, tokenizing
from starloom.llm.piece_model import PieceModel
from starloom.llm.tokenizing import decode, encode
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset, get_final_plan, create_df

UNIGRAM, BPE = 1, 2


def build_model_proto(algorithm, scores, byte_fallback=True):
    """Build a serialized SentencePiece model protobuf with the given pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, score, 1) for text, score in scores.items()]
    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_field(2, bytes([0x18, algorithm, 0x98, 0x02, byte_fallback]))
    return b"".join([*entries, trainer_spec, encode_field(3, b"\x20\x00")])


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def assert_encoding_matches_library(spark, model, rows):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "token_ids", "block", "word"
    )
    encoded = encode(
        docs_df.withColumn("original", F.struct("text", F.lit(1))), model
    ).collect()
    assert to_multiset(
        (row.doc_id, row.original.text) for row in encoded
    ) == to_multiset(rows)
    for row in encoded:
        text = row.original.text
        assert row.token_ids == (None if text is None else processor.encode(text)), text
        assert row.round_trips == ("▁" not in (text or ""))
    assert_passed_through(encoded, "block", "word")


def test_bpe_handles_repeated_spaces_unknown_characters_and_long_words(
    spark, model, monkeypatch
):
    monkeypatch.setattr(tokenizing, "BLOCK_BYTES", 20_000)
    rng = random.Random(9)
    pieces = model.table["piece"].to_pylist()
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(400)]
    texts += [
        f"{pattern * count}x"
        for pattern in (" ", "a", "-", "ha", "\n")
        for count in range(70)
    ]
    texts += [
        "a▁b <s> <0x41>",
        "𒀀\0\r\n\U0010ffff",
        "ab" * 30_000,
        "the long text " * 100_000,
    ]
    assert_encoding_matches_library(spark, model, [*enumerate(texts), *EDGE_CASE_ROWS])


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(10)
    pieces = [
        "".join(p) for size in (2, 3, 4) for p in itertools.permutations("abcdé", size)
    ]
    vocab = [*"▁abcdé", "▁a", "▁ab", *rng.sample(pieces, 90)]
    model = PieceModel.parse(
        build_model_proto(UNIGRAM, {p: rng.uniform(-9, -1) for p in vocab})
    )
    # Avoid repeated letters within a word so that no two segmentations tie.
    texts = [
        " ".join("".join(rng.sample("abcdé?", 6)) for _ in range(3)) for _ in range(200)
    ]
    assert_encoding_matches_library(spark, model, list(enumerate(texts)))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_encode_handles_empty_and_null_input(spark, rows):
    model = PieceModel.parse(build_model_proto(BPE, {"▁": -1, "a": -2}))
    assert_encoding_matches_library(spark, model, rows)


def test_decode_handles_regular_special_and_invalid_ids(spark, model):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    texts = ["", " two  spaces ", "𒀀 é\n"]
    invalid_utf8_id = model.byte_ids()[0xFF]
    cases = [(processor.encode(text), text) for text in texts] + [(None, None)]
    cases += [
        (ids, processor.decode(ids))
        for ids in ([1, 415, 2], [415, 0], [415, invalid_utf8_id])
    ]
    cases.append(([415, None, -1, 10**6], "The ⁇  ⁇  ⁇ "))
    df = create_df(spark, "ids array<int>, text string", cases)
    assert [
        tuple(row) for row in df.select("ids", decode(F.col("ids"), model)).collect()
    ] == cases


def test_rejects_models_that_would_produce_incorrect_ids():
    with pytest.raises(ConfigurationError, match="byte fallback"):
        PieceModel.parse(build_model_proto(BPE, {"a": -1}, byte_fallback=False))
    with pytest.raises(ConfigurationError, match="outranks"):
        len(PieceModel.parse(build_model_proto(BPE, {"abc": -1, "ab": -2})).table)


def test_document_tokens_matches_sentencepiece_on_sample_data(spark, model, sample_dir):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.document_tokens(spark, sample_dir).toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        ids = processor.encode(texts[row["doc_id"]])
        assert (row["token_ids"], row["n_tokens"], row["round_trips"]) == (
            ids,
            len(ids),
            True,
        )


def test_encode_shuffles_texts_and_requests_once_without_shuffling_edges(spark):
    model = PieceModel.parse(build_model_proto(BPE, {"▁": -1, "a": -2}))
    plan = get_final_plan(encode(make_documents(spark, [(1, "a")]), model))
    assert len(set(re.findall(r"Exchange hashpartitioning.*plan_id=(\d+)", plan))) == 4
