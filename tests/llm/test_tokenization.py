"""Tests for the transducer-based tokenizer: parity with SentencePiece and round trips."""

import os
import random
import struct
from array import array
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from penumbra.llm import plans, tokenization
from penumbra.llm.piece_model import CONTROL, NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from penumbra.llm.piece_transducer import Encoder
from tests.llm.corpus import sort_rows

TEXTS = st.one_of(
    st.text(), st.text(" \n\tabcthe.,!*▁é́ﬁＡ①漢😀\u00a0\u200b", max_size=60)
)


def field(field_number, payload):
    size, varint_prefix = len(payload), b""
    while size >= 128:
        size, varint_prefix = size // 128, varint_prefix + bytes([size % 128 + 128])
    return bytes([8 * field_number + 2]) + varint_prefix + bytes([size]) + payload


def serialize_model(pieces):
    return b"".join(
        field(
            1, field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        for text, score, piece_type in pieces
    )


def build_unigram_model():
    """Build a synthetic unigram model with the default normalizer and no byte fallback."""
    rng = random.Random(2)
    subwords = ["".join(rng.choices("abcthe", k=i % 4 + 1)) for i in range(300)]
    vocabulary = {rng.choice(["", "▁"]) + subword for subword in subwords}
    pieces = [
        (text, -rng.uniform(2, 9), NORMAL)
        for text in sorted(vocabulary | set("▁.,fiA"))
    ]
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    special_pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    return serialize_model([*special_pieces, *pieces]) + field(
        3, normalizer.serialized_normalizer_spec()
    )


@pytest.fixture(scope="module")
def bpe_file():
    return Path(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def coders(request, bpe_file):
    model_proto = bpe_file if request.param == "bpe" else build_unigram_model()
    model = PieceModel.parse(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    return model, Encoder(model), tokenization.Decoder(model), reference


@given(text=TEXTS)
@settings(deadline=None, max_examples=1500)
def test_encode_matches_sentencepiece(coders, text):
    model, encoder, _, reference = coders
    ids = list(array("i", encoder.encode(text)))
    expected = reference.encode(text)
    if model.is_bpe:
        assert ids == expected
    else:
        # Permutations of the same pieces score equally; only floating-point rounding breaks ties.
        assert sorted(ids) == sorted(expected) and reference.decode(
            ids
        ) == reference.decode(expected)


@given(ids=st.lists(st.integers(0, 300), max_size=12))
@settings(deadline=None, max_examples=500)
def test_decode_matches_sentencepiece(coders, ids):
    model, _, decoder, reference = coders
    ids = [token_id % len(model.pieces) for token_id in ids]
    ids = [1, *(token_id for token_id in ids if not reference.is_control(token_id)), 2]
    assert decoder.decode(pa.array([ids])) == [reference.decode(ids)]


def test_plan_matches_sentencepiece_and_round_trips(
    spark, corpus_dir, corpus, bpe_file
):
    reference = SentencePieceProcessor(model_proto=bpe_file)
    encoded = [(row.doc_id, reference.encode(row.text or "")) for row in corpus]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert sort_rows(plans.encode_pieces(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


def test_columns_round_trip(spark, odd_docs, no_docs):
    model = plans.load_piece_model(spark)
    decoded_col = tokenization.decode(tokenization.encode("text", model), model)
    assert all(
        (text or "") == decoded
        for text, decoded in odd_docs.select("text", decoded_col).collect()
    )
    assert tokenization.encode_documents(no_docs, model).collect() == []


def test_decode_handles_null_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "ids array<int>"
    )
    rows = (
        ids_df.coalesce(1)
        .select(tokenization.decode("ids", plans.load_piece_model(spark)))
        .collect()
    )
    assert [row[0] for row in rows] == ["", "", " ⁇ " * 3]


def test_rejects_models_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            serialize_model([("<unk>", 0, UNKNOWN), ("<tool>", 0, USER_DEFINED)])
        )
