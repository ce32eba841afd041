"""Tests that token IDs match the SentencePiece library and spans map to the original bytes."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shoptrail.llm import reports
from shoptrail.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from shoptrail.llm.vocabularies import read_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, read_sample_rows

# Characters that normalisation composes, expands, deletes or replaces with spaces.
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\x00\x01\u00a0\u3000\u200b▁aeA\u0301\u0323\u0302ﬁ㍿ｶﾞ¨ﷺ\u1100\u1161\u11a8😀"
)
# Protobuf fields to append to a serialised model: a trainer setting and a user-defined piece.
SPACE_AS_SUFFIX = b"\x12\x03\xc0\x01\x01"
PROTECTED_SYMBOL = b"\x0a\x07\x0a\x03" + "㍿".encode() + b"\x18\x04"


def with_compatibility_map(model: bytes, trims: bool) -> bytes:
    """Return the model with its normaliser replaced by SentencePiece's built-in NFKC map."""
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=trims,
    ).serialized_normalizer_spec()
    size = len(normaliser)
    return (
        model
        + bytes([26, size & 127 | 128, size >> 7 & 127 | 128, size >> 14])
        + normaliser
    )


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_vocabulary(reports.SENTENCEPIECE_MODEL)


@pytest.fixture(
    scope="module", params=["own", "mapped", "trimmed", "trimmed, extended"]
)
def codec_and_library(request, model):
    if request.param != "own":
        model = with_compatibility_map(model, trims="trimmed" in request.param)
    if "extended" in request.param:
        model += SPACE_AS_SUFFIX + PROTECTED_SYMBOL
    return SentencePieceCodec(model), SentencePieceProcessor(model_proto=model)


@settings(database=None, deadline=None, max_examples=400)
@given(text=EDGE_CASE_TEXT_STRATEGY | st.text())
def test_ids_match_reference_and_offsets_are_sorted_character_boundaries(
    codec_and_library, text
):
    codec, reference = codec_and_library
    ids, offsets = codec.encode(text.encode())
    assert ids.tolist() == reference.encode(text)
    assert offsets.tolist() == sorted(offsets)
    assert set(offsets) <= {len(text[:end].encode()) for end in range(len(text) + 1)}


def test_spans_refer_to_text_before_normalisation(model):
    model = with_compatibility_map(model, trims=True)
    source = "  ﬁne \t cafe\u0301 ＡＢ ".encode()
    ids, offsets = SentencePieceCodec(model).encode(source)
    pieces = SentencePieceProcessor(model_proto=model).id_to_piece(ids.tolist())
    span_texts = [
        source[start:end].decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert dict(zip(pieces, span_texts)) == {
        "▁fine": "ﬁne",
        "▁café": " \t cafe\u0301",
        "▁AB": " ＡＢ",
    }


def test_edge_cases_round_trip_and_spans_reconstruct_source(session, model):
    actual = decode_pieces(
        encode_pieces(documents(session, EDGE_CASE_DOCUMENTS), model), model
    ).collect()
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    for row in actual:
        source = (row.text or "").encode()
        assert row.decoded.encode() == source
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
        )
    assert encode_pieces(documents(session, []), model).collect() == []


def test_lists_with_unknown_ids_decode_to_null(session, model):
    id_arrays_sql = "null, array(5, null), array(-1), array(32000), array()"
    actual = decode_pieces(
        session.sql(f"SELECT explode(array({id_arrays_sql})) AS ids"), model
    ).collect()
    assert [row.decoded for row in actual] == [None, None, None, None, ""]


def test_sample_digests_match_reference(session, sample, model):
    reference = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        ids = reference.encode(text)
        texts = ",".join(map(str, ids)), reference.decode(ids)
        expected.append(
            (doc_id, len(ids), *[hashlib.sha256(t.encode()).hexdigest() for t in texts])
        )
    assert_same_rows(
        [row[:4] for row in reports.piece_digests(session, sample).collect()], expected
    )
