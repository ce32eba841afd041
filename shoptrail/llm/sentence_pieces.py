"""SentencePiece encoding and decoding, with token offsets into the original text.

This module normalises text with the model's precompiled character map, recording the source offset
of every byte. The model then tokenises the result with its own normalisation disabled, and the
token boundaries are mapped back to source offsets.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, when
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.batches import sizes_to_offsets, with_row_udf_columns
from shoptrail.llm.character_map import CharacterMap, Normaliser
from shoptrail.llm.corpus import sanitised_text

# Protobuf field numbers in the model file, one line per message: ModelProto, SentencePiece,
# TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _ADDS_SPACE, _TRIMS_SPACES, _ESCAPES_SPACES = 2, 3, 4, 5
_USER_DEFINED_TYPE = 4
# Appending this spec to a model disables its character map, dummy prefix and whitespace trimming.
_IDENTITY_NORMALISER_SPEC = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _ADDS_SPACE << 3, 0, _TRIMS_SPACES << 3, 0]
)
_NO_NORMALISATION = (
    bytes([_NORMALISER << 3 | 2, len(_IDENTITY_NORMALISER_SPEC)])
    + _IDENTITY_NORMALISER_SPEC
)


def encode_pieces(
    docs: DataFrame, model: bytes, with_decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each full text and their byte offsets as ``starts`` and ``ends``.

    ``model`` is the content of a model file. The ids match SentencePiece's output without sampling
    or BOS/EOS ids. A token with no source text, such as the dummy prefix space or all but the last
    byte of a byte-fallback character, has an empty span. ``with_decoded`` also adds the text
    ``decoded`` from the ids, in the same pass.

    Null and empty texts get empty arrays. Rows are encoded independently, and existing columns
    with the output names are overwritten.
    """
    codec = SentencePieceCodec(model)
    schema = "ids array<int>, starts array<int>, ends array<int>"

    def encode(text_bytes: bytes) -> tuple:
        ids, offsets = codec.encode(text_bytes)
        decoded = [codec.decode(ids.tolist())] if with_decoded else []
        return ids, offsets[:-1], offsets[1:], *decoded

    schema += ", decoded string" if with_decoded else ""
    return with_row_udf_columns(docs, encode, schema, sanitised_text().cast("binary"))


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Add the text ``decoded`` from ``ids``; null if ``ids`` is null or has a null or invalid id."""
    codec = SentencePieceCodec(model)
    all_ids_valid = forall("ids", lambda token_id: token_id.between(0, codec.size - 1))
    return with_row_udf_columns(
        df,
        lambda ids: (None if ids is None else codec.decode(ids),),
        "decoded string",
        when(all_ids_valid, col("ids")),
    )


class SentencePieceCodec:
    """A SentencePiece model wrapper that runs normalisation and tokenisation as separate steps."""

    def __init__(self, model: bytes):
        self._normaliser = _load_normaliser(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._splitter = tokenizer = SentencePieceProcessor(
            model_proto=model + _NO_NORMALISATION
        )
        self.size = tokenizer.get_piece_size()
        pieces = tokenizer.id_to_piece(list(range(self.size)))
        self._widths = np.array([len(piece.encode()) for piece in pieces])
        self._widths[tokenizer.is_byte(list(range(self.size)))] = 1

    def encode(self, text_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the n token ids of a UTF-8 text and the source offsets of their n + 1 boundaries."""
        normalised, source_offsets = self._normaliser.normalise(text_bytes)
        text = normalised.decode()
        ids = np.array(self._splitter.encode(text), np.int32)
        byte_lengths = self._widths[ids]
        if (ids == self._splitter.unk_id()).any():
            # The unknown token can cover any text, so take byte lengths from the piece strings.
            pieces = self._splitter.encode(text, out_type=str)
            byte_lengths = np.array([len(piece.encode()) for piece in pieces])
        return ids, source_offsets[sizes_to_offsets(byte_lengths)]

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text with SentencePiece."""
        return self._decoder.decode(ids) if ids else ""


def _load_normaliser(model: bytes) -> Normaliser:
    def parse_spec(field_number: int) -> dict:
        return dict(
            _iter_protobuf_fields(
                b"".join(value for number, value in fields if number == field_number)
            )
        )

    fields = list(_iter_protobuf_fields(model))
    pieces = (
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECE
    )
    normaliser_spec = parse_spec(_NORMALISER)
    return Normaliser(
        CharacterMap(normaliser_spec.get(_CHARACTER_MAP, b"")),
        [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED_TYPE
        ],
        adds_space=bool(normaliser_spec.get(_ADDS_SPACE, 1)),
        adds_at_end=bool(parse_spec(_TRAINER).get(_SPACE_AS_SUFFIX, 0)),
        trims_spaces=bool(normaliser_spec.get(_TRIMS_SPACES, 1)),
        escapes_spaces=bool(normaliser_spec.get(_ESCAPES_SPACES, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        position += 1
        byte = message[position - 1]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
