"""Encode text to SentencePiece token IDs and decode it back, without a shuffle."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from penumbra.functions.expressions import ColumnOrName
from penumbra.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, Piece, PieceModel
from penumbra.llm.piece_transducer import SPACE, Encoder
from penumbra.llm.texts import make_text_udf

ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(text: ColumnOrName, model: PieceModel) -> Column:
    """Encode text as token IDs, without BOS or EOS tokens. Null or empty text yields no IDs."""
    encoder = Encoder(model)
    return make_text_udf(lambda texts: _encode_batch(encoder, texts), "array<int>")(
        text
    )


def decode(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token IDs to text. A null array yields an empty string.

    Control tokens are skipped. Null and out-of-vocabulary IDs decode to the model's text for the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = Decoder(model)

    def decode_all(id_lists: pa.Array) -> pa.Array:
        return pa.array(decoder.decode(id_lists), pa.string())

    return arrow_udf(decode_all, "string")(ids)


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ID, ``token_ids``, ``n_tokens``, and ``round_trip``.

    ``round_trip`` is true if decoding the token IDs reproduces the text. It is false if the
    normalizer changed the text or the text contains the whitespace marker U+2581. Null text
    yields no tokens.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_and_check(texts: list[str]) -> pa.Array:
        ids = _encode_batch(encoder, texts)
        matches = pa.array(
            [text == decoded for text, decoded in zip(texts, decoder.decode(ids))]
        )
        fields = [ids, ids.value_lengths().cast(pa.int64()), matches]
        return pa.StructArray.from_arrays(
            fields, ["token_ids", "n_tokens", "round_trip"]
        )

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    encoded = docs.select(
        id_col, make_text_udf(encode_and_check, schema)(text_col).alias("_ids")
    )
    return encoded.select(id_col, "_ids.*")


class Decoder:
    """Decodes token IDs by mapping each one to its byte sequence in the vocabulary."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: Piece, strip_prefix: bool) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[3:5])
            text = piece.text.removeprefix(SPACE * strip_prefix).replace(SPACE, " ")
            return {NORMAL: text, UNKNOWN: model.unknown_text, CONTROL: ""}[
                piece.kind
            ].encode()

        drops_prefix = model.add_dummy_prefix or model.remove_extra_spaces
        self._inner = pa.array([piece_to_bytes(piece, False) for piece in model.pieces])
        self._leading = [piece_to_bytes(piece, drops_prefix) for piece in model.pieces]
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self._tidy = model.remove_extra_spaces

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token IDs to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._inner)), ids, self._unknown)
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._inner.take(ids)), b""
        )
        return [
            _decode_utf8(data[self._dummy_bytes(row_ids) :])
            for data, row_ids in zip(joined.to_pylist(), np.split(ids, offsets[1:]))
        ]

    def _dummy_bytes(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip according to the normalizer's settings."""
        count = 0
        for token_id in ids:
            count += len(self._inner[token_id].as_py()) - len(self._leading[token_id])
            if self._leading[token_id] or (count and not self._tidy):
                break
        return count


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _encode_batch(encoder: Encoder, texts: list[str]) -> pa.ListArray:
    packed = [encoder.encode(text) for text in texts]
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))
