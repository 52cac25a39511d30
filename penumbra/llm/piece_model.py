"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float = 0.0
    kind: int = NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``.

    Attributes:
        character_map: Precompiled normalisation rules from the model file.
    """

    pieces: tuple[Piece, ...]
    is_bpe: bool = False
    character_map: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    unknown_text: str = " ⁇ "

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialised model, rejecting features the encoder cannot handle correctly."""
        fields = list(_iter_protobuf_fields(content))
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        pieces = tuple(
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == 1
        )
        unsupported = {
            "no pieces": not pieces,
            "whole words or characters": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
            "spaces as suffixes": trainer.get(24),
            "unescaped spaces": not normaliser.get(5, True),
            "rules for denormalising": denormaliser.get(2),
            "user-defined or unused pieces": any(
                p.kind in (USER_DEFINED, UNUSED) for p in pieces
            ),
        }
        if violations := [
            feature for feature, present in unsupported.items() if present
        ]:
            raise ValueError(f"models with {violations[0]} are not supported")
        return cls(
            pieces,
            is_bpe=trainer.get(3) == BPE,
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
            unknown_text=trainer[44].decode() if 44 in trainer else cls.unknown_text,
        )


def read_sentencepiece_model(spark: SparkSession, path: str) -> PieceModel:
    """Read a model file from any file system that Spark supports."""
    row = spark.read.format("binaryFile").load(path).select("content").first()
    return PieceModel.parse(bytes(row.content))


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, fields.get(3, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a Protocol Buffers message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
