"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "\u2581"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of (text, score, type) pieces indexed by id, with normalisation and segmentation settings."""

    pieces: tuple[tuple[str, float, int], ...]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    character_map: bytes = b""

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a BPE or unigram model. Raise ``ValueError`` if it uses an unsupported feature."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        entries = (
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        pieces = tuple(
            (
                entry[_TEXT].decode(),
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
                entry.get(_KIND, NORMAL),
            )
            for entry in entries
        )
        trainer, normaliser = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        piece_types = [piece_type for _, _, piece_type in pieces]
        unsupported = {
            "word or character segmentation": model_type not in (_UNIGRAM, _BPE),
            "no piece for unknown characters": UNKNOWN not in piece_types,
            "an incomplete byte fallback": piece_types.count(BYTE) not in (0, 256),
            "user-defined or unused pieces": USER_DEFINED in piece_types
            or UNUSED in piece_types,
            "rules for decoding": dict(
                _parse_protobuf_fields(dict(fields).get(_DENORMALISER, b""))
            ).get(_CHARACTER_MAP),
            "unmarked or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1),
        }
        if violations := [
            feature for feature, is_used in unsupported.items() if is_used
        ]:
            raise ValueError(
                f"{path} is not supported: it has {' and '.join(violations)}"
            )
        flags = (
            bool(normaliser.get(flag_field, 1))
            for flag_field in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
        )
        return cls(
            pieces, model_type == _BPE, *flags, normaliser.get(_CHARACTER_MAP, b"")
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
