"""SentencePiece encoding and decoding of text columns, using shortest-path search over a compiled transducer."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm._arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from tallyhouse.llm._tasks import annotate, as_text
from tallyhouse.llm._word_cache import WordCache
from tallyhouse.llm.character_map import CharacterMap
from tallyhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from tallyhouse.llm.piece_transducer import PieceTransducer

UNKNOWN_TEXT = " \u2047 "

_CACHED_WORDS = 400_000
# The lattice needs on the order of a hundred bytes of memory per byte of an uncached word.
_SLICE_BYTES = 1 << 19
_IDS_AT_ONCE = 1 << 20


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each row's text. Null or empty text yields an empty array.

    With ``verify``, also decode the ids and add ``round_trip``, which is true if the result equals the input.
    The round trip fails only if the normaliser changes the text (e.g. U+2581 to a space) or a model without
    byte fallback encounters out-of-vocabulary characters. Each run of those is encoded as one unknown id.

    Ties between merges go to the leftmost. Rows are not deduplicated and texts are never truncated. Empty
    input produces empty output. Existing columns with the same names as the output columns are
    overwritten.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        (_Encoder(model), _Decoder(model))
    )

    def encode_batch(texts: pa.Array) -> list:
        encoder, decoder = broadcast_codec.value
        ids = encoder.encode(texts)
        return [ids, pc.equal(decoder.decode(ids), texts)] if verify else [ids]

    return annotate(
        docs,
        as_text(text_col),
        "ids array<int>" + ", round_trip boolean" * verify,
        encode_batch,
        _SLICE_BYTES,
    )


def decode_pieces(
    rows: DataFrame, model: PieceModel, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ids.

    A null array decodes to an empty string. Control ids are skipped, null and unknown ids decode to
    ``UNKNOWN_TEXT``, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    decoder = rows.sparkSession.sparkContext.broadcast(_Decoder(model))
    return annotate(
        rows,
        F.col(ids_col).cast("array<long>"),
        "decoded string",
        lambda ids: [decoder.value.decode(ids)],
    )


class _Encoder:
    """Normalises text and encodes it with the transducer.

    The character map is deterministic, so applying it first is equivalent to composing it with the
    transducer. The mapping of spaces to space marks is compiled into the lexicon's labels. Text is then
    split between any two bytes that are never adjacent within a piece. Every path crosses those
    boundaries, so each word can be encoded independently.
    """

    def __init__(self, model: PieceModel):
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        pieces = [
            (text, kind, piece_id)
            for piece_id, (text, _, kind) in enumerate(model.pieces)
            if " " not in text
        ]
        vocab = {
            text.replace(SPACE_MARK, " "): piece_id
            for text, kind, piece_id in pieces
            if kind == NORMAL
        }
        byte_ids = [piece_id for _, kind, piece_id in sorted(pieces) if kind == BYTE]
        self._unknown = (
            None if byte_ids else [kind for _, _, kind in model.pieces].index(UNKNOWN)
        )
        scores = np.array([score for _, score, _ in model.pieces])
        self._transducer = PieceTransducer(
            vocab, scores, np.array(byte_ids or [self._unknown] * 256), model.is_bpe
        )
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece_bytes in map(str.encode, vocab)
            for pair in zip(piece_bytes, piece_bytes[1:])
        }:
            can_split[pair] = False
        self._may_cut = can_split.ravel()

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._transducer.shortest_paths, _CACHED_WORDS)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._words.encode(
            *flatten_bytes(self._normalise(texts)), self._find_cuts
        )
        if self._unknown is not None:
            keep_mask = (ids != self._unknown) | (np.roll(ids, 1) != self._unknown)
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return to_list_array(ids, np.diff(offsets))

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        return self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _normalise(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        if self._character_map:
            texts = self._character_map.apply(texts)
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
            is_empty = pc.equal(texts, "")
        # Each step copies the array, so skip any that would be a no-op.
        if pc.match_substring_regex(texts, SPACE_MARK).true_count:
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = (
            pc.binary_replace_slice(texts, 0, 0, " ") if self._adds_prefix else texts
        )
        return (
            pc.if_else(is_empty, texts, prefixed) if is_empty.true_count else prefixed
        )


class _Decoder:
    """Decodes ids with the inverse transducer, which is deterministic: each id emits a fixed byte sequence."""

    def __init__(self, model: PieceModel):
        self._drops_prefix = model.adds_prefix or model.squeezes_spaces
        piece_bytes = [self._spell(text, kind) for text, _, kind in model.pieces] + [
            UNKNOWN_TEXT.encode()
        ]
        has_space_mark = [
            text.startswith(SPACE_MARK) for text, _, _ in model.pieces
        ] + [False]
        self._unknown = len(model.pieces)
        self._is_silent = np.array([not piece for piece in piece_bytes])
        # The second half of the lookup table holds the bytes each id emits at the start of a text.
        initial_bytes = [
            piece[has_mark and self._drops_prefix :]
            for piece, has_mark in zip(piece_bytes, has_space_mark)
        ]
        self._spellings = pa.array(piece_bytes + initial_bytes, pa.large_binary())

    def decode(self, rows: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        flat_ids = rows.flatten()
        buffer = bytearray()
        text_offsets = np.zeros_like(offsets)
        row_started = np.zeros(len(rows), bool)
        for start in range(0, len(flat_ids), _IDS_AT_ONCE):
            ids = flat_ids[start : start + _IDS_AT_ONCE].fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
            chunk_offsets = np.clip(offsets - start, 0, len(ids))
            nonempty_indices = np.append(
                np.flatnonzero(~self._is_silent.take(ids)), len(ids)
            )
            first_nonempty = nonempty_indices[
                np.searchsorted(nonempty_indices, chunk_offsets[:-1])
            ]
            ids[
                first_nonempty[(first_nonempty < chunk_offsets[1:]) & ~row_started]
            ] += (self._unknown + 1)
            row_started |= first_nonempty < chunk_offsets[1:]
            data, byte_offsets = flatten_bytes(self._spellings.take(ids))
            buffer += memoryview(data)
            text_offsets += byte_offsets[chunk_offsets]
        texts = to_binary_array(np.frombuffer(buffer, np.uint8), text_offsets)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    @staticmethod
    def _spell(text: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(text[1:-1], 16)])
        return (
            {NORMAL: text.replace(SPACE_MARK, " "), CONTROL: ""}
            .get(kind, UNKNOWN_TEXT)
            .encode()
        )
