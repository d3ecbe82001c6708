"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

    blocks | block table | document table | trailer

Each block is a little-endian bitstream, padded to a multiple of 64 ids. The block table stores each block's
first token index and byte offset as 64-bit integers, followed by an entry marking the end. The
document table is an Arrow stream of ``doc_id`` and ``n_tokens``. The trailer stores the bit width, the
offsets of both tables and a file signature. Reading requires NumPy and PyArrow, but not Spark.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm._arrays import lengths_to_offsets

BLOCK_IDS = 1 << 16

_SIGNATURE = b"TOKBITS1"
_TRAILER = struct.Struct("<3q8s")
# A group of this size ends on a 64-bit word boundary for any bit width.
_IDS_PER_GROUP = 64


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` into a bitstream using ``bits`` bits per id (at most 32)."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    word_indices, bit_offsets = _word_and_bit_offsets(bits)
    groups = (
        np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP))
        .astype(np.uint64)
        .reshape(-1, _IDS_PER_GROUP)
    )
    first_lanes = np.searchsorted(word_indices, np.arange(bits))
    words = np.bitwise_or.reduceat(groups << bit_offsets, first_lanes, axis=1)
    boundary_lanes = first_lanes[1:] - 1
    words[:, 1:] |= groups[:, boundary_lanes] >> (64 - bit_offsets[boundary_lanes])
    return words.astype("<u8", copy=False).tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of :func:`pack_bits`, including its padding."""
    word_indices, bit_offsets = _word_and_bit_offsets(bits)
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    high_bits = (
        words.take(np.minimum(word_indices + 1, bits - 1), axis=1)
        << (63 - bit_offsets)
        << 1
    )
    return (
        (
            (words.take(word_indices, axis=1) >> bit_offsets | high_bits)
            & (1 << bits) - 1
        )
        .astype("<u4")
        .ravel()
    )


def _word_and_bit_offsets(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and bit offset of each id in a group."""
    word_indices, bit_offsets = np.divmod(np.arange(_IDS_PER_GROUP) * bits, 64)
    return word_indices, bit_offsets.astype(np.uint64)


class PackedWriter:
    """Streams tokenized documents into a single bit-packed file."""

    def __init__(self, sink: pa.NativeFile, bits: int):
        self._sink, self._bits = sink, bits
        self._blocks, self._documents = [], []
        self.n_tokens = self.n_documents = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ``ids`` and per-document ``lengths``."""
        self._documents.append(
            pa.record_batch({"doc_id": doc_ids, "n_tokens": lengths})
        )
        self.n_documents += len(doc_ids)
        for start in range(0, len(ids), BLOCK_IDS):
            self._blocks.append((self.n_tokens + start, self._sink.tell()))
            self._sink.write(pack_bits(ids[start : start + BLOCK_IDS], self._bits))
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the tables and the trailer. Requires at least one prior call to :meth:`append`."""
        block_table_offset = self._sink.tell()
        self._sink.write(
            np.array(
                [*self._blocks, (self.n_tokens, block_table_offset)], "<i8"
            ).tobytes()
        )
        document_table_offset = self._sink.tell()
        with pa.ipc.new_stream(self._sink, self._documents[0].schema) as stream:
            stream.write_table(pa.Table.from_batches(self._documents).combine_chunks())
        self._sink.write(
            _TRAILER.pack(
                self._bits, block_table_offset, document_table_offset, _SIGNATURE
            )
        )


class PackedReader:
    """Random-access reader for an open or memory-mapped file. Reads only the bytes needed for the requested ids."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._trailer = max(source.size() - _TRAILER.size, 0)
        trailer = self._read(self._trailer, source.size())
        if len(trailer) < _TRAILER.size or not trailer.endswith(_SIGNATURE):
            raise ValueError("not a complete file of packed token ids")
        self.bits, block_table_offset, self._document_table, _ = _TRAILER.unpack(
            trailer
        )
        block_table = np.frombuffer(
            self._read(block_table_offset, self._document_table), "<i8"
        )
        self._first_ids, self._byte_offsets = block_table.reshape(-1, 2).T.copy()

    def __len__(self) -> int:
        return int(self._first_ids[-1])

    @cached_property
    def documents(self) -> pa.Table:
        """Each document's ``doc_id``, ``n_tokens`` and ``start`` (token offset in this file), in file order."""
        table = pa.ipc.open_stream(
            self._read(self._document_table, self._trailer)
        ).read_all()
        return table.append_column(
            "start", [lengths_to_offsets(table["n_tokens"].to_numpy())[:-1]]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"ids {start} to {stop} are not among the {len(self)} of this file"
            )
        chunks = [np.zeros(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._first_ids, start, "right") - 1
            count = min(stop, self._first_ids[block + 1]) - start
            group, index_in_group = divmod(
                start - self._first_ids[block], _IDS_PER_GROUP
            )
            offset = self._byte_offsets[block] + group * 8 * self.bits
            packed = self._read(
                offset,
                offset - (index_in_group + count) // -_IDS_PER_GROUP * 8 * self.bits,
            )
            chunks.append(
                unpack_bits(packed, self.bits)[index_in_group : index_in_group + count]
            )
            start += count
        return np.concatenate(chunks)

    def _read(self, start: int, stop: int) -> bytes:
        return self._source.read_at(stop - start, start)
