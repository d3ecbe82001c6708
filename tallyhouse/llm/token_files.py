"""Tokenise a corpus into bit-packed training files and read them back.

The output directory contains files in the :mod:`packed_ids` format and a Parquet ``manifest`` table that
lists them in order. Each task attempt writes to unique file names, and a file is only part of the output
once it is in the manifest, which Spark commits last. Executor loss therefore cannot expose a partial file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.errors import OutputError
from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm._tasks import resolve_uri, map_slices, as_text
from tallyhouse.llm._word_cache import WordCache
from tallyhouse.llm._words import build_byte_class_table
from tallyhouse.llm.packed_ids import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    required_bit_width,
)
from tallyhouse.session import parallelism
from tallyhouse.sources import files

MANIFEST = "manifest"

_MAX_DOCUMENTS_PER_FILE = 1 << 20
_CACHED_WORDS = 700_000
_WORDS_PER_CALL = 128
_ALPHANUMERIC, _PUNCTUATION, _PROTECTED, _BLANK = range(1, 5)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_per_file: int = 1 << 26,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, ordered by document id.

    ``tokenizer_file`` is a ``tokenizers`` JSON file; the tokenizer adds no special tokens. ``path`` must be
    new or empty. Null text is treated as empty. Null document ids sort last, ties are broken by a hash of
    the text, and rows are not deduplicated. Returns the manifest, with one row per ``file`` giving its
    ``first_token``, ``n_tokens`` and ``n_documents``.

    Texts are never truncated, empty input produces an empty manifest, and all other columns are
    ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if files.glob(spark, f"{path}/*"):
        raise OutputError(f"{path} is not empty")
    bits = required_bit_width(
        1 + max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    encoder = spark.sparkContext.broadcast(_Encoder(tokenizer_json))
    files.create_dir(spark, path)

    text_df = docs.select(
        F.col(id_col).alias("doc_id"), as_text(text_col).alias("text")
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    # Salt with the input partition id so that even heavily duplicated rows can be split across partitions.
    partitioned_df = (
        text_df.withColumn("part", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "part")
        .drop("part")
    )
    write_fn = partial(
        _write_partition,
        files.resolved_uri(spark, path),
        encoder,
        end_id,
        bits,
        tokens_per_file,
    )
    schema = f"file string, n_tokens long, n_documents long, first_doc_id {text_df.schema[0].dataType.simpleString()}"
    manifest_df = map_slices(
        partitioned_df.sortWithinPartitions(*sort_keys), schema, write_fn
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest_df.withColumn("first_token", first_token).write.parquet(
        f"{path}/{MANIFEST}"
    )
    return spark.read.parquet(f"{path}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    With ``as_bytes``, ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(f"{path}/{MANIFEST}")
    id_type = manifest_df.schema["first_doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    files_df = manifest_df.select("file", "first_token").repartition(parallelism(spark))
    return map_slices(
        files_df,
        schema,
        partial(_read_files, files.resolved_uri(spark, path), as_bytes),
    )


def _write_partition(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    bits: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    file_system, root = resolve_uri(folder)
    for file_index, first_batch in enumerate(batches):
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.bin"
        with file_system.open_output_stream(f"{root}/{file_name}") as sink:
            writer = PackedWriter(sink, bits)
            for batch in chain([first_batch], batches):
                ids, offsets = encoder.value.encode(batch["text"])
                # Copy the column, since a slice would keep the whole batch's text in memory.
                doc_ids = pa.concat_arrays([batch["doc_id"]])
                writer.append(
                    doc_ids, np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
                )
                if (
                    writer.n_tokens >= tokens_per_file
                    or writer.n_documents >= _MAX_DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        yield [
            [file_name],
            [writer.n_tokens],
            [writer.n_documents],
            first_batch["doc_id"][:1],
        ]


def _read_files(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    file_system, root = resolve_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{root}/{entry['file']}") as source:
            reader = PackedReader(source)
            for first_row, count in zip(
                *arrays.find_runs(
                    reader.documents["start"].to_numpy() // (8 * BLOCK_IDS)
                )
            ):
                chunk = reader.documents.slice(first_row, count)
                starts, lengths = (
                    chunk["start"].to_numpy(),
                    chunk["n_tokens"].to_numpy(),
                )
                ids = reader.ids(starts[0], starts[-1] + lengths[-1])
                offsets = arrays.lengths_to_offsets(lengths)
                rows = (
                    arrays.to_binary_array(ids, offsets)
                    if as_bytes
                    else arrays.to_list_array(ids, lengths)
                )
                yield [
                    chunk["doc_id"].combine_chunks(),
                    entry["first_token"] + starts,
                    lengths,
                    rows,
                ]


class _Encoder:
    """Wraps a tokenizer that is loaded once per worker. Caches per-word results for plain byte-level tokenizers."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        added_text = "".join(token["content"] for token in added_tokens)
        self._splits_into_words = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not config["normalizer"]
            and _is_lossless(config["model"])
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            and all("!" <= character <= "~" for character in added_text)
        )
        classes = build_byte_class_table(
            rb"[0-9A-Za-z]", rb"[!-~]", rb"\x7f", rb"[ \t\r\n]"
        )
        self._kinds = bytes(
            _PROTECTED if kind == _PUNCTUATION and chr(byte) in added_text else kind
            for byte, kind in enumerate(classes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._splits_into_words:
            return _encode_each(self._tokenizer, texts.to_pylist())
        data, offsets = arrays.flatten_bytes(texts)
        return self._words.encode(data, offsets, self._safe_cuts)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes after which the byte-level regex always splits, regardless of context."""
        classes = arrays.translate(data, self._kinds)
        is_visible = (classes != 0) & (classes != _BLANK)
        # No whitespace character starts with these UTF-8 lead bytes.
        ends_visible = is_visible.copy()
        ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        ends_visible[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
        splits = ends_visible[:-1] & (classes[1:] == _BLANK) | (
            classes[:-1] == _ALPHANUMERIC
        ) & (classes[1:] == _PUNCTUATION)
        splits[1:] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
        return splits

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Batch words that still split when concatenated into one call, then recover word offsets from token lengths."""
        data, offsets = arrays.flatten_bytes(words)
        is_chunk_boundary = np.concatenate(
            [[True], ~self._safe_cuts(data)[offsets[1:-1] - 1], [True]]
        )
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = arrays.to_binary_array(data, offsets[is_chunk_boundary]).cast(
            pa.large_string()
        )
        ids, _ = _encode_each(self._tokenizer, chunks.to_pylist())
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_words, _CACHED_WORDS)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_lossless(model: dict) -> bool:
    """Return whether concatenating the model's tokens always reproduces the input text exactly."""
    has_markers = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    return (
        "merges" in model
        and not has_markers
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _encode_each(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
    return np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1]), offsets
