"""Shuffle small integer records (about one per word of a corpus) by packing them into a few binary rows.

The overhead of a Spark row exceeds the size of such a record. Each task therefore packs all its records for a bucket
into one binary value, using the fewest bytes that fit each field's value range, and Spark groups the rows by bucket.

The bucket count grows with the corpus, so eventually a task would have only one record per bucket. Above the
fan-out (``DEFAULT_FAN_OUT`` unless configured), records are first shuffled by bucket range and then repacked
within each range. One intermediate shuffle keeps packing efficient for up to several hundred terabytes of text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm._arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_runs,
)
from tallyhouse.llm._tasks import map_groups, map_slices
from tallyhouse.session import parallelism

PACKED_SCHEMA = "bucket int, count int, widths binary, bases binary, records binary"

RECORDS_PER_BUCKET = 1 << 19

FAN_OUT_CONFIG_KEY = "spark.tallyhouse.recordFanOut"
DEFAULT_FAN_OUT = 1 << 14

# Hash partitioning only balances an intermediate shuffle if each task receives several (bucket range, salt) keys.
_PARTS_PER_TASK = 8


@dataclass(frozen=True)
class Buckets:
    """Partitions records into ``count`` buckets using as many ``fan_out``-way shuffle stages as needed."""

    count: int
    fan_out: int = DEFAULT_FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError(f"{FAN_OUT_CONFIG_KEY} must be at least 2")

    @classmethod
    def holding(cls, spark: SparkSession, num_records: float) -> Buckets:
        """Create enough buckets to use all available parallelism and fit each bucket in a task's memory."""
        num_buckets = max(
            parallelism(spark), math.ceil(num_records / RECORDS_PER_BUCKET)
        )
        return cls(
            num_buckets, int(spark.conf.get(FAN_OUT_CONFIG_KEY, str(DEFAULT_FAN_OUT)))
        )

    @property
    def spans(self) -> list[int]:
        """The number of adjacent buckets that share a packed row at each shuffle stage."""
        num_shuffles = 1
        while self.fan_out**num_shuffles < self.count:
            num_shuffles += 1
        stage_fan_out = math.ceil(self.count ** (1 / num_shuffles))
        return [
            stage_fan_out**remaining_shuffles
            for remaining_shuffles in reversed(range(num_shuffles))
        ]

    def pack(self, partition_hashes: np.ndarray, *fields: np.ndarray) -> list:
        """Pack records with the given ``fields`` into ``PACKED_SCHEMA`` columns, bucketed by ``partition_hashes``."""
        return _pack(self.spans[0], partition_hashes % self.count, *fields)

    def pack_all(self, chunks: Iterable[Sequence[np.ndarray]]) -> Iterator[list]:
        """Apply :meth:`pack` to ``(partition_hashes, *fields)`` chunks, coalescing them to produce fewer rows."""
        return starmap(self.pack, _coalesce_parts(chunks))

    def map(
        self, packed_df: DataFrame, schema: str, kernel: Callable[..., Sequence]
    ) -> DataFrame:
        """Apply ``kernel`` to the unpacked fields of each bucket. Record order is not guaranteed."""
        for span, next_span in pairwise(self.spans):
            num_salts = math.ceil(
                _PARTS_PER_TASK
                * parallelism(packed_df.sparkSession)
                * span
                / self.count
            )
            # A retried task may pack its records into different rows, so the salt must depend only on the partition id.
            salted_df = packed_df.withColumn(
                "part", F.spark_partition_id() % num_salts
            ).repartition("bucket", "part")
            packed_df = map_slices(
                salted_df.sortWithinPartitions("bucket"),
                PACKED_SCHEMA,
                partial(_repack_batches, next_span),
            )
        return map_groups(
            packed_df, ["bucket"], schema, lambda rows: kernel(*_unpack(rows))
        )


def _pack(span: int, bucket: np.ndarray, *fields: np.ndarray) -> list:
    """Pack records into one row per ``span`` buckets. If ``span > 1``, prepend each record's bucket as a field."""
    if not len(bucket):
        return [[]] * 5
    if span > 1:
        bucket, fields = bucket // span, (bucket, *fields)
    bucket = bucket.astype(np.min_scalar_type(bucket.max()))
    order = np.argsort(bucket, kind="stable")
    fields = [field.astype(np.int64, copy=False) for field in fields]
    bases = np.array([field.min() for field in fields])
    widths = bytes(
        ((int(field.max()) - int(base)).bit_length() + 7) // 8
        for field, base in zip(fields, bases)
    )
    records = np.empty(len(order) * sum(widths), np.uint8)
    for field_index, width in enumerate(widths):
        if width:
            deltas = fields[field_index][order] - bases[field_index]
            _field_bytes(records, widths, field_index)[:] = _field_bytes(
                deltas, (width, 8 - width), 0
            )
    starts, counts = find_runs(bucket[order])
    layout = (pa.repeat(value, len(starts)) for value in (widths, bases.tobytes()))
    return [
        bucket[order[starts]],
        counts,
        *layout,
        to_binary_array(records, lengths_to_offsets(counts) * sum(widths)),
    ]


def _coalesce_parts(
    chunks: Iterable[Sequence[np.ndarray]],
) -> Iterator[Iterator[np.ndarray]]:
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk[0])
        if num_records >= RECORDS_PER_BUCKET:
            yield map(np.concatenate, zip(*buffer))
            buffer, num_records = [], 0
    if buffer:
        yield map(np.concatenate, zip(*buffer))


def _repack_batches(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return starmap(partial(_pack, span), _coalesce_parts(map(_unpack, batches)))


def _unpack(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Unpack ``PACKED_SCHEMA`` rows into one array per record field."""
    chunks = []
    for widths in pc.unique(rows["widths"]).to_pylist():
        matching_rows = rows.filter(pc.equal(rows["widths"], widths))
        counts, records = (
            matching_rows["count"].to_numpy(),
            flatten_bytes(matching_rows["records"])[0],
        )
        bases = (
            flatten_bytes(matching_rows["bases"])[0]
            .view(np.int64)
            .reshape(len(matching_rows), -1)
        )
        fields = [np.zeros(counts.sum(), np.int64) for _ in widths]
        for field_index, (field, width) in enumerate(zip(fields, widths)):
            if width:
                _field_bytes(field, (width, 8 - width), 0)[:] = _field_bytes(
                    records, widths, field_index
                )
            field += np.repeat(bases[:, field_index], counts)
        chunks.append(fields)
    return [np.concatenate(field) for field in zip(*chunks)]


def _field_bytes(
    records: np.ndarray, widths: Sequence[int], field_index: int
) -> np.ndarray:
    record_size = sum(widths)
    return np.ndarray(
        records.nbytes // record_size,
        f"V{widths[field_index]}",
        records,
        sum(widths[:field_index]),
        (record_size,),
    )
