"""Run vectorised Python kernels in Spark tasks, slicing input batches to bound memory usage.

A kernel returns one NumPy array, Arrow array or list for each column of the declared schema.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm._arrays import lengths_to_offsets, find_runs
from tallyhouse.session import parallelism, ship_library

SLICE_BYTES = 1 << 20


def as_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def as_bytes(column: str) -> Column:
    """Return the raw bytes of a text column, treating nulls as empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def unique_column_name(label: str) -> str:
    """Generate a column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator:
    """Split batches on row boundaries into slices of about ``size`` bytes. An oversized row gets its own slice."""
    for batch in batches:
        row_bytes = _row_bytes(batch)
        for start, length in zip(
            *find_runs(lengths_to_offsets(row_bytes)[:-1] // size, row_bytes > size)
        ):
            yield batch.slice(start, length)


def annotate(
    rows: DataFrame,
    column: Column,
    schema: str,
    kernel: Callable[[pa.Array], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``column``. All other columns stay in the JVM."""
    spark_schema, to_batch = _prepare_output_schema(rows, schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_batch(kernel(values)).to_struct_array()
            for values in slice_batches(batches, slice_bytes)
        )

    # Mark the UDF nondeterministic so that Spark does not inline it into a later filter and run the kernel twice.
    result = F.arrow_udf(apply, spark_schema).asNondeterministic()(column)
    name = unique_column_name("result")
    return (
        rows.withColumn(name, result)
        .withColumns({col: F.col(name)[col] for col in spark_schema.names})
        .drop(name)
    )


def map_slices(
    rows: DataFrame,
    schema: str,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``kernel`` to each partition, passed as an iterator of batch slices."""
    spark_schema, to_batch = _prepare_output_schema(rows, schema)
    return rows.mapInArrow(
        lambda batches: map(to_batch, kernel(slice_batches(batches))), spark_schema
    )


def map_groups(
    rows: DataFrame,
    by: Sequence[str],
    schema: str,
    kernel: Callable[[pa.Table], Sequence],
) -> DataFrame:
    """Apply ``kernel`` to each group. The caller must ensure that group sizes are bounded."""
    spark_schema, to_batch = _prepare_output_schema(rows, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(kernel(group))])

    return rows.groupBy(*by).applyInArrow(apply, spark_schema)


def map_small_groups(
    rows: DataFrame, by: str, schema: str, kernel: Callable[[pa.Table], Sequence]
) -> DataFrame:
    """Like :func:`map_groups`, but pass ``kernel`` batches of small, complete groups sorted by an integer key."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffered = []
        for batch in batches:
            last_group_start = find_runs(batch[by].to_numpy())[0][-1]
            if last_group_start:
                yield kernel(
                    pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield kernel(pa.Table.from_batches(buffered))

    # Pin the partition count: AQE would coalesce partitions by byte size, a poor proxy for compute cost here.
    return map_slices(
        rows.repartition(parallelism(rows.sparkSession), by).sortWithinPartitions(by),
        schema,
        apply,
    )


def _prepare_output_schema(
    rows: DataFrame, schema: str
) -> tuple[StructType, Callable[[Sequence], pa.RecordBatch]]:
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return spark_schema, to_batch


def _row_bytes(values: pa.Array | pa.RecordBatch) -> np.ndarray:
    if isinstance(values, pa.RecordBatch):
        return sum(map(_row_bytes, values.columns))
    if isinstance(values, pa.StructArray):
        return sum(map(_row_bytes, values.flatten()))
    if isinstance(values, pa.ListArray):
        return 8 + 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return 8 + pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(values), 8)
