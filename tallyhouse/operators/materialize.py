"""Materialize a DataFrame to durable storage and measure its size in the same pass.

Results are written to the cluster's shared directory, so they survive executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallyhouse.session import fresh_dir, shared_dir
from tallyhouse.sources import files

SMALL_TABLE_SETTING = "spark.tallyhouse.smallTableBytes"
SMALL_TABLE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to re-read, with its measured row count and size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    # False for external tables, whose join keys may be heavily skewed.
    has_unique_keys: bool = True
    # Deletes stored iteration state. Call it only once nothing reads that state.
    release: Callable[[], None] = field(default=lambda: None, repr=False)

    @property
    def is_small(self) -> bool:
        """Whether the uncompressed size is small enough for a broadcast or a single output file."""
        return self.fits_in(1)

    def fits_in(self, num_tasks: int) -> bool:
        """Return whether an even split across ``num_tasks`` keeps each partition within the small-table threshold."""
        return self.size <= num_tasks * int(
            self.frame.sparkSession.conf.get(
                SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)
            )
        )

    def derive(self, frame: DataFrame) -> SizedFrame:
        """Reuse these size statistics for ``frame``, which must have no more rows and a similar row width."""
        return replace(self, frame=frame)

    def renamed(self, **names: str) -> SizedFrame:
        """Return a copy with columns renamed, given as ``old="new"``."""
        return self.derive(self.frame.withColumnsRenamed(names))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def measure(table: DataFrame, **metrics: Column) -> SizedFrame:
    """Compute the size and any aggregate ``metrics`` of an already stored table that may have duplicate keys."""
    stats = table.agg(*_build_metric_aggregates(table, metrics)).first()
    return replace(_to_sized_frame(table, stats.asDict()), has_unique_keys=False)


def materialize(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Checkpoint ``frame``, observing its size and any aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(observation, *_build_metric_aggregates(frame, metrics))
    )
    return _to_sized_frame(checkpointed, observation.get)


def store(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Like :func:`materialize`, but write to Parquet. Use this for the state of iterative algorithms.

    A checkpoint inherits the size estimate of its source plan. Joins multiply these estimates, so in a
    loop their digit count grows exponentially and query planning stalls. Reading back from Parquet
    resets the estimate.
    """
    spark = frame.sparkSession
    observation = Observation()
    path = fresh_dir(spark, "state")
    frame.observe(observation, *_build_metric_aggregates(frame, metrics)).write.parquet(
        path
    )
    stored = _to_sized_frame(
        spark.read.schema(frame.schema).parquet(path), observation.get
    )
    return replace(stored, release=partial(files.remove_folder, spark, path))


def _build_metric_aggregates(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> list[Column]:
    row_bytes = [f"{8 * (len(frame.columns) + 1)}L"]
    for column in frame.schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            row_bytes.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(column.dataType, ArrayType) and isinstance(
            column.dataType.elementType, NumericType
        ):
            row_bytes.append(f"8L * coalesce(array_size(`{column.name}`), 0)")
        elif isinstance(column.dataType, (ArrayType, MapType, StructType)):
            row_bytes.append(f"coalesce(octet_length(string(`{column.name}`)), 0)")
    size = F.expr(f"coalesce(sum({' + '.join(row_bytes)}), 0) AS _size")
    return [
        F.expr("count(*) AS _rows"),
        size,
        *(metric.alias(name) for name, metric in metrics.items()),
    ]


def _to_sized_frame(frame: DataFrame, stats: Mapping[str, Any]) -> SizedFrame:
    metrics = dict(stats)
    return SizedFrame(frame, metrics.pop("_rows"), metrics.pop("_size"), metrics)
