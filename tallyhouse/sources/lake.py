"""A job's output directory: Parquet tables, CSV reports, models and notes (small JSON files of job state)."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import OutputError
from tallyhouse.functions.reshape import create_empty_df
from tallyhouse.operators.materialize import checkpoint
from tallyhouse.session import fresh_dir
from tallyhouse.sources import files

# Holds job state and streaming checkpoints, and marks its parent as an output directory.
OWN_FOLDER = "_tallyhouse"

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Always write the _SUCCESS marker and overwrite all partitions, regardless of the session config.
_PARQUET_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Used unless the session sets a codec. Spark's default, Snappy, compresses amounts and IDs poorly.
_DEFAULT_CODEC = "zstd"


@dataclass(frozen=True)
class Lake:
    """An output directory. Tables follow the input naming convention, so one job can read another's output.

    Tables that can be rebuilt from their sources are overwritten. Incremental tables are written in
    numbered batches. A batch is visible only once committed, and writing the same batch ID again
    overwrites it, so rerunning an interrupted job neither loses nor duplicates rows.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> Lake:
        """Open ``out_dir`` for writing, defaulting to a new directory in the cluster's shared storage.

        Jobs overwrite their previous output. To protect unrelated data, ``out_dir`` must be new,
        empty, or marked as an output directory by an earlier job.
        """
        out_dir = out_dir or fresh_dir(spark, "output")
        marker = f"{out_dir}/{OWN_FOLDER}"
        if files.glob(spark, f"{out_dir}/*") and not files.exists(spark, marker):
            raise OutputError(
                f"{out_dir} holds files that no job wrote; choose a new or empty folder"
            )
        files.create_dir(spark, marker)
        return cls(spark, out_dir)

    def within(self, folder: str) -> Lake:
        """Return a lake rooted at the subdirectory ``folder``."""
        return type(self)(self.spark, f"{self.root}/{folder}")

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.root}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether ``table`` was fully written, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass ``schema`` to skip schema inference."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(table)
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite ``table`` with ``rows`` and read it back."""
        if self.is_batched(table):
            raise OutputError(
                f"{self.path(table)} accumulates the batches of another job and cannot be replaced"
            )
        _write_parquet(rows, self.path(table), partition_by)
        return self.read(table, rows.schema)

    def is_batched(self, table: str) -> bool:
        """Return whether ``table`` is written in batches. Unlike :meth:`batches`, this avoids a directory listing."""
        return files.exists(self.spark, self._batch_path(table, 0)) or files.exists(
            self.spark, self._note_path(f"{table}-compacted-0")
        )

    def batches(self, table: str, before: int | None = None) -> list[int]:
        """Return the sorted IDs of a table's committed batches, optionally only those less than ``before``."""
        markers = files.glob(self.spark, f"{self.path(table)}/batch=*/_SUCCESS")
        batch_ids = {
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        }
        batch_ids.update(
            range(self.latest_note(f"{table}-compacted").get("last", -1) + 1)
        )
        return [
            batch_id
            for batch_id in sorted(batch_ids)
            if before is None or batch_id < before
        ]

    def write_batch(
        self,
        table: str,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write ``rows`` under ``batch_id``, which defaults to the next ID, and read them back."""
        if self.has(table):
            raise OutputError(
                f"{self.path(table)} is replaced whole by another job and cannot take batches"
            )
        if batch_id is None:
            batch_id = max(self.batches(table), default=-1) + 1
        _write_parquet(rows, self._batch_path(table, batch_id), partition_by)
        return self.read_batches(table, rows.schema, [batch_id])

    def read_batches(
        self, table: str, schema: StructType, batch_ids: Sequence[int]
    ) -> DataFrame:
        """Read the given batches, which must be consecutive and committed."""
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        return self._read_folders(table, schema, batch_ids).drop("batch")

    def compact(self, table: str) -> list[int]:
        """Compact a table's batches into well-sized files for subsequent reads, and return the compacted batch IDs.

        Their directories are then no longer needed. The latest batch is excluded because a stream may still replay it.
        """
        if batch_ids := self.batches(table)[:-1]:
            compacted_dir = f"compacted/{uuid.uuid4().hex}"
            self.within(compacted_dir).replace(
                table,
                self._read_folders(table, None, batch_ids).hint("rebalance", "batch"),
            )
            self.append_note(
                f"{table}-compacted", {"folder": compacted_dir, "last": batch_ids[-1]}
            )
        return batch_ids

    def read_all_batches(
        self, table: str, schema: StructType, before: int | None = None
    ) -> DataFrame:
        """Read all committed batches of an append-only table."""
        return self.read_batches(table, schema, self.batches(table, before))

    def read_latest_batch(
        self, table: str, schema: StructType, before: int | None = None
    ) -> DataFrame:
        """Read the latest committed batch of a table whose batches are full snapshots."""
        return self.read_batches(table, schema, self.batches(table, before)[-1:])

    def report_path(self, report: str) -> str:
        """Return the directory of a CSV report."""
        return f"{self.root}/reports/{report}"

    def write_report(
        self,
        report: str,
        rows: DataFrame,
        order: Sequence[Column | str],
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Write ``columns`` of ``rows`` to one sorted CSV file with a header, and return them without recomputation.

        Reports are human-readable summaries. Results that grow with the input belong in tables.
        """
        checkpointed_df = checkpoint(rows)
        sorted_df = checkpointed_df.coalesce(1).sortWithinPartitions(*order)
        sorted_df.select(*columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(
            self.report_path(report)
        )
        return checkpointed_df.select(*columns)

    def save_model(self, name: str, model: MLWritable) -> MLWritable:
        """Save a fitted model and return the reloaded copy."""
        path = f"{self.root}/models/{name}"
        model.write().overwrite().save(path)
        return type(model).load(path)

    def stream_checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query's offsets and state."""
        return f"{self.root}/{OWN_FOLDER}/{query_name}"

    def read_note(self, note_name: str) -> dict:
        """Read a note, returning an empty dict if it is missing or partially written."""
        try:
            return json.loads(
                files.read_text(self.spark, self._note_path(note_name)) or "{}"
            )
        except json.JSONDecodeError:
            return {}

    def write_note(self, note_name: str, content: dict) -> None:
        """Persist a job's progress for its next run."""
        files.write_text(self.spark, self._note_path(note_name), json.dumps(content))

    def append_note(
        self, note_name: str, content: dict, version: int | None = None
    ) -> int:
        """Write a new version of a note and return its number. If two writers use the same version, the second fails.

        :meth:`latest_note` returns the previous version until the write completes.
        """
        version = self.next_note_number(note_name) if version is None else version
        files.write_text(
            self.spark,
            self._note_path(f"{note_name}-{version}"),
            json.dumps(content),
            overwrite=False,
        )
        return version

    def next_note_number(self, note_name: str) -> int:
        """Return the next version number of a note, starting at 0."""
        return max(self._note_versions(note_name), default=-1) + 1

    def notes(self, note_name: str) -> dict[int, dict]:
        """Return all complete versions of a note, keyed and sorted by version number."""
        contents_by_version = {
            version: self.read_note(f"{note_name}-{version}")
            for version in sorted(self._note_versions(note_name))
        }
        return {
            version: content
            for version, content in contents_by_version.items()
            if content
        }

    def latest_note(self, note_name: str) -> dict:
        """Return the latest complete version of a note, or an empty dict if there is none."""
        contents = (
            self.read_note(f"{note_name}-{version}")
            for version in sorted(self._note_versions(note_name), reverse=True)
        )
        return next(filter(None, contents), {})

    def _note_versions(self, note_name: str) -> list[int]:
        paths = files.glob(self.spark, self._note_path(f"{note_name}-[0-9]*"))
        return [int(re.search(r"(\d+)\.json$", path)[1]) for path in paths]

    def _note_path(self, note_name: str) -> str:
        return f"{self.root}/{OWN_FOLDER}/{note_name}.json"

    def _batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.path(table)}/batch={batch_id}"

    def _read_folders(
        self, table: str, schema: StructType | None, batch_ids: Sequence[int]
    ) -> DataFrame:
        """Read consecutive batches, with each row's batch ID in the ``batch`` column."""
        compaction = self.latest_note(f"{table}-compacted")
        uncompacted_paths = [
            self._batch_path(table, batch_id)
            for batch_id in batch_ids
            if batch_id > compaction.get("last", -1)
        ]
        dfs = []
        if uncompacted_paths:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            dfs.append(
                reader.option("basePath", self.path(table)).parquet(*uncompacted_paths)
            )
        if len(uncompacted_paths) < len(batch_ids):
            compacted_df = self.within(compaction["folder"]).read(table)
            compacted_df = (
                compacted_df.select(*schema.names, "batch") if schema else compacted_df
            )
            dfs.append(
                compacted_df.filter(F.col("batch").between(batch_ids[0], batch_ids[-1]))
            )
        return reduce(DataFrame.unionByName, dfs)


def _write_parquet(rows: DataFrame, path: str, partition_by: str | None) -> None:
    codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
    )
    rows.write.options(**_PARQUET_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=codec
    )
