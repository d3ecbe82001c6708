"""Read the tables in an input directory using their declared schemas.

Each table is a file or directory named ``<name>.parquet``. CSV deliveries and indicator series may
instead be stored as raw files in a ``<name>`` directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.session import parallelism
from tallyhouse.sources import csv_files, files, series_files
from tallyhouse.sources.lake import Lake

SCHEMAS = {
    "payments": schemas.PAYMENTS,
    "payment_csv": schemas.CSV_RECORDS,
    "complaints": schemas.COMPLAINTS,
    "complaint_csv": schemas.CSV_RECORDS,
    "complaint_updates": schemas.COMPLAINT_UPDATES,
    "macro_observations": schemas.OBSERVATIONS,
    "wh_facts": schemas.STORED_FACTS,
    "wh_accounts": schemas.STORED_ACCOUNTS,
    "wh_types": schemas.STORED_TYPES,
    "wh_steps": schemas.STORED_STEPS,
}

BATCH_BYTES_PER_TASK = 128 * 1024 * 1024

_PLAIN_FILE_READERS = {
    "payment_csv": csv_files.read_records,
    "complaint_csv": csv_files.read_records,
    "macro_observations": series_files.read_series,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table. If another job wrote it in batches, only committed batches are included."""
    lake = Lake(spark, data_dir)
    schema = schema or SCHEMAS[name]
    if name in _PLAIN_FILE_READERS and not files.exists(spark, lake.path(name)):
        return _PLAIN_FILE_READERS[name](spark, f"{data_dir}/{name}")
    if lake.is_batched(name):
        return lake.read_all_batches(name, schema)
    return lake.read(name, schema)


def read_delivery(spark: SparkSession, data_dir: str, name: str) -> csv_files.CsvFiles:
    """Read a CSV delivery from its records table if there is one, otherwise from raw files."""
    if files.exists(spark, Lake(spark, data_dir).path(name)):
        return csv_files.CsvFiles.of_records(read_table(spark, data_dir, name))
    return csv_files.read_csv_files(spark, f"{data_dir}/{name}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read an input table as a stream that processes each file once.

    Without ``files_per_batch``, a backlog is processed in micro-batches sized to the cluster. A CSV
    records table is never rate-limited, because one delivered file may span several Parquet files. Raw
    CSV files are streamed as lines, for use with ``CsvFiles.of_lines``.
    """
    is_csv = SCHEMAS[name] == schemas.CSV_RECORDS
    is_raw_csv = is_csv and not files.exists(spark, f"{data_dir}/{name}.parquet")
    # By default, Spark ignores files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    can_rate_limit = is_raw_csv or not is_csv
    if can_rate_limit and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif can_rate_limit:
        reader = reader.option(
            "maxBytesPerTrigger", parallelism(spark) * BATCH_BYTES_PER_TASK
        )
    if is_raw_csv:
        return csv_files.read_lines(spark, reader, f"{data_dir}/{name}")
    # Use a glob so that the path can be either a single file or a directory.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> int | None:
    """Hash the file paths, sizes and modification times of the given input tables without reading their contents."""
    files_df = spark.read.load(
        [f"{data_dir}/{{{name},{name}.parquet}}" for name in table_names],
        format="binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
