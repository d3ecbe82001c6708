"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.session import is_local, run_concurrently
from tallyhouse.sources.lake import Lake

# State is never evicted, so it must live on disk rather than on the heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def run_query(
    writer: DataStreamWriter,
    lake: Lake,
    query_name: str,
    trigger_interval: str | None = None,
    reads_own_output: bool = False,
) -> None:
    """Run a streaming query, resuming from its checkpoint in ``lake``.

    By default, the query stops once all available input is processed. With a ``trigger_interval`` such as
    ``"1 minute"``, it keeps polling at that interval instead. A query with ``reads_own_output`` must re-list
    its input for each micro-batch, so it stops only when it finds no new data.
    """
    if trigger_interval or reads_own_output:
        writer = writer.trigger(processingTime=trigger_interval or "0 seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _apply_state_settings(lake.spark):
        query = writer.option(
            "checkpointLocation", lake.stream_checkpoint(query_name)
        ).start()
    try:
        if reads_own_output and not trigger_interval:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame, lake: Lake, table: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append a stream to ``table`` exactly once using Spark's file sink, and return the table."""
    run_query(
        stream_df.writeStream.format("parquet").option("path", lake.path(table)),
        lake,
        table,
        trigger_interval,
    )
    return lake.read(table, stream_df.schema)


def write_micro_batch(
    lake: Lake, tables: Mapping[str, DataFrame], batch_id: int
) -> None:
    """Write a micro-batch to several tables idempotently: a replay overwrites the output for its ``batch_id``."""
    run_concurrently(
        lake.spark,
        *(
            partial(lake.write_batch, table, df, batch_id)
            for table, df in tables.items()
        ),
    )


def get_state_partition_count(lake: Lake, query_name: str) -> int:
    """Return a query's number of state partitions, which is fixed when the query first starts."""
    metadata = lake.read_note(f"{query_name}-state")
    if not metadata:
        with _apply_state_settings(lake.spark):
            metadata = {
                "partitions": int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
            }
        lake.write_note(f"{query_name}-state", metadata)
    return metadata["partitions"]


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_SETTINGS`` during query startup, when the query copies the session config."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Spark's default of 200 partitions would open a thousand state stores on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
