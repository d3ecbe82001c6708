"""Fault injection that simulates an application crash during a chosen table write."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from tallyhouse.sources import lake

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@contextmanager
def stops_while_writing(table, committed=False):
    """Inject and expect a failure midway through the write to ``table``, or just after its commit if ``committed``."""
    original_write = lake._write_parquet

    def failing_write(df, path, partition_by):
        if f"{table}.parquet" not in Path(path).parts:
            return original_write(df, path, partition_by)
        if committed:
            original_write(df, path, partition_by)
        else:
            partial_writer = df.sample(0.5, seed=0).write.option(
                SUCCESS_MARKER_SETTING, "false"
            )
            partial_writer.parquet(path, mode="overwrite", partitionBy=partition_by)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(lake, "_write_parquet", failing_write), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
