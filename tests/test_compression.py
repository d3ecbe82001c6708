"""Tests for the Parquet compression codec of stored tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.lake import Lake
from tests.conftest import new_session


def get_compression_codecs(directory):
    footers = [
        pq.read_metadata(path) for path in Path(directory).rglob("part-*.parquet")
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_tables_use_zstd_unless_session_overrides_codec(
    spark, tmp_path, settings, codec
):
    lake = Lake(new_session(spark, settings), str(tmp_path))
    assert lake.replace("numbers", lake.spark.range(100)).count() == 100
    assert get_compression_codecs(tmp_path) == {codec}
