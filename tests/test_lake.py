from pathlib import Path

import pytest

from tallyhouse.errors import OutputError
from tallyhouse.sources.lake import OWN_FOLDER, Lake
from tests.stopping import stops_while_writing


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "a folder"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, lake):
    schema = lake.write_batch("numbers", spark.range(2)).schema
    with stops_while_writing("numbers"):
        lake.write_batch("numbers", spark.range(100, 200))
    assert (
        ids(lake.read_all_batches("numbers", schema))
        == ids(lake.read_latest_batch("numbers", schema))
        == [0, 1]
    )
    lake.write_batch("numbers", spark.range(2, 3))
    assert lake.batches("numbers") == [0, 1]
    assert ids(lake.read_all_batches("numbers", schema)) == [0, 1, 2]
    assert ids(lake.read_latest_batch("numbers", schema)) == [2]
    assert ids(lake.read_all_batches("numbers", schema, before=0)) == []


def test_mixing_overwrite_and_batch_writes_raises(spark, lake):
    lake.write_batch("batched", spark.range(1))
    lake.replace("whole", spark.range(1))
    with pytest.raises(OutputError):
        lake.replace("batched", spark.range(1))
    with pytest.raises(OutputError):
        lake.write_batch("whole", spark.range(1))


def test_compacted_batches_return_same_rows_from_compacted_files(spark, lake):
    for batch_no in range(4):
        schema = lake.write_batch("numbers", spark.range(batch_no, batch_no + 1)).schema
    assert lake.compact("numbers") == [0, 1, 2]
    lake.write_batch("numbers", spark.range(4, 5))
    assert lake.compact("numbers") == [0, 1, 2, 3]
    all_batches_df = lake.read_all_batches("numbers", schema)
    assert ids(all_batches_df) == lake.batches("numbers") == [0, 1, 2, 3, 4]
    assert ids(lake.read_batches("numbers", schema, [1, 2])) == [1, 2]
    assert all(
        "compacted" in path or "batch=4" in path for path in all_batches_df.inputFiles()
    )


def test_report_is_single_sorted_file_regardless_of_small_table_threshold(
    large_data_spark, tmp_path
):
    lake = Lake.at(large_data_spark, str(tmp_path))
    lake.write_report("numbers", large_data_spark.range(500).repartition(3), ["id"])
    part_files = sorted(Path(lake.report_path("numbers")).glob("*.csv"))
    assert len(part_files) == 1
    assert [
        int(line) for path in part_files for line in path.read_text().split()[1:]
    ] == list(range(500))


def test_truncated_metadata_file_is_treated_as_missing(lake):
    lake.write_note("whole", {"finished": True})
    Path(lake.root, OWN_FOLDER, "cut.json").write_text('{"finished": tr')
    assert [lake.read_note(name) for name in ("whole", "cut", "absent")] == [
        {"finished": True},
        {},
        {},
    ]
