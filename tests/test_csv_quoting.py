"""Tests for reading plain CSV files: which lines are sent to Python workers and what is shuffled."""

import csv
import io
import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import running_count_before
from tallyhouse.sources import csv_files
from tests.conftest import NO_BROADCAST, new_session
from tests.made_up import records

SMALL_BLOCKS = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "1",
}


def write(folder, files):
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines))
    return [record for name in sorted(files) for record in records(name, files[name])]


def test_running_count_resets_in_each_partition(spark):
    for codegen in ("CODEGEN_ONLY", "NO_CODEGEN"):
        settings = {
            "spark.sql.codegen.factoryMode": codegen,
            "spark.sql.codegen.wholeStage": codegen != "NO_CODEGEN",
        }
        df = (
            new_session(spark, settings)
            .range(0, 60, 1, 2)
            .withColumn("position", F.monotonically_increasing_id())
        )
        actual = (
            df.select("id", running_count_before("id % 3 = 0"))
            .filter("id % 2 = 0")
            .collect()
        )
        assert actual == [
            (row_id, (row_id % 30 + 2) // 3) for row_id in range(0, 60, 2)
        ]


def test_reader_sends_only_multiline_records_to_python_and_does_not_shuffle(
    spark, tmp_path, monkeypatch
):
    lines = [
        "x,y",
        *['1,"a, ""quoted"" line"', "2,plain"] * 300,
        '3,"three\nshort\nlines"',
        "4,last",
    ]
    expected = write(tmp_path, {"a.csv": lines, "b.csv": lines[:50]})
    line_counter = spark.sparkContext.accumulator(0)
    join_lines = csv_files._join_lines

    def join_lines_spy(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return join_lines(
            line_counter.add(len(lines.drop_null())) or (lines, markers)
            for lines, markers in batches
        )

    monkeypatch.setattr(csv_files, "_join_lines", join_lines_spy)
    records_df = csv_files.read_records(spark, str(tmp_path))
    assert sorted(records_df.collect()) == expected and line_counter.value == 3
    assert not re.search(
        r"\bExchange", records_df._jdf.queryExecution().executedPlan().toString()
    )


def test_valid_and_malformed_files_can_share_partitions(spark, tmp_path):
    # Generate random text to cover quotes in every possible position.
    files = {}
    for file_no in range(24):
        rng = random.Random(file_no)
        tokens = 'aa,,"\n' if file_no % 3 == 0 else ["a,", '"b\n\nc",', '"d""",', "\n"]
        lines = "".join(
            rng.choices(tokens, k=rng.choice([5, 60, 700]))
        ).splitlines() + ['a""', 'a""']
        lines += ['a"', 'a"'] * (file_no % 3 == 0)
        reader = csv.reader(io.StringIO("\n".join(lines)))
        ends = [reader.line_num for _ in reader]
        files[f"{file_no}.csv"] = [
            "\n".join(lines[start:end]) for start, end in zip([0, *ends], ends)
        ]
    expected = write(tmp_path, files)
    for settings in (SMALL_BLOCKS, SMALL_BLOCKS | NO_BROADCAST):
        result = csv_files.read_csv_files(new_session(spark, settings), str(tmp_path))
        assert sorted(result.records.collect()) == expected
        expected_counts = {
            name: sum(map(bool, raw_records[1:])) for name, raw_records in files.items()
        }
        assert {
            row.file_name: row.data_records for row in result.summaries.collect()
        } == expected_counts


def test_reader_leaves_session_config_unchanged(spark, tmp_path):
    session = new_session(spark)
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    original_conf = session.conf.getAll
    expected = write(tmp_path, {"a.csv": ["x", "1"]})
    assert sorted(csv_files.read_records(session, str(tmp_path)).collect()) == expected
    assert session.conf.getAll == original_conf
