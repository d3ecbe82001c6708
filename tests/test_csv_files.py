import csv
import io
import random

import pytest

from tallyhouse.ingest.complaints import REQUIRED_HEADER
from tallyhouse.plans.ingest import ingest_complaints
from tallyhouse.sources.csv_files import read_csv_files, read_records
from tests.conftest import new_session
from tests.made_up import csv_line, records


@pytest.fixture
def small_blocks(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return new_session(spark, settings)


def read(spark, directory):
    return sorted(
        (name.rsplit("/")[-1], *rest)
        for name, *rest in read_records(spark, str(directory)).collect()
    )


@pytest.mark.parametrize(
    "alphabet", ['a,"é ', 'a,"é \n\n\r'], ids=["single-line", "multi-line"]
)
def test_records_are_reassembled_across_block_boundaries(
    small_blocks, tmp_path, alphabet
):
    rng = random.Random(2)
    expected = []
    for name, line_ending, trailing_newline in [
        ("unix.csv", "\n", ""),
        ("windows.csv", "\r\n", "\r\n"),
    ]:
        lines = [
            csv_line(
                [
                    "".join(
                        rng.choices(alphabet, k=rng.choice([0, 3, 9] * 30 + [1500]))
                    )
                    for _ in range(3)
                ]
            )
            for _ in range(120)
        ]
        lines[50] = ""
        (tmp_path / name).write_bytes(
            (line_ending.join(lines) + trailing_newline).encode()
        )
        expected += records(name, lines)
    assert read(small_blocks, tmp_path) == expected
    summaries = (
        read_csv_files(small_blocks, str(tmp_path))
        .summaries.orderBy("file_name")
        .collect()
    )
    assert [row[1:] for row in summaries] == [
        (expected[0][2], 118),
        (expected[120][2], 118),
    ]


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n", encoding="utf-8-sig")
    assert read(spark, tmp_path) == records("a.csv", ["x,y", "1,2"])


def test_unescaped_quote_does_not_merge_remaining_records(spark, tmp_path):
    # The malformed input is synthetic.
    malformed_lines = ["x,y", '1,12" pipe', "2,b", "3,c"]
    valid_lines = ["x,y", '1,"two\nlines"']
    (tmp_path / "damaged.csv").write_text("\n".join(malformed_lines))
    (tmp_path / "sound.csv").write_text("\n".join(valid_lines))
    assert read(spark, tmp_path) == records("damaged.csv", malformed_lines) + records(
        "sound.csv", valid_lines
    )


def test_distant_unescaped_quotes_do_not_merge_records(small_blocks, tmp_path):
    # The malformed input is synthetic.
    lines = ["x,y", '1,12" pipe', *["2,plain text"] * 300, '3,14" pipe']
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert read(small_blocks, tmp_path) == records("a.csv", lines)


def test_record_boundaries_match_csv_module(small_blocks, tmp_path):
    # Generate random text to cover quotes in every possible position.
    lines = "".join(random.Random(3).choices('aa,,"\n', k=6000)).splitlines() + [
        'a"',
        'a"',
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    reader = csv.reader(io.StringIO("\n".join(lines)))
    ends = [reader.line_num for _ in reader]
    assert read(small_blocks, tmp_path) == records(
        "a.csv", ["\n".join(lines[a:b]) for a, b in zip([0, *ends], ends)]
    )


def test_unterminated_quoted_field_affects_only_its_own_record(small_blocks, tmp_path):
    # The malformed input is synthetic.
    late = ["x,y", '0,"two\nlines"', '1,"open', "", *["2,plain text"] * 200]
    first = ['"x,y', *["2,plain text"] * 99]
    for name, lines in {"first.csv": first, "late.csv": late}.items():
        (tmp_path / name).write_text("\n".join(lines))
    assert read(small_blocks, tmp_path) == records("first.csv", first) + records(
        "late.csv", late
    )


@pytest.mark.parametrize(
    ("narrative", "count", "split_size"),
    [
        ('"One,\ntwo"', 1000, "128m"),
        ('"One,\ntwo"', 1000, "4k"),
        ("One", 1000, "4k"),
        ('"One,\ntwo"', 400_000, "128m"),
    ],
    ids=[
        "multi-line",
        "multi-line in small blocks",
        "single-line in small blocks",
        "large",
    ],
)
def test_quote_in_unquoted_field_does_not_drop_complaints(
    spark, tmp_path, narrative, count, split_size
):
    # These complaints are synthetic.
    narratives = {1: 'a 12" pipe', 802: 'a 14"" pipe"'}
    lines = (
        f"{n},2020-01-01,Credit card,,Fees,Bank,CA,Closed,{narratives.get(n, narrative)}"
        for n in range(count)
    )
    (tmp_path / "complaint_csv").mkdir()
    (tmp_path / "complaint_csv" / "a.csv").write_text(
        "\n".join([csv_line([*REQUIRED_HEADER, "Narrative"]), *lines])
    )
    staged = ingest_complaints(
        new_session(spark, {"spark.sql.files.maxPartitionBytes": split_size}),
        str(tmp_path),
    )
    assert staged.selectExpr("count(*)", "count(DISTINCT complaint_id)").first()[:] == (
        count,
        count,
    )
