"""Tests that a delivered file's identity does not depend on its landing directory."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.errors import IngestionError
from tallyhouse.ingest.deliveries import get_quarantined_records
from tallyhouse.ingest.payments import read_staged_payments
from tallyhouse.ingest.register import FileRegistry
from tallyhouse.operators.materialize import materialize
from tallyhouse.plans import ingest, streams, warehouse
from tallyhouse.schemas import CSV_RECORDS
from tallyhouse.sources.csv_files import CsvFiles, read_csv_files
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse.stored import Warehouse
from tests import made_up
from tests.conftest import new_session

A = made_up.make_payment_file_records("a.csv", 100)
B = made_up.make_payment_file_records("b.csv", 100)


def write_landing_files(landing_dir, records):
    made_up.write_csv_files(Path(landing_dir, "payment_csv"), records)
    return landing_dir


def read_staged_ids(spark, out_dir):
    staged = read_staged_payments(Lake(spark, out_dir))
    return {(row.file_name, row.record_no): row.payment_id for row in staged.collect()}


def test_file_name_is_relative_to_delivery_directory(spark, tmp_path):
    names = ["a+b 100%.csv", "day=1/a.csv", "east/a.csv"]
    for name in names:
        (tmp_path / "a folder" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "a folder" / name).write_text("x\n1\n")

    def read_file_names(path):
        return sorted(
            row.file_name for row in read_csv_files(spark, path).summaries.collect()
        )

    assert read_file_names(f"file://{tmp_path}/a folder/") == names
    assert read_file_names(f"{tmp_path}/a folder/east/a.csv") == ["a.csv"]
    assert read_file_names(f"{tmp_path}/a*/east") == ["a folder/east/a.csv"]


def test_redelivered_file_loads_once_and_changed_file_is_quarantined(spark, folder):
    first_facts = warehouse.append_delivery(
        spark, write_landing_files(folder("day1"), A), folder("out")
    ).collect()
    second_facts = warehouse.append_delivery(
        spark, write_landing_files(folder("day2"), A + B), folder("out")
    ).collect()
    assert len(second_facts) == 200 and set(first_facts) < set(second_facts)

    changed_dir = folder(
        "day3",
        payment_csv=made_up.make_payment_file_records("a.csv", 100, amount=6.0) + B,
    )
    with pytest.raises(
        IngestionError, match="a.csv is refused: it came before with other content"
    ):
        warehouse.append_delivery(spark, changed_dir, folder("out"), strict=True)
    for _ in range(2):
        assert set(
            warehouse.append_delivery(spark, changed_dir, folder("out")).collect()
        ) == set(second_facts)
    quarantined = get_quarantined_records(
        Warehouse.open(Lake(spark, folder("out"))).table("ingested_payments")
    )
    assert quarantined.groupBy("file_name", "reject_reason").count().collect() == [
        ("a.csv", "changed_file", 100)
    ]


def test_unchanged_file_keeps_payment_ids_and_corrected_file_gets_new_ids(
    spark, folder
):
    ingest.ingest_transactions(
        spark, write_landing_files(folder("day1"), B), folder("out")
    )
    first_ids = read_staged_ids(spark, folder("out"))
    ingest.ingest_transactions(
        spark, write_landing_files(folder("day2"), A + B), folder("out")
    )
    second_ids = read_staged_ids(spark, folder("out"))
    assert first_ids.items() < second_ids.items()
    corrected_dir = folder(
        "day3", payment_csv=made_up.make_payment_file_records("b.csv", 100, amount=6.0)
    )
    ingest.ingest_transactions(spark, corrected_dir, folder("out"))
    assert min(read_staged_ids(spark, folder("out")).values()) > max(
        second_ids.values()
    )


def test_payment_ids_are_not_reused_when_file_is_reordered(spark, folder):
    header, line_a, line_b = (
        text
        for _, _, text in [
            *A[:2],
            made_up.make_payment_file_records("a.csv", 1, amount=6.0)[1],
        ]
    )
    amounts_by_id = {}
    for day, lines in {
        "day1": [header, line_a, line_b],
        "day2": [header, line_b, line_a],
    }.items():
        ingest.ingest_transactions(
            spark,
            write_landing_files(folder(day), made_up.records("a.csv", lines)),
            folder("out"),
        )
        for row in read_staged_payments(Lake(spark, folder("out"))).collect():
            assert amounts_by_id.setdefault(row.payment_id, row.amount) == row.amount
    assert len(amounts_by_id) == 4


def test_checksum_depends_on_record_order_but_not_line_endings_or_split_size(
    spark, tmp_path
):
    lines = ["x", *map(str, range(300))]
    contents = {
        "lf": lines,
        "crlf": lines,
        "swapped": ["x", "1", "0", *lines[3:]],
        "shifted": ["x", "", *lines[1:]],
    }
    for name, file_lines in contents.items():
        (tmp_path / name).write_bytes(
            ("\r\n" if name == "crlf" else "\n").join(file_lines).encode()
        )
    records = [
        (name, i, line)
        for name, file_lines in contents.items()
        for i, line in enumerate(file_lines, 1)
    ]

    def get_checksums(files):
        return dict(files.profiles.select("file_name", "checksum").collect())

    expected = get_checksums(
        CsvFiles.of_records(spark.createDataFrame(records, CSV_RECORDS))
    )
    assert expected["lf"] == expected["crlf"] and len(set(expected.values())) == 3
    for split_size in ("300", "1m"):
        session = new_session(spark, {"spark.sql.files.maxPartitionBytes": split_size})
        assert get_checksums(read_csv_files(session, str(tmp_path))) == expected


def test_stream_deduplicates_redelivered_files(spark, folder):
    landing_dir = folder("landed", payment_csv=A)
    streams.stream_ingest_transactions(spark, landing_dir, folder("out"))
    made_up.write_parquet_file(landing_dir, "payment_csv", A + B, 1)
    audit = streams.stream_ingest_transactions(spark, landing_dir, folder("out"))
    assert sorted(row[:3] for row in audit.collect()) == [
        ("a.csv", True, 100),
        ("b.csv", True, 100),
    ]
    csv_audit = streams.stream_ingest_transactions(
        spark, write_landing_files(folder("plain"), A), folder("other")
    )
    assert [row.file_name for row in csv_audit.collect()] == ["a.csv"]


def test_new_files_are_numbered_without_collecting_registry(any_spark):
    def make_files_df(ids_df):
        return ids_df.select(
            F.format_string("%05d.csv", "id").alias("file_name"),
            F.lit(7).alias("checksum"),
            "id",
        )

    registry = FileRegistry(
        make_files_df(any_spark.range(5000))
        .selectExpr("*", "3 AS delivery_no", "id AS file_no")
        .drop("id")
    )
    numbered = registry.number(
        materialize(registry.match(make_files_df(any_spark.range(4998, 5600, 2))))
    ).frame
    assert "Range" not in numbered._jdf.queryExecution().optimizedPlan().toString()
    actual = sorted(numbered.select("id", "file_no", "delivery_no").collect())
    assert actual == [
        (4998, 4998, 3),
        *((5000 + 2 * offset, 5000 + offset, 4) for offset in range(300)),
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_transactions,
        ingest.ingest_complaints,
        ingest.ingest_macro_series,
        warehouse.append_delivery,
    ],
)
def test_failed_ingest_raises_ingestion_error_with_cause(spark, folder, job):
    with pytest.raises(IngestionError, match="could not be ingested") as exc_info:
        job(spark, folder("nothing here"))
    assert isinstance(exc_info.value.__cause__, AnalysisException)
