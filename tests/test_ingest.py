import logging
from datetime import date

import pytest

from tallyhouse.errors import IngestionError, OutputError
from tallyhouse.ingest import complaints, deliveries, payments
from tallyhouse.plans import ingest, warehouse
from tallyhouse.sources.lake import OWN_FOLDER, Lake
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows

HEADER = ",".join(payments.REQUIRED_HEADER)
RECORD = "1,TRANSFER,5.5,C1,9,3.5,C2,0,5.5,0,0"


@pytest.fixture
def delivered(tmp_path):
    # Synthetic, deliberately malformed files.
    csv_records = [
        *made_up.records(
            "a.csv", [f"memo,{HEADER}", f'"x, y",{RECORD}', "", RECORD, f"z,h{RECORD}"]
        ),
        *made_up.records(
            "b.csv",
            [HEADER.replace("amount", "Amount").replace("isFraud", "fraud"), RECORD],
        ),
    ]
    tables = {
        "payment_csv": csv_records,
        "macro_observations": [("UNRATE", date(2020, 1, 1), None)],
    }
    return made_up.write_tables(tmp_path / "in", tables)


def test_staging_preserves_extra_fields_and_quarantines_invalid_records(
    spark, delivered, tmp_path, caplog
):
    lake = Lake(spark, str(tmp_path / "out"))
    for _ in range(2):
        ingest.ingest_transactions(spark, delivered, lake.root)
    ingested_df = lake.read("ingested_payments")
    staged_df = deliveries.get_staged_rows(ingested_df).select("amount", "extra_fields")
    assert_same_rows(staged_df.collect(), [(5.5, {"memo": "x, y"})])
    assert_same_rows(
        deliveries.get_quarantined_records(ingested_df).collect(),
        [
            ("a.csv", 4, RECORD, "field_count"),
            ("a.csv", 5, f"z,h{RECORD}", "unreadable_number"),
            ("b.csv", 2, RECORD, "refused_file"),
        ],
    )
    file_summaries = lake.read("payments_files").collect()
    assert_same_rows(
        file_summaries, [("a.csv", True, None, 1, 3), ("b.csv", False, "amount", 2, 1)]
    )
    assert "b.csv is refused: its header lacks the column amount" in caplog.text


def test_ingest_all_sources_continues_after_failures(spark, delivered, caplog):
    expected = [
        ("transactions", "failed", 1, 3, 1),
        ("complaints", "failed", 1, 0, 0),
        ("macro", "failed", 2, 1, 1),
    ]
    assert_same_rows(ingest.ingest_all_sources(spark, delivered).collect(), expected)
    assert "The source complaints could not be ingested" in caplog.text
    assert "The series DEXUSEU has no observations" in caplog.text


def test_ingest_all_sources_can_fail_fast(spark, delivered, tmp_path):
    with pytest.raises(IngestionError, match="b.csv"):
        ingest.ingest_all_sources(
            spark, delivered, str(tmp_path / "out"), stop_on_failure=True
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == [OWN_FOLDER]


def test_invalid_complaints_are_rejected_with_reason(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tallyhouse")
    prefixes = [
        "1,2020-01-01",
        "01,2020-01-01",
        "2,2020-01-01",
        "2,2020-01-02",
        "#3,2020-01-01",
        "4,soon",
        "5,N/A",
    ]
    lines = [
        ",".join(complaints.REQUIRED_HEADER),
        *(f"{prefix},Credit card,,,,," for prefix in prefixes),
        "6,,Mortgage,,,,,",
    ]
    data_dir = made_up.write_tables(
        tmp_path / "in", {"complaint_csv": made_up.records("c.csv", lines)}
    )
    lake = Lake(spark, str(tmp_path / "out"))
    loaded_df = warehouse.load_complaints(spark, data_dir, lake.root)
    assert_same_rows(
        loaded_df.select("complaint_id", "date_received").collect(),
        [(1, date(2020, 1, 1)), (5, None)],
    )
    assert_same_rows(
        lake.read("rejected_complaints").select("record_no", "reject_reason").collect(),
        [
            (4, "conflicting_id"),
            (5, "conflicting_id"),
            (6, "unreadable_id"),
            (7, "unreadable_date"),
        ],
    )
    assert set(complaints.REQUIRED_HEADER) < set(
        lake.read("ingested_complaints").columns
    )
    assert "complaints: 8 rows read, 7 rows kept" in caplog.text


def test_csv_files_and_record_tables_produce_same_rows(spark, odd_dir, tmp_path):
    for table in ("payment_csv", "complaint_csv"):
        made_up.write_csv_files(
            tmp_path / table, made_up.make_edge_case_tables()[table]
        )
    assert_matches_sql(
        ingest.ingest_transactions(spark, str(tmp_path)),
        odd_dir,
        ingest.INGEST_TRANSACTIONS_SQL,
    )
    assert_matches_sql(
        ingest.ingest_complaints(spark, str(tmp_path)),
        odd_dir,
        ingest.INGEST_COMPLAINTS_SQL,
    )


def test_macro_series_from_csv_overwrite_existing_series(spark, odd_dir, tmp_path):
    series_dir = tmp_path / "in" / "macro_observations"
    series_dir.mkdir(parents=True)
    (series_dir / "UNRATE.csv").write_text(",value\n2020-01-01,3.5\n2020-02-01,\n")
    ingest.ingest_macro_series(spark, odd_dir, str(tmp_path / "out"))
    stored_df = ingest.ingest_macro_series(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_same_rows(
        stored_df.collect(),
        [("UNRATE", date(2020, 1, 1), 3.5), ("UNRATE", date(2020, 2, 1), None)],
    )
    (output_file,) = (tmp_path / "out").rglob("*.csv")
    assert (
        output_file.read_text() == "obs_date,obs_value\n2020-01-01,3.5\n2020-02-01,\n"
    )


def test_job_rejects_same_input_and_output_dir(spark, delivered):
    with pytest.raises(OutputError, match="must differ"):
        ingest.ingest_transactions(spark, delivered, f"file:{delivered}/")


def test_job_does_not_overwrite_unmanaged_files(spark, odd_dir, delivered):
    with pytest.raises(OutputError, match="no job wrote"):
        ingest.ingest_transactions(spark, odd_dir, delivered)
