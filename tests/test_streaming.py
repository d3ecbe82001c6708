import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyhouse.plans import streams
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming.complaints import COUNTED_VERSIONS_TABLE
from tallyhouse.streaming.runner import get_state_partition_count
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.conftest import new_session
from tests.stopping import stops_while_writing

# Maps each job to its streaming source and the sink table, if any, where a write failure can be injected.
JOBS = {
    "stream_ingest_transactions": ("payment_csv", "payment_file_audit"),
    "stream_load_transactions": ("payments", "loaded_payments"),
    "stream_hourly_volume": ("payments", "hourly_volume"),
    "stream_distinct_payments": ("payments", "distinct_payments"),
    "stream_complaint_counts": ("complaint_updates", "complaint_counts"),
    "stream_rule_alerts": ("payments", None),
    "stream_probe_then_drain": ("payments", None),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_late_data_and_restarts(
    spark, odd_dir, tmp_path, name
):
    source, sink = JOBS[name]
    tables = made_up.make_edge_case_tables()
    batches = made_up.split(source, tables.pop(source), 3)
    data_dir = made_up.write_tables(tmp_path / "in", tables)
    session = new_session(spark, {"spark.sql.shuffle.partitions": "2"})

    def run_stream():
        return getattr(streams, name)(
            session, data_dir, str(tmp_path / "out"), files_per_batch=1
        )

    made_up.write_parquet_file(data_dir, source, batches[0], 0)
    run_stream()
    for part in (1, 2):
        made_up.write_parquet_file(data_dir, source, batches[part], part)
    for committed in (False, True) if sink else ():
        with stops_while_writing(sink, committed):
            run_stream()
    run_stream()
    assert_matches_sql(run_stream(), odd_dir, getattr(streams, f"{name.upper()}_SQL"))


def test_late_arriving_probe_triggers_outflow_alerts(spark, tmp_path):
    outflows = [
        made_up.make_payment(step, step=step, amount=200_000.0)
        for step in (9, 10, 11, 12)
    ]
    probes = [
        made_up.make_payment(payment_id, step=10, type="PAYMENT", amount=1.0)
        for payment_id in (20, 21)
    ]
    alerted_ids = []
    for part, rows in enumerate([outflows, probes[:1], probes[1:]]):
        made_up.write_parquet_file(tmp_path / "in", "payments", rows, part)
        alerts_df = streams.stream_probe_then_drain(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        alerted_ids.append(sorted(row.payment_id for row in alerts_df.collect()))
    assert alerted_ids == [[], [10, 11], [10, 11]]


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    for part in range(3):
        made_up.write_parquet_file(
            tmp_path / "in", "payments", [made_up.make_payment(part)], part
        )
        if part:
            os.utime(
                tmp_path / "in" / "payments.parquet" / f"part-{part}.parquet",
                (part, part),
            )
        loaded_df = streams.stream_load_transactions(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert sorted(row.payment_id for row in loaded_df.collect()) == [0, 1, 2]


def test_plain_csv_files_are_ingested_incrementally(spark, odd_dir, tmp_path):
    for files in made_up.split(
        "payment_csv", made_up.make_edge_case_tables()["payment_csv"], 2
    ):
        made_up.write_csv_files(tmp_path / "in" / "payment_csv", files)
        audit_df = streams.stream_ingest_transactions(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    expected_sql = (
        f"SELECT * EXCLUDE (file_name) FROM ({streams.STREAM_INGEST_TRANSACTIONS_SQL})"
    )
    assert_matches_sql(audit_df.drop("file_name"), odd_dir, expected_sql)


def test_file_split_across_two_parts_is_fully_staged(spark, tmp_path):
    records = made_up.make_payment_file_records("a.csv", 100)
    for part, rows in enumerate([records[:51], records[51:]]):
        made_up.write_parquet_file(tmp_path, "payment_csv", rows, part)
    audit_rows = streams.stream_ingest_transactions(
        spark, str(tmp_path), files_per_batch=1
    ).collect()
    assert [row[:4] for row in audit_rows] == [("a.csv", True, 100, 0)]


def test_later_batches_do_not_rescan_stored_complaints(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    first_batch, second_batch = made_up.split(
        "complaint_updates", tables["complaint_updates"], 2
    )
    data_dir = made_up.write_tables(
        tmp_path / "in",
        {"complaints": tables["complaints"], "complaint_updates": first_batch},
    )
    streams.stream_complaint_counts(spark, data_dir, str(tmp_path / "out"))
    made_up.write_parquet_file(data_dir, "complaint_updates", second_batch, 1)
    expected = run_sql(data_dir, streams.STREAM_COMPLAINT_COUNTS_SQL).to_pylist()
    for path in [
        *tmp_path.glob("in/complaints.parquet/*"),
        *tmp_path.glob(f"out/{COUNTED_VERSIONS_TABLE}.parquet/part*"),
    ]:
        # Corrupt the file so that any scan of it fails.
        path.write_bytes(b"unreadable")
    counts_df = streams.stream_complaint_counts(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(counts_df.collect(), [row.values() for row in expected])


def test_state_changelog_size_scales_with_batch_updates(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    data_dir = made_up.write_tables(
        tmp_path / "in", {"complaints": tables["complaints"], "complaint_updates": []}
    )
    changelog_sizes = []
    for part, updates in enumerate([[], tables["complaint_updates"][:10]], start=1):
        made_up.write_parquet_file(data_dir, "complaint_updates", updates, part)
        streams.stream_complaint_counts(spark, data_dir, str(tmp_path / "out"))
        changelog_sizes.append(
            sum(path.stat().st_size for path in (tmp_path / "out").rglob("*.changelog"))
        )
    assert 0 < changelog_sizes[1] - changelog_sizes[0] < changelog_sizes[0] / 20


@pytest.mark.parametrize("appended", [False, True], ids=["before", "after"])
def test_retry_is_idempotent_after_failure_around_counted_versions_append(
    spark, tmp_path, monkeypatch, appended
):
    tables = made_up.make_edge_case_tables()
    original_write = DataFrameWriter.parquet
    data_dir = made_up.write_tables(
        tmp_path / "in", {"complaints": tables["complaints"]}
    )
    for part, updates in enumerate(
        made_up.split("complaint_updates", tables["complaint_updates"], 3)
    ):
        made_up.write_parquet_file(data_dir, "complaint_updates", updates, part)
    session = new_session(spark, {"spark.sql.shuffle.partitions": "2"})

    def run_stream():
        return streams.stream_complaint_counts(
            session, data_dir, str(tmp_path / "out"), files_per_batch=1
        )

    def fail_on_append(writer, path, mode=None, **options):
        if appended or mode != "append":
            original_write(writer, path, mode, **options)
        if mode == "append":
            raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(DataFrameWriter, "parquet", fail_on_append)
        run_stream()
    assert_matches_sql(run_stream(), data_dir, streams.STREAM_COMPLAINT_COUNTS_SQL)


def test_state_partition_count_is_fixed_at_first_start(spark, tmp_path):
    sessions = (
        new_session(spark, {"spark.sql.shuffle.partitions": count})
        for count in ("500", "7")
    )
    assert [
        get_state_partition_count(Lake(session, str(tmp_path)), "alerts")
        for session in sessions
    ] == [500, 500]
