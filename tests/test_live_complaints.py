"""Tests for appending complaint exports and applying updates to a live warehouse. All complaints are synthetic."""

from datetime import date, datetime

import pytest

from tallyhouse.errors import (
    DataQualityError,
    QualityGateError,
    IngestionError,
    OutputError,
    RowCountMismatchError,
    WarehouseError,
)
from tallyhouse.ingest.complaints import REQUIRED_HEADER
from tallyhouse.plans import complaints, maintenance, service, warehouse
from tallyhouse.schemas import COMPLAINT_UPDATES, COMPLAINTS, PAYMENTS
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import live_complaints, load, retention
from tallyhouse.warehouse.stored import Warehouse
from tests import made_up
from tests.compare import assert_matches_sql
from tests.conftest import new_session
from tests.stopping import stops_while_writing


def make_complaint(complaint_id, month=1, product="Credit card", resolution="Open"):
    return (
        complaint_id,
        month and date(2020, month, 5),
        product,
        "Basic",
        "Line\nbreak",
        "Acme",
        "XA",
        resolution,
    )


def update(day, *args, **kwargs):
    return (day, datetime(2025, 1, day), *make_complaint(*args, **kwargs))


def apply(lake, *updates):
    return live_complaints.apply_updates(
        lake, made_up.frame(lake.spark, updates, COMPLAINT_UPDATES)
    )


def append_complaint_file(
    lake, delivery_dir, rows, header=REQUIRED_HEADER, strict=False
):
    """Append a single CSV file to the warehouse, using the same file name for every delivery."""
    records = made_up.records("export.csv", map(made_up.csv_line, [header, *rows]))
    made_up.write_csv_files(delivery_dir / "complaint_csv", records)
    maintenance.append_complaints(lake.spark, str(delivery_dir), lake.root, strict)
    return Warehouse.open(lake)


def read_resolutions(lake):
    return sorted(
        Warehouse.open(lake)
        .table("complaints")
        .select("complaint_id", "resolution")
        .collect()
    )


def get_months_by_load(live):
    return {(part.load_no, part.month) for part in live.parts("complaints")}


@pytest.fixture
def lake(spark, tmp_path):
    """Return a lake whose warehouse has one open complaint in each of three months."""
    lake = Lake.at(new_session(spark), str(tmp_path / "warehouse"))
    complaints_df = made_up.frame(
        lake.spark, [make_complaint(i, month=i) for i in (1, 2, 3)], COMPLAINTS
    )
    load.load(
        lake,
        made_up.frame(lake.spark, [made_up.make_payment(1)], PAYMENTS),
        complaints_df,
    )
    return lake


def test_out_of_order_updates_resolve_to_latest_versions(
    large_data_spark, odd_dir, folder
):
    spark = large_data_spark
    updates = made_up.make_edge_case_tables()["complaint_updates"]
    warehouse.load_warehouse(spark, odd_dir, folder("warehouse"))
    for name, batch in {"late": updates[250:], "early": updates[:300]}.items():
        maintenance.update_complaints(
            spark, folder(name, complaint_updates=batch), folder("warehouse")
        )
    current_df = service.update_live_complaints(spark, odd_dir, folder("warehouse"))
    assert_matches_sql(current_df, odd_dir, service.UPDATE_LIVE_COMPLAINTS_SQL)
    assert Warehouse.open(Lake(spark, folder("warehouse"))).version.load_no == 3


def test_updates_rewrite_only_affected_partitions_and_are_visible_to_all_readers(lake):
    maintenance.register_catalog(lake.spark, lake.root, "updated")
    assert get_months_by_load(apply(lake, update(1, 4, month=None))) == {
        (1, None),
        (2, 0),
    }
    after_partitioning = apply(lake, update(2, 1, resolution="Closed"))
    assert get_months_by_load(after_partitioning) == {
        (2, 0),
        (3, 202001),
        (3, 202002),
        (3, 202003),
    }
    after_move = apply(
        lake,
        update(3, 2, month=3, resolution="Moved"),
        update(4, 4, product="Mortgage"),
    )
    assert get_months_by_load(after_move) == {(3, 202001), (3, 202003), (4, 202003)}

    removed = [
        path.rpartition("/")[2]
        for expiry in retention.expire(lake, keep_earlier=0)
        for path in expiry.removed
    ]
    assert sorted(removed) == [
        "complaints.parquet",
        "complaints.parquet",
        "month=202002",
    ]
    assert read_resolutions(lake) == [(1, "Closed"), (2, "Moved"), (3, "Open")]
    reader = new_session(lake.spark)
    for view_df in (
        lake.spark.table("v_monthly_complaints"),
        reader.table("updated.v_monthly_complaints"),
    ):
        assert sorted(view_df.select("month", "complaint_count").collect()) == [
            (1, 1),
            (3, 2),
        ]
    assert [
        row.complaint_count
        for row in complaints.monthly_complaints(lake.spark, lake.root).collect()
    ] == [1, 2]

    maintenance.compact_warehouse(lake.spark, lake.root)
    assert apply(lake, update(1, 4), update(2, 2)).version.load_no == 5


def test_overlapping_exports_are_deduplicated(lake, tmp_path):
    apply(lake, update(1, 3, product="Mortgage"))
    export = [
        make_complaint(1),
        make_complaint(2, resolution="Other"),
        make_complaint(3, 3),
        *[make_complaint(4)] * 2,
        make_complaint("four"),
    ]
    initial = append_complaint_file(lake, tmp_path / "monday", export)
    assert read_resolutions(lake) == [(1, "Open"), (2, "Open"), (4, "Open")]
    rejected_df = initial.table(live_complaints.REJECTED_COMPLAINTS).select(
        "record_no", "reject_reason"
    )
    assert sorted(rejected_df.collect()) == [
        (3, "conflicting_id"),
        (7, "unreadable_id"),
    ]

    assert (
        append_complaint_file(lake, tmp_path / "tuesday", export).version
        == initial.version
    )
    appended = append_complaint_file(
        lake, tmp_path / "wednesday", [*export, make_complaint(5, month=7)]
    )
    assert get_months_by_load(appended) == get_months_by_load(initial) | {(4, 202007)}
    assert [complaint_id for complaint_id, _ in read_resolutions(lake)] == [1, 2, 4, 5]


def test_interrupted_or_failed_changes_are_not_published(
    lake, odd_dir, tmp_path, monkeypatch
):
    initial_resolutions = read_resolutions(lake)
    updates = [update(1, i, resolution="Closed") for i in (1, 2)]
    with stops_while_writing("complaints"):
        apply(lake, *updates)
    original_write = live_complaints._write_months
    for error_type, corrupt in {
        RowCountMismatchError: lambda df: df.filter("complaint_id <> 3"),
        QualityGateError: lambda df: df.replace(2, 1, "complaint_id"),
    }.items():

        def write_corrupted(draft, rows, instead_of, corrupt=corrupt):
            original_write(draft, corrupt(rows), instead_of)

        with monkeypatch.context() as patcher, pytest.raises(error_type):
            patcher.setattr(live_complaints, "_write_months", write_corrupted)
            apply(lake, *updates)
    with pytest.raises(DataQualityError, match="no complaint_id"):
        apply(lake, *updates, update(1, None))
    with pytest.raises(IngestionError, match="lacks the column"):
        append_complaint_file(
            lake, tmp_path / "narrow", [], REQUIRED_HEADER[1:], strict=True
        )
    with pytest.raises(OutputError, match="use update_complaints"):
        warehouse.complaints_upsert(lake.spark, odd_dir, lake.root)
    assert read_resolutions(lake) == initial_resolutions

    apply(lake, *updates)
    assert read_resolutions(lake) == [(1, "Closed"), (2, "Closed"), (3, "Open")]
    apply(lake, *(update(2, i, product=None) for i in (1, 2, 3)))
    assert complaints.monthly_complaints(lake.spark, lake.root).isEmpty()


@pytest.mark.parametrize(
    "command", [maintenance.append_complaints, maintenance.update_complaints]
)
def test_complaint_commands_require_existing_warehouse(spark, odd_dir, folder, command):
    with pytest.raises(WarehouseError, match="no finished load"):
        command(spark, odd_dir, folder("new"))
