"""Tests for how a complaint export is stored when appended to the warehouse."""

from collections import Counter

from tallyhouse.plans import service
from tallyhouse.schemas import COMPLAINTS
from tallyhouse.warehouse.complaints import deduplicate_complaints
from tests import made_up
from tests.compare import assert_matches_sql
from tests.shuffles import shuffles_while_writing
from tests.test_compression import get_compression_codecs
from tests.test_live_complaints import make_complaint


def test_initial_load_and_appended_complaints_use_zstd(spark, odd_dir, folder):
    complaints = service.append_live_complaints(spark, odd_dir, folder("warehouse"))
    assert_matches_sql(complaints, odd_dir, service.APPEND_LIVE_COMPLAINTS_SQL)
    assert get_compression_codecs(folder("warehouse")) == {"ZSTD"}


def test_full_rows_are_shuffled_only_for_duplicate_complaint_ids(spark, folder):
    # These complaints are synthetic.
    staged = [make_complaint(complaint_id) for complaint_id in (*range(500), 7, 7, 499)]
    data_dir = folder(
        "input", payments=[made_up.make_payment(1)], complaints=staged, complaint_csv=[]
    )
    with shuffles_while_writing("complaints") as shuffle_metrics:
        stored = service.append_live_complaints(spark, data_dir, folder("warehouse"))
    assert (
        sum(
            num_records
            for columns, num_records in shuffle_metrics
            if "company" in columns
        )
        == 2
    )
    assert sorted(stored.collect()) == staged[:500]


def test_deduplication_removes_only_exact_duplicates(any_spark):
    # These complaints are synthetic.
    rows = [make_complaint(complaint_id) for complaint_id in (1, 2, 2, 3, None, None)]
    rows += [
        make_complaint(complaint_id, month=None, resolution="Closed")
        for complaint_id in (3, 3, None)
    ]
    assert Counter(
        deduplicate_complaints(made_up.frame(any_spark, rows, COMPLAINTS)).collect()
    ) == Counter(set(rows))
