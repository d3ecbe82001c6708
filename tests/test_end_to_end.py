import logging
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.analysis.fraud import SUMMARY_SECTIONS
from tallyhouse.plans import complaints, end_to_end, fraud, ingest, quality, warehouse
from tallyhouse.plans.catalog import JOBS
from tests import made_up
from tests.compare import assert_matches_sql, read_report
from tests.stopping import stops_while_writing


def test_run_resumes_after_last_completed_stage_unless_input_changes(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    first_batch, second_batch = made_up.split(
        "payment_csv", made_up.make_edge_case_tables()["payment_csv"], 2
    )
    data_dir = made_up.write_tables(tmp_path / "in", {"payment_csv": first_batch})
    out_dir = str(tmp_path / "out")

    def run_and_count_skipped():
        caplog.clear()
        rates = end_to_end.raw_files_to_fraud_rates(spark, data_dir, out_dir)
        assert_matches_sql(rates, data_dir, end_to_end.RAW_FILES_TO_FRAUD_RATES_SQL)
        return caplog.text.count("already finished")

    with stops_while_writing("fact_transactions"):
        run_and_count_skipped()
    assert run_and_count_skipped() == 2
    assert run_and_count_skipped() == 4
    made_up.write_parquet_file(data_dir, "payment_csv", second_batch, 1)
    assert run_and_count_skipped() == 0
    rates = [float(row["fraud_rate"]) for row in read_report(out_dir, "fraud_rates")]
    assert rates == sorted(rates, reverse=True)


def test_jobs_can_be_chained_through_output_directories(spark, odd_dir, tmp_path):
    staging_dir = str(tmp_path / "ingested")
    warehouse_dir = str(tmp_path / "loaded")
    ingest.ingest_all_sources(spark, odd_dir, staging_dir)
    assert_matches_sql(
        warehouse.load_warehouse(spark, staging_dir, warehouse_dir),
        odd_dir,
        end_to_end.FULL_REFRESH_SQL,
    )

    made_up.write_parquet_file(
        warehouse_dir,
        "payments",
        [made_up.make_payment(1, step=9999, type="NEW", name_dest="new")],
        0,
    )
    assert (
        warehouse.fact_incremental_append(
            spark, warehouse_dir, str(tmp_path / "extended")
        ).count()
        == 1
    )
    quality.quality_gate(spark, str(tmp_path / "extended"), enforce=True)
    latest = (
        warehouse.star_join(spark, str(tmp_path / "extended"))
        .orderBy("transaction_id", ascending=False)
        .first()
    )
    assert (
        latest.step,
        latest.type_name,
        latest.sender_name,
        latest.receiver_name,
    ) == (9999, "NEW", "C1", "new")


def test_full_refresh_writes_all_reports(spark, sample_dir, tmp_path):
    assert (
        cli.main(["full_refresh", sample_dir, "--out-dir", str(tmp_path), "--reload"])
        == 0
    )
    assert {
        path.parent.name for path in (tmp_path / "analysis" / "reports").glob("*/*.csv")
    } == {
        *(
            "daily_volume",
            "daily_fraud",
            "daily_mean_amount",
            "amount_distribution",
            "balance_drain",
            "fraud_summary",
        ),
        *(
            "macro_correlations",
            "macro_series",
            "monthly_complaints",
            "complaint_top_issues",
            "complaint_spikes",
        ),
        *("amount_density", "z_score_boxes"),
    }
    days = [
        int(row["sim_day"])
        for row in read_report(tmp_path / "analysis", "daily_volume")
    ]
    assert days == sorted(days)


@pytest.mark.parametrize(
    ("name", "column", "options"),
    [
        *(
            (name, "sim_day", {})
            for name in ("daily_volume", "daily_fraud", "daily_mean_amount")
        ),
        ("amount_statistics", "group_name", {}),
        ("z_score_box_stats", "type_name", {}),
        ("conditional_fraud_probability", "cutoff", {}),
        ("monthly_complaints", "month", {}),
        ("running_transfer_total", "step", {"in_order": True}),
    ],
)
def test_report_results_are_sorted_with_nulls_last(
    spark, sample_dir, name, column, options
):
    values = [row[column] for row in JOBS[name](spark, sample_dir, **options).collect()]
    assert values == sorted(values, key=lambda value: (value is None, value))


def test_fraud_summary_is_written_in_display_order(spark, sample_dir, tmp_path):
    fraud.fraud_summary_report(spark, sample_dir, str(tmp_path))
    rows = read_report(tmp_path, "fraud_summary")
    sections = [row["section"] for row in rows]
    rates = [float(row["value"]) for row in rows if row["section"] == "fraud_by_type"]
    assert list(rows[0]) == ["section", "metric", "value"]
    assert sections == sorted(sections, key=SUMMARY_SECTIONS.index)
    assert rates == sorted(rates, reverse=True)


def test_report_text_round_trips_through_csv(spark, tmp_path):
    issues = ["Fees, other", 'The "rate"', " Padded ", "Back\\slash", "Line\nbreak"]
    rows = [
        {"complaint_id": 10 * rank + offset, "product": "Credit card", "issue": issue}
        for rank, issue in enumerate(issues)
        for offset in range(9 - rank)
    ]
    data_dir = made_up.write_tables(tmp_path / "in", {"complaints": rows})
    complaints.complaint_top_issues_report(spark, data_dir, str(tmp_path / "out"))
    assert [
        row["issue"] for row in read_report(tmp_path / "out", "complaint_top_issues")
    ] == issues


def test_cli_passes_options_and_saves_result(spark, odd_dir, tmp_path):
    assert (
        cli.main(
            [
                "frequent_senders",
                odd_dir,
                "--more-than",
                "1000",
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert [
        row.name_orig for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ] == ["C1"]


def test_cli_exits_nonzero_when_quality_check_fails(spark, odd_dir, capsys):
    assert cli.main(["quality_gate", odd_dir, "--enforce"]) == 1
    assert "duplicate_ids" in capsys.readouterr().err


def test_cli_help_and_docs_list_all_jobs():
    docs_path = Path(__file__).parents[1] / "docs" / "jobs.md"
    assert set(JOBS) <= set(docs_path.read_text().split("`"))
    assert set(JOBS) <= set(cli.build_parser().format_help().split())
