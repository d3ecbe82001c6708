from tallyhouse.detection import patterns
from tallyhouse.plans.detection import SENDER_VELOCITY_SQL
from tallyhouse.sources.inputs import read_table
from tallyhouse.warehouse.transform import prepare_for_analysis
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import make_analysis_df, make_payment


def test_velocity_of_high_volume_senders_matches_reference_sql(case):
    payments_df = prepare_for_analysis(read_table(*case, "payments"))
    assert_matches_sql(
        patterns.compute_sender_velocity(payments_df, busy_from=100),
        case.data_dir,
        SENDER_VELOCITY_SQL,
    )


def test_transfer_matches_first_cash_out_within_a_day(spark):
    transfers = [
        make_payment(step, step=step, is_fraud=1) for step in (25, 26, 50, 51, 76)
    ]
    cash_outs = [
        make_payment(
            payment_id, step=step, type="CASH_OUT", name_orig="C2", is_fraud=is_fraud
        )
        for payment_id, step, is_fraud in [(102, 50, 0), (101, 50, 1), (100, 75, 0)]
    ]
    pairs_df = patterns.match_transfers_to_cash_outs(
        make_analysis_df(spark, transfers + cash_outs)
    ).drop("account", "amount")
    assert_same_rows(
        pairs_df.collect(),
        [(26, 101, 24, True), (50, 101, 0, True), (51, 100, 24, False)],
    )


def test_duplicate_transfers_and_cash_outs_do_not_cause_join_explosion(spark):
    duplicates_df = spark.range(400_000).selectExpr(
        "id AS payment_id",
        "if(id % 2 = 0, 'CASH_OUT', 'TRANSFER') AS type_name",
        "string(id div 1000000) AS name_orig",
        "string(id div 1000000) AS name_dest",
        "double(id div 1000000) AS amount",
        "int(id % 10) AS step",
        "false AS is_fraud",
    )
    match_counts_df = (
        patterns.match_transfers_to_cash_outs(duplicates_df)
        .groupBy("cash_out_id")
        .count()
    )
    assert dict(match_counts_df.collect()) == {
        2: 40_000,
        4: 40_000,
        6: 40_000,
        8: 40_000,
    }
