import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyhouse.detection import classifiers, features, unsupervised
from tallyhouse.plans import models
from tallyhouse.schemas import OUTFLOW_TYPES
from tallyhouse.sources.inputs import read_table
from tallyhouse.warehouse.transform import prepare_for_analysis
from tests import made_up
from tests.compare import assert_same_rows, read_report, read_valid_payments


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def f1(predictions, labels):
    return 2 * (predictions & labels).sum() / (predictions.sum() + labels.sum())


def test_logistic_weights_match_newtons_method_on_unaggregated_payments(case):
    payments = read_valid_payments(case.data_dir)
    design_matrix = pd.DataFrame(
        {
            "intercept": 1.0,
            "log_amount": payments.log_amount,
            "is_transfer": payments.type == "TRANSFER",
            "is_cash_out": payments.type == "CASH_OUT",
            "sender_zero": payments.new_balance_org == 0,
            "receiver_zero": payments.new_balance_dest == 0,
            "consistent": payments.drain.abs() <= 1,
        }
    )
    x = design_matrix.to_numpy(float)
    y = payments.fraud.to_numpy(float)
    weights = np.zeros(7)
    penalty = np.diag([0] + [1e-4] * 6)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(y) + penalty, gradient)
    assert dict(models.fraud_logistic_weights(*case).collect()) == pytest.approx(
        dict(zip(design_matrix, weights)), rel=1e-3
    )


def test_scoring_model_converges(spark, sample_dir):
    training_data = features.aggregate_training_data(
        prepare_for_analysis(read_table(spark, sample_dir, "payments")),
        features.ALL_SIGNALS,
    )
    summary = (
        classifiers.MODEL_FAMILIES["logistic_regression"](weightCol="payments")
        .fit(training_data.frame)
        .summary
    )
    assert (
        summary.totalIterations
        < classifiers.MODEL_FAMILIES["logistic_regression"]().getMaxIter()
    )
    assert summary.objectiveHistory[-1] == pytest.approx(
        summary.objectiveHistory[-2], rel=1e-5
    )


def test_classifier_detects_fraud_in_holdout_period(spark, sample_dir, tmp_path):
    scores = models.fraud_classifier_scores(spark, sample_dir, str(tmp_path)).toPandas()
    holdout = read_valid_payments(sample_dir).query("sim_day > 18")
    assert sorted(scores.payment_id) == sorted(holdout.payment_id)
    scored = holdout.merge(scores, on="payment_id")
    assert scored.score.between(0, 1).all()
    assert (
        scored[scored.predicted_fraud].score.min()
        > scored[~scored.predicted_fraud].score.max()
    )
    assert area_under_roc(scored.score, scored.fraud) > 0.95
    (metrics,) = read_report(tmp_path, "fraud_scorer_quality")
    assert float(metrics["f1"]) == pytest.approx(
        f1(scored.predicted_fraud, scored.fraud)
    )
    assert float(metrics["f1"]) > 0.6


def test_holdout_labels_and_source_fraud_flag_do_not_leak_into_classifier(
    spark, odd_dir, tmp_path
):
    flipped_columns = {
        "is_fraud": F.expr("if(step > 432, int(is_fraud = 0), is_fraud)"),
        "is_flagged_fraud": F.expr("1 - is_flagged_fraud"),
    }
    read_table(spark, odd_dir, "payments").withColumns(flipped_columns).write.parquet(
        str(tmp_path / "payments.parquet")
    )
    original, changed = (
        models.fraud_classifier_scores(spark, str(data_dir)).collect()
        for data_dir in (odd_dir, tmp_path)
    )
    assert_same_rows(changed, original, tolerance=1e-6)


def test_single_class_training_data_yields_zero_scores_and_no_weights(spark, tmp_path):
    rows = [
        made_up.make_payment(1),
        made_up.make_payment(2, step=500, is_fraud=1),
        made_up.make_payment(3, step=500, amount=1.0),
    ]
    data_dir = made_up.write_tables(tmp_path, {"payments": rows})
    assert_same_rows(
        models.fraud_classifier_scores(spark, data_dir).collect(),
        [(2, 0.0, False), (3, 0.0, False)],
    )
    assert classifiers.fit_logistic_weights(
        made_up.make_analysis_df(spark, rows[:1])
    ).isEmpty()


def test_model_selection_validates_on_later_days_and_saves_best_model(
    spark, sample_dir, tmp_path
):
    ranking = models.fraud_model_selection(spark, sample_dir, str(tmp_path)).toPandas()
    (best,) = ranking[ranking.is_selected].itertuples()
    assert set(ranking.family) == set(classifiers.MODEL_FAMILIES)
    assert best.f1 == ranking.f1.max() > 0.6
    assert set(ranking.tp + ranking.fn) == {
        read_valid_payments(sample_dir).query("sim_day > 8").fraud.sum()
    }
    payments_df = features.with_signals(
        prepare_for_analysis(read_table(spark, sample_dir, "payments"))
    )
    features_df = payments_df.withColumn(
        "features", features.feature_vector(features.ALL_SIGNALS)
    )
    best_model = PipelineModel.load(f"{tmp_path}/models/selected")
    predictions = (
        best_model.transform(features_df).select("prediction", "is_fraud").toPandas()
    )
    assert f1(predictions.prediction == 1, predictions.is_fraud) > 0.6


def test_anomaly_scores_rank_fraud_high_without_labels(spark, sample_dir):
    payments_df = prepare_for_analysis(read_table(spark, sample_dir, "payments"))
    unlabelled_df = payments_df.drop(
        "is_fraud", "is_flagged_fraud", "step", "sim_day", "name_orig", "name_dest"
    )
    scored = read_valid_payments(sample_dir).merge(
        unsupervised.compute_anomaly_scores(unlabelled_df).toPandas(), on="payment_id"
    )
    assert area_under_roc(scored.anomaly_score, scored.fraud) > 0.9


def test_anomaly_scores_are_finite_and_equal_for_identical_inputs(case):
    scores = models.payment_anomaly_scores(*case).toPandas()
    scored = read_valid_payments(case.data_dir).merge(
        scores, on="payment_id", how="outer", validate="1:1"
    )
    input_columns = [
        "type",
        "amount",
        "old_balance_org",
        "new_balance_org",
        "old_balance_dest",
        "new_balance_dest",
    ]
    assert np.isfinite(scored.anomaly_score).all()
    assert (
        scored.groupby(input_columns, dropna=False).anomaly_score.nunique().max() == 1
    )


def test_sender_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    senders = models.sender_segments(spark, sample_dir, str(tmp_path)).toPandas()
    expected = [
        (
            name,
            float(np.log(len(payments))),
            payments.log_amount.mean(),
            payments.type.isin(OUTFLOW_TYPES).mean(),
        )
        for name, payments in read_valid_payments(sample_dir)[
            ["name_orig", "log_amount", "type"]
        ].groupby("name_orig")
    ]
    assert_same_rows(senders.drop(columns="segment").itertuples(index=False), expected)
    points = senders[list(unsupervised.SENDER_FEATURES)]
    squared_distances = (
        (points.to_numpy()[:, None] - points.groupby(senders.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == senders.segment).mean() > 0.97
    total_sum_of_squares = ((points - points.mean()) ** 2).sum().sum()
    assert (
        squared_distances[np.arange(len(senders)), senders.segment].sum()
        < 0.27 * total_sum_of_squares
    )
    segment_sizes = {
        int(row["segment"]): int(row["senders"])
        for row in read_report(tmp_path, "sender_segments")
    }
    assert segment_sizes == senders.segment.value_counts().to_dict()
    assert set(segment_sizes) == set(range(5))


@pytest.mark.parametrize(
    ("amounts", "segments"), [([5.0, 5.0], [0, 0]), ([900.0, 5.0, 5.0], [1, 0, 0])]
)
def test_fewer_distinct_senders_than_segments(spark, amounts, segments):
    rows = [
        made_up.make_payment(payment_id, name_orig=str(payment_id), amount=amount)
        for payment_id, amount in enumerate(amounts)
    ]
    senders_df = unsupervised.sender_segments(made_up.make_analysis_df(spark, rows))
    assert [row.segment for row in sorted(senders_df.collect())] == segments
