"""Jobs that fit models to the valid payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detection import classifiers, unsupervised
from tallyhouse.functions.calendar import LAST_HIGH_VOLUME_DAY, up_to_day
from tallyhouse.plans._folders import open_output_lake, valid_payments


def fraud_classifier_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_training_day: int = LAST_HIGH_VOLUME_DAY,
) -> DataFrame:
    """Train and save a fraud model on the early high-volume days, score later payments, and write its metrics."""
    lake = open_output_lake(spark, data_dir, out_dir)
    payments = valid_payments(spark, data_dir)
    is_training = up_to_day(last_training_day)
    model = classifiers.train_scorer(payments.filter(is_training), lake)
    predictions = classifiers.score_payments(payments.filter(~is_training), model)
    scored = lake.replace(
        "fraud_scores",
        predictions.select("payment_id", "score", "predicted_fraud", "is_fraud"),
    )
    lake.write_report(
        "fraud_scorer_quality", classifiers.evaluate_predictions(scored), ["f1"]
    )
    return scored.drop("is_fraud")


def fraud_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on amount, type and ledger features, and return the feature weights."""
    return classifiers.fit_logistic_weights(valid_payments(spark, data_dir))


def fraud_model_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Compare model families, class weights and thresholds on later days, and save the one with the best F1."""
    lake = open_output_lake(spark, data_dir, out_dir)
    ranking = classifiers.select_model(valid_payments(spark, data_dir), lake, folds)
    return lake.write_report("model_selection", ranking, ["place"])


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment to detect unlabeled fraud."""
    return unsupervised.compute_anomaly_scores(valid_payments(spark, data_dir))


def sender_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster senders by activity, typical amount and outflow share, and write each segment's profile."""
    senders = unsupervised.sender_segments(
        valid_payments(spark, data_dir, with_names=True), segments
    )
    lake = open_output_lake(spark, data_dir, out_dir)
    lake.write_report(
        "sender_segments", unsupervised.profile_segments(senders), ["segment"]
    )
    return senders
