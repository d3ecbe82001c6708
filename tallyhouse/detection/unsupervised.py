"""Unsupervised models: payment anomaly scoring and sender segmentation."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import stats
from tallyhouse.functions.ledger import LEDGER_TOLERANCE
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import checkpoint, materialize
from tallyhouse.schemas import OUTFLOW_TYPES
from tallyhouse.session import run_concurrently

AMOUNT_BINS_PER_LOG_UNIT = 4

SENDER_FEATURES = ("log_count", "mean_log_amount", "outflow_share")
GRID_CELLS_PER_UNIT = 10
KMEANS_RESTARTS = 3


def compute_anomaly_scores(payments: DataFrame) -> DataFrame:
    """Score each payment by its negative log probability, estimated from all payments.

    The probability is P(type, sender balance change, receiver balance change) * P(amount bin | type).
    Fitting takes one count aggregation and scoring takes one lookup join.
    """
    pattern_cols = ["type_name", "sender_move", "receiver_move"]
    features = payments.select(
        "payment_id",
        "type_name",
        _classify_balance_change("old_balance_org", "new_balance_org").alias(
            "sender_move"
        ),
        _classify_balance_change("old_balance_dest", "new_balance_dest").alias(
            "receiver_move"
        ),
        F.floor(F.col("log_amount") * AMOUNT_BINS_PER_LOG_UNIT).alias("amount_bin"),
    )

    def log_count(*keys: str) -> Column:
        return F.log(F.sum("count").over(Window.partitionBy(*keys)))

    log_expected = (
        log_count(*pattern_cols)
        + log_count("type_name", "amount_bin")
        - log_count("type_name")
    )
    counts = (
        features.groupBy(*pattern_cols, "amount_bin").count().repartition("type_name")
    )
    model = materialize(
        counts.withColumn("log_expected", log_expected), log_total=F.log(F.sum("count"))
    )
    score = F.lit(model.metrics["log_total"]) - F.col("log_expected")
    return lookup(features, model, [*pattern_cols, "amount_bin"]).select(
        "payment_id", score.alias("anomaly_score")
    )


def sender_segments(payments: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each sender's ``SENDER_FEATURES`` and k-means ``segment``, numbered by ascending mean log amount.

    Senders are binned on a fine grid and the cells are clustered, weighted by sender count, so the cost
    of a k-means iteration does not depend on the number of senders.
    """
    senders = checkpoint(
        payments.groupBy("name_orig").agg(
            F.log(F.count("*")).alias("log_count"),
            stats.mean("log_amount").alias("mean_log_amount"),
            F.avg(F.col("type_name").isin(*OUTFLOW_TYPES).cast("double")).alias(
                "outflow_share"
            ),
        )
    )
    features = array_to_vector(F.array(*SENDER_FEATURES)).alias("features")
    binned = materialize(
        senders.groupBy(
            *(F.floor(F.col(name) * GRID_CELLS_PER_UNIT) for name in SENDER_FEATURES)
        )
        .agg(
            F.count("*").alias("senders"),
            *(F.avg(name).alias(name) for name in SENDER_FEATURES),
        )
        .select(features, "senders")
    )
    if not binned.rows:
        return senders.withColumn("segment", F.lit(0))
    # Only the row solver handles fewer distinct points than clusters.
    k_means = partial(
        KMeans, k=num_segments, weightCol="senders", maxIter=100, tol=0.01, solver="row"
    )
    trials = (
        partial(k_means(seed=seed).fit, binned.frame) for seed in range(KMEANS_RESTARTS)
    )
    best_model = min(
        run_concurrently(payments.sparkSession, *trials),
        key=lambda model: model.summary.trainingCost,
    )
    log_amounts = [
        centroid[SENDER_FEATURES.index("mean_log_amount")]
        for centroid in best_model.clusterCenters()
    ]
    cluster_order = sorted(
        range(len(log_amounts)), key=lambda cluster: log_amounts[cluster]
    )
    segment = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(senders.select("*", features)).select(
        *senders.columns, segment.alias("segment")
    )


def profile_segments(segmented: DataFrame) -> DataFrame:
    """Return the sender count and feature means for each segment."""
    means = (F.avg(name).alias(name) for name in SENDER_FEATURES)
    return segmented.groupBy("segment").agg(F.count("*").alias("senders"), *means)


def _classify_balance_change(old_balance_col: str, new_balance_col: str) -> Column:
    old = F.col(old_balance_col)
    new = F.col(new_balance_col)
    amount = F.col("amount")
    is_debited = F.abs(old - new - amount) <= LEDGER_TOLERANCE
    return (
        F.when(old.isNull() | new.isNull(), "missing")
        .when((old == 0) & (new == 0), "untracked")
        .when(is_debited & (new == 0), "debited to zero")
        .when(is_debited, "debited")
        .when(F.abs(new - old - amount) <= LEDGER_TOLERANCE, "credited")
        .when(new == 0, "zeroed")
        .otherwise("unexplained")
    )
