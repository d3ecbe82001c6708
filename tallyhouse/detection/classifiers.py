"""Supervised fraud models: interpretable coefficients, scoring and time-series model selection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import product

from pyspark.ml import PipelineModel, Predictor, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.detection.features import (
    ALL_SIGNALS,
    BASIC_SIGNALS,
    aggregate_training_data,
    with_signals,
)
from tallyhouse.functions import stats
from tallyhouse.functions.reshape import create_literal_df, explode_range
from tallyhouse.operators.materialize import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake

# Spark's regularisation term is 0.5 * L2_PENALTY * the sum of squared coefficients.
L2_PENALTY = 1e-4
# Safety limit only; training converges in far fewer iterations.
MAX_ITERATIONS = 1000
THRESHOLD_STEPS = 100
DEFAULT_SCORE = 0.0

MODEL_FAMILIES: dict[str, Callable[..., Predictor]] = {
    "logistic_regression": partial(
        LogisticRegression, regParam=L2_PENALTY, maxIter=MAX_ITERATIONS
    ),
    "decision_tree": partial(DecisionTreeClassifier, maxDepth=5, maxBins=64, seed=0),
}
FRAUD_WEIGHTS = (1.0, 10.0)


def fit_logistic_weights(payments: DataFrame) -> DataFrame:
    """Fit an L2-regularised logistic regression and return its coefficients, or no rows if a class is missing."""
    spark = payments.sparkSession
    training = aggregate_training_data(payments, BASIC_SIGNALS)
    if not training.metrics["has_both_classes"]:
        return spark.range(0).selectExpr(
            "string(NULL) AS term", "double(NULL) AS weight"
        )
    model = LogisticRegression(
        weightCol="payments",
        regParam=L2_PENALTY,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-12,
    ).fit(training.frame)
    terms = ("intercept", "log_amount", *BASIC_SIGNALS)
    weights = (model.intercept, *model.coefficients.toArray().tolist())
    return create_literal_df(
        spark, ["term", "weight"], zip(terms, weights, strict=True)
    )


def train_scorer(payments: DataFrame, lake: Lake) -> LogisticRegressionModel | None:
    """Fit a model, tune its threshold to maximise training F1, save it and return the reloaded model.

    Returns None if either class is missing from the payments.
    """
    training = aggregate_training_data(payments, ALL_SIGNALS)
    if not training.metrics["has_both_classes"]:
        return None
    model = MODEL_FAMILIES["logistic_regression"](weightCol="payments").fit(
        training.frame
    )
    best = (
        _compute_metrics_by_threshold(_with_score(training.frame, model))
        .orderBy(F.desc("f1"), "threshold")
        .first()
    )
    return lake.save_model("fraud_scorer", model.setThreshold(best.threshold))


def score_payments(
    payments: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``score`` and ``predicted_fraud``. Without a model, use ``DEFAULT_SCORE`` and flag no payments."""
    if model is None:
        return payments.withColumns(
            {"score": F.lit(DEFAULT_SCORE), "predicted_fraud": F.lit(False)}
        )
    scored = _with_score(with_signals(payments), model)
    return scored.select(
        *payments.columns,
        "score",
        (F.col("score") >= model.getThreshold()).alias("predicted_fraud"),
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for the output of :func:`score_payments`."""
    return _compute_metrics(
        scored.selectExpr(
            "predicted_fraud", "double(is_fraud) AS label", "1L AS payments"
        )
    )


def select_model(payments: DataFrame, lake: Lake, folds: int = 3) -> DataFrame:
    """Rank combinations of model family, fraud weight and threshold by expanding-window cross-validation F1.

    The days are split into ``folds + 1`` consecutive periods. Each period after the first is scored by
    a model trained on all earlier periods, and confusion counts are summed across folds. The best
    candidate is marked ``is_selected``, refitted on all days and saved with its threshold as a
    ``PipelineModel``. Returns no rows if no fold has both classes in its training data.
    """
    first_day, last_day = payments.agg(F.min("sim_day"), F.max("sim_day")).first()
    period = F.floor(
        (F.col("sim_day") - F.lit(first_day))
        * (folds + 1)
        / (F.lit(last_day) - F.lit(first_day) + 1)
    )
    binned = aggregate_training_data(
        payments, ALL_SIGNALS, period.alias("period")
    ).frame
    first_periods = list(
        binned.selectExpr(
            *(f"min(if(label = {label}, period, NULL))" for label in (0, 1))
        ).first()
    )
    validation_periods = (
        [] if None in first_periods else range(max(first_periods) + 1, folds + 1)
    )

    def fit_model(training: DataFrame, family: str, fraud_weight: float) -> Transformer:
        weight = F.col("payments") * F.when(
            F.col("label") == 1, fraud_weight
        ).otherwise(1.0)
        return MODEL_FAMILIES[family](weightCol="weight").fit(
            training.withColumn("weight", weight)
        )

    def score_fold(
        family: str, fraud_weight: float, validation_period: int
    ) -> DataFrame:
        model = fit_model(
            binned.filter(F.col("period") < validation_period), family, fraud_weight
        )
        return _with_score(
            binned.filter(F.col("period") == validation_period), model
        ).select(
            F.lit(family).alias("family"),
            F.lit(fraud_weight).alias("fraud_weight"),
            "score",
            "label",
            "payments",
        )

    trials = (
        partial(score_fold, *params)
        for params in product(MODEL_FAMILIES, FRAUD_WEIGHTS, validation_periods)
    )
    empty = binned.filter("false").selectExpr(
        "'' AS family", "0D AS fraud_weight", "0D AS score", "label", "payments"
    )
    predictions = reduce(
        DataFrame.unionByName, run_concurrently(payments.sparkSession, *trials), empty
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc("f1"), "family", "fraud_weight", "threshold")
    )
    candidates = _compute_metrics_by_threshold(predictions, ["family", "fraud_weight"])
    ranking = checkpoint(
        candidates.withColumns({"place": rank, "is_selected": rank == 1})
    )
    if best := ranking.filter("is_selected").first():
        model = fit_model(binned, best.family, best.fraud_weight).setThresholds(
            [1 - best.threshold, best.threshold]
        )
        lake.save_model("selected", PipelineModel([model]))
    return ranking


def _with_score(df: DataFrame, model: Transformer) -> DataFrame:
    """Add the fraud probability as ``score``. Logistic regression is inlined as a column expression for speed."""
    if isinstance(model, LogisticRegressionModel):
        weights = zip(
            ("log_amount", *ALL_SIGNALS),
            model.coefficients.toArray().tolist(),
            strict=True,
        )
        margin = sum(
            (F.col(name) * weight for name, weight in weights),
            start=F.lit(model.intercept),
        )
        return df.withColumn("score", 1 / (1 + F.exp(-margin)))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def _compute_metrics_by_threshold(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    predictions = (
        scored.withColumn("step_no", explode_range(1, THRESHOLD_STEPS - 1))
        .withColumn("threshold", F.col("step_no") / THRESHOLD_STEPS)
        .withColumn("predicted_fraud", F.expr("score >= threshold"))
    )
    return _compute_metrics(predictions, [*group_cols, "threshold"])


def _compute_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    outcomes = {
        "tp": "predicted_fraud AND label = 1",
        "fp": "predicted_fraud AND label = 0",
        "fn": "NOT predicted_fraud AND label = 1",
    }
    counts = (
        F.expr(f"coalesce(sum(if({cond}, payments, 0)), 0) AS {name}")
        for name, cond in outcomes.items()
    )
    return (
        predictions.groupBy(*group_cols)
        .agg(*counts)
        .withColumns(stats.classification_scores())
    )
