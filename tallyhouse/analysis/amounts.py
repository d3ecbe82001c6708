"""Payment amount distributions and log-normal goodness of fit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import stats
from tallyhouse.functions.calendar import LAST_HIGH_VOLUME_DAY, up_to_day
from tallyhouse.operators import distributions
from tallyhouse.operators.correlation import correlate_rows
from tallyhouse.operators.ordering import running_sums
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.schemas import OUTFLOW_TYPES

PLOT_SAMPLE_SIZE = 150_000
PLOT_SAMPLE_SEED = 42
OUTLIER_DEVIATIONS = 3

TYPE_GROUP_KEYS = ["type_name"]


def get_log_amounts(
    payments: DataFrame, payment_types: Sequence[str] = OUTFLOW_TYPES
) -> DataFrame:
    """Return log amounts for the given payment types, by default those in which fraud occurs."""
    return payments.filter(F.col("type_name").isin(*payment_types)).select(
        "payment_id", "type_name", "log_amount"
    )


def compute_log_amount_moments(payments: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, skewness and range of :func:`get_log_amounts` per type."""
    return distributions.moments(
        get_log_amounts(payments), "log_amount", TYPE_GROUP_KEYS
    )


def fit_normal_distribution(payments: DataFrame) -> DataFrame:
    """Return a normal density curve fitted to each type's log amounts, along with their skewness."""
    return distributions.normal_curve(compute_log_amount_moments(payments)).selectExpr(
        "type_name",
        "point_no",
        "n",
        "mean AS mean_log",
        "sd AS sd_log",
        "skew AS skew_log",
        "x",
        "density",
    )


def estimate_kernel_density(payments: DataFrame) -> DataFrame:
    """Estimate the kernel density of log amounts per type, with a bandwidth based on the plot sample size."""
    return distributions.kernel_density(
        get_log_amounts(payments), "log_amount", TYPE_GROUP_KEYS, PLOT_SAMPLE_SIZE
    )


def sample_for_plot(
    payments: DataFrame, size: int = PLOT_SAMPLE_SIZE, seed: int = PLOT_SAMPLE_SEED
) -> DataFrame:
    """Return a deterministic sample of ``size`` log amounts per type."""
    return sample_per_group(
        get_log_amounts(payments), TYPE_GROUP_KEYS, "payment_id", size, seed
    )


def compute_normality_diagnostics(payments: DataFrame) -> DataFrame:
    """Measure the tail weight of log amounts per type. A normal distribution has 0.135% of values above z = 3."""
    scored = distributions.with_z_score(
        payments.select("type_name", "log_amount"),
        payments,
        "log_amount",
        TYPE_GROUP_KEYS,
    )
    z_score = F.col("z_score")
    tail_stats = scored.groupBy("type_name").agg(
        stats.sample_excess_kurtosis("log_amount").alias("excess_kurtosis"),
        stats.percent_where(
            z_score > OUTLIER_DEVIATIONS, among=z_score.isNotNull()
        ).alias("pct_above_z3"),
    )
    tail_quantiles = exact_quantiles(
        payments, "log_amount", {"p999": 0.999}, TYPE_GROUP_KEYS
    )
    return tail_stats.join(tail_quantiles, TYPE_GROUP_KEYS).select(
        "type_name", "n", "excess_kurtosis", "pct_above_z3", "p999"
    )


def compute_daily_quantiles(payments: DataFrame) -> DataFrame:
    """Compute the exact median and tail percentiles of amounts per day and type."""
    probabilities = {"median_amount": 0.5, "p95_amount": 0.95, "p999_amount": 0.999}
    quantiles = exact_quantiles(
        payments, "amount", probabilities, ["sim_day", "type_name"]
    )
    return quantiles.withColumnRenamed("n", "transaction_count")


def compute_period_drift(
    payments: DataFrame, last_early_day: int = LAST_HIGH_VOLUME_DAY
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between early- and late-period amounts per type."""
    is_early = up_to_day(last_early_day)
    count_exprs = {"early": F.count_if(is_early), "late": F.count_if(~is_early)}
    cumulative_counts = running_sums(payments, "amount", count_exprs, TYPE_GROUP_KEYS)
    return cumulative_counts.groupBy("type_name").agg(
        F.max("early").alias("early_count"),
        F.max("late").alias("late_count"),
        F.expr(
            "max(abs(try_divide(early, early_total) - try_divide(late, late_total))) AS max_cdf_gap"
        ),
    )


def compute_sigma_clipped_thresholds(
    payments: DataFrame, num_stddevs: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute an amount threshold per type after removing log-amount outliers by iterative sigma clipping."""
    return distributions.sigma_clipped_moments(
        payments, "log_amount", TYPE_GROUP_KEYS, num_stddevs
    ).select(
        "type_name",
        F.col("passes").alias("rounds"),
        F.col("n").alias("kept_count"),
        F.col("mean").alias("mean_log"),
        F.col("sd").alias("sd_log"),
        F.expm1(F.col("mean") + F.col("sd") * num_stddevs).alias("amount_limit"),
    )


def compute_balance_correlations(payments: DataFrame) -> DataFrame:
    """Correlate the payment amount with the sender's opening balance for each type."""
    pairs = payments.selectExpr("type_name", "old_balance_org AS x", "amount AS y")
    return correlate_rows(pairs, TYPE_GROUP_KEYS).drop("pearson_p", "spearman_p")
