"""Statistics for distribution charts: moments, densities, histograms, box plots and sigma-clipped moments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import stats
from tallyhouse.functions.reshape import explode_range
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize, store
from tallyhouse.operators.quantiles import exact_quantiles

CURVE_POINTS = 200
KDE_BINS_PER_BANDWIDTH = 32
# At ten bandwidths, a Gaussian kernel has decayed to 2e-22 of its peak.
KDE_KERNEL_RADIUS = 10
WHISKER_IQR_MULTIPLIER = 1.5
# Values within this fraction of the clipping distance from the mean form the core, which is pre-aggregated.
CORE_FRACTION = 2 / 3


def moments(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``sd``, bias-corrected ``skew``, ``low`` (min) and ``high`` (max) per group."""
    return df.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        stats.mean(value_col).alias("mean"),
        stats.sample_sd(value_col).alias("sd"),
        stats.sample_skewness(value_col).alias("skew"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )


def with_z_score(
    df: DataFrame, population: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``z_score``: ``value_col`` standardised by its group in ``population``, null if the group has no variance."""
    group_stats = materialize(
        moments(population, value_col, by).select(*by, "mean", "sd")
    )
    z_score = F.try_divide(F.col(value_col) - F.col("mean"), F.col("sd"))
    return lookup(df, group_stats, by).select(*df.columns, z_score.alias("z_score"))


def normal_curve(group_stats: DataFrame, num_points: int = CURVE_POINTS) -> DataFrame:
    """Expand each row of :func:`moments` into ``point_no``, ``x`` and the normal ``density`` across its range."""
    x = stats.linspace_point(
        F.col("low"), F.col("high"), F.col("point_no"), num_points - 1
    )
    return (
        group_stats.withColumn("point_no", explode_range(0, num_points - 1))
        .withColumn("x", x)
        .withColumn(
            "density", stats.normal_density(F.col("x"), F.col("mean"), F.col("sd"))
        )
    )


def kernel_density(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    smoothing_rows: int,
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute a Gaussian KDE for each group with nonzero variance, as ``point_no``, ``x`` and ``density``.

    The bandwidth follows Scott's rule, with the sample size capped at ``smoothing_rows``. All rows
    contribute: they are aggregated into bins much narrower than the bandwidth, and each bin adds its
    weight to the grid points within the kernel radius.
    """
    bandwidth = F.col("sd") * F.pow(F.least("n", F.lit(smoothing_rows)), -0.2)
    grids = materialize(
        moments(df, value_col, by)
        .filter("sd > 0")
        .select(
            *by,
            "n",
            bandwidth.alias("bandwidth"),
            (F.col("low") - 3 * bandwidth).alias("low"),
            (F.col("high") + 3 * bandwidth).alias("high"),
        )
    )
    low, high, bandwidth, centre = map(F.col, ("low", "high", "bandwidth", "centre"))
    x = stats.linspace_point(low, high, F.col("point_no"), num_points - 1)

    def to_grid_index(position: Column) -> Column:
        nearest = F.round((position - low) / (high - low) * (num_points - 1))
        return F.least(F.greatest(nearest, F.lit(0)), F.lit(num_points - 1)).cast("int")

    radius = KDE_KERNEL_RADIUS * bandwidth
    kernel = F.col("weight") * stats.normal_density(x, centre, bandwidth)
    contributions = (
        lookup(df.select(*by, value_col).dropna(subset=value_col), grids, by)
        .groupBy(
            *grids.frame.columns,
            F.floor((F.col(value_col) - low) / bandwidth * KDE_BINS_PER_BANDWIDTH),
        )
        .agg(
            (F.count("*") / F.col("n")).alias("weight"),
            F.avg(value_col).alias("centre"),
        )
        .withColumn(
            "point_no",
            explode_range(
                to_grid_index(centre - radius), to_grid_index(centre + radius)
            ),
        )
        .select(*by, "point_no", x.alias("x"), kernel.alias("y"))
    )
    all_points = grids.frame.withColumn(
        "point_no", explode_range(0, num_points - 1)
    ).select(*by, "point_no", x.alias("x"), F.lit(0.0).alias("y"))
    return (
        contributions.unionByName(all_points)
        .groupBy(*by, "point_no", "x")
        .agg(F.sum("y").alias("density"))
    )


def histogram(
    df: DataFrame,
    value_col: str,
    low: float,
    high: float,
    num_bins: int,
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count values from ``low`` to ``high`` in equal-width bins, returning ``bin_no``, both edges and ``count``.

    Empty bins are kept. Each bin includes its lower edge, and the last also includes its upper edge.
    A zero-width range is padded by 0.5 on each side. For each entry in ``conditions``, the same scan adds
    a column with the percentage of all rows, including those out of range, that satisfy it.
    """
    conditions = conditions or {}
    x = F.col(value_col)
    estimate = F.col("guess")
    bin_no = F.col("bin_no")
    margin = 0.5 if low == high else 0.0
    first_edge = F.lit(low - margin)
    last_edge = F.lit(high + margin)

    def bin_edge(index: Column) -> Column:
        return stats.linspace_point(first_edge, last_edge, index, num_bins)

    def grand_total(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy())

    # Floating-point division can be off by one bin near an edge, so check the estimate against the actual edges.
    corrected = (
        estimate
        + (x >= bin_edge(estimate)).cast("int")
        - (x < bin_edge(estimate - 1)).cast("int")
    )
    binned = df.withColumn(
        "guess", F.width_bucket(x, first_edge, last_edge, F.lit(num_bins))
    ).select(
        F.when(x.between(low, high), F.least(corrected, F.lit(num_bins))).alias(
            "bin_no"
        ),
        F.lit(True).alias("count"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    all_bins = df.sparkSession.range(1, num_bins + 1, numPartitions=1).toDF("bin_no")
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(bin_no.cast("int").alias("bin_no"))
        .agg(*(F.count_if(name).alias(name) for name in ("count", *conditions)))
        .select(
            "bin_no",
            bin_edge(bin_no - 1).alias("lower_edge"),
            bin_edge(bin_no).alias("upper_edge"),
            "count",
            *(
                stats.percent(grand_total(name), grand_total("count")).alias(name)
                for name in conditions
            ),
        )
        .filter("bin_no IS NOT NULL")
    )


def box_stats(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, exact quartiles, Tukey's whiskers and the outlier count per group."""
    quartiles = materialize(
        exact_quantiles(df, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    )
    x = F.col(value_col)
    q1 = F.col("q1")
    q3 = F.col("q3")
    within_fences = x.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        lookup(df, quartiles, by)
        .groupBy(*quartiles.frame.columns)
        .agg(
            F.least(F.min(F.when(within_fences, x)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(within_fences, x)), q3).alias("whisker_high"),
            F.count_if(~within_fences).alias("n_outliers"),
        )
    )


def sigma_clipped_moments(
    df: DataFrame, value_col: str, by: Sequence[str], num_sigmas: float
) -> DataFrame:
    """Iteratively drop each group's outliers until none remain, returning ``passes``, ``n``, ``mean`` and ``sd``.

    Only the tails can be clipped, so each group's core is pre-aggregated into one row and each pass reads just
    that row and the tails. The input is rescanned only if the clipping bounds move inside a core. A group's min
    and max show whether another pass would drop anything, so converged groups are skipped in later passes.
    """
    values = df.select(*by, F.col(value_col).alias("x")).dropna(subset="x")

    def is_outlier(x: str) -> Column:
        return F.expr(f"coalesce(abs({x} - mean) > {num_sigmas}D * sd, false)")

    has_outliers = is_outlier("low") | is_outlier("high")
    clips_core = has_outliers & (
        is_outlier("greatest(low, core_low)") | is_outlier("least(high, core_high)")
    )
    core_radius = F.col("sd") * (num_sigmas * CORE_FRACTION)
    core_bounds = {
        "core_low": F.col("mean") - core_radius,
        "core_high": F.col("mean") + core_radius,
    }
    group_stats = (
        moments(values, "x", by)
        .drop("skew")
        .withColumns({"passes": F.lit(0), **core_bounds})
    )
    partial_aggs = None
    while True:
        state = materialize(
            group_stats,
            unsettled=F.bool_or(has_outliers),
            cuts_core=F.bool_or(clips_core),
        )
        if not state.metrics["unsettled"]:
            return state.frame.select(*by, "passes", "n", "mean", "sd")
        active_groups = state.derive(state.frame.filter(has_outliers))
        if partial_aggs is None or state.metrics["cuts_core"]:
            active_groups = state.derive(active_groups.frame.withColumns(core_bounds))
            partial_aggs = store(
                _pool_cores(lookup(values, active_groups, by), by)
            ).frame
        inliers = lookup(partial_aggs, active_groups, by).filter(
            F.expr("least BETWEEN low AND high") & ~is_outlier("least")
        )
        group_stats = state.frame.filter(~has_outliers).unionByName(
            _pooled_moments(inliers, by)
        )


def _pool_cores(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each group into one row for its core and one row per distinct tail value."""
    return values.groupBy(
        *by, F.expr("if(x BETWEEN core_low AND core_high, NULL, x) AS tail_value")
    ).agg(
        F.count("*").alias("weight"),
        F.avg("x").alias("centre"),
        F.var_pop("x").alias("variance"),
        F.min("x").alias("least"),
        F.max("x").alias("most"),
    )


def _pooled_moments(partial_aggs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Recompute moments after a clipping pass. Sums are centred on the previous ``mean`` for numerical stability."""
    sums = partial_aggs.groupBy(*by, "passes", "core_low", "core_high", "mean").agg(
        F.expr("sum(weight) AS n"),
        F.expr("sum(weight * (centre - mean)) AS offsets"),
        F.expr(
            "sum(weight * (variance + (centre - mean) * (centre - mean))) AS squares"
        ),
        F.expr("min(least) AS low"),
        F.expr("max(most) AS high"),
    )
    sample_sd = F.expr("sqrt(greatest(squares - offsets * offsets / n, 0) / (n - 1))")
    return sums.withColumns(
        {
            "passes": F.col("passes") + 1,
            "mean": F.expr("if(low < high, mean + offsets / n, low)"),
            "sd": F.when(F.expr("low < high"), sample_sd).when(F.col("n") > 1, 0.0),
        }
    ).drop("offsets", "squares")
