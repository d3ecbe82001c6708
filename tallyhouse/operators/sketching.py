"""Two-stage aggregation of mergeable sketches that avoids a single-reducer bottleneck."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

MERGE_GROUPS = 512


def group_for_partial_merge(df: DataFrame, *by: str) -> GroupedData:
    """Group by ``by`` and a partition ID bucket, to build partial sketches that a second aggregation merges.

    Every scan task emits a sketch. With a million tasks, the single reducer of a plain aggregation would
    read hundreds of gigabytes. With a partial merge, it reads at most ``MERGE_GROUPS`` sketches.
    """
    return df.groupBy(
        *by, (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
    )


def merged_quantiles(
    sketch_col: str, precision: int, probabilities: Iterable[float]
) -> Column:
    """Aggregate a column of KLL sketches into an array of quantiles. At least one sketch must be non-empty."""
    ranks = ", ".join(f"{probability}D" for probability in probabilities)
    return F.expr(
        f"kll_sketch_get_quantile_double(kll_merge_agg_double(`{sketch_col}`, {precision}), array({ranks}))"
    )
