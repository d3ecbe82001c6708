"""Reproducible random sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.stats import log_scale_bin
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize


def sample_per_group(
    df: DataFrame, by: Sequence[str], key_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, uniformly and without replacement. Smaller groups are returned in full.

    The rows with the lowest seeded hashes of the unique ``key_col`` are selected, so the sample does not
    depend on row order or partitioning. A histogram of the hashes identifies the bins that can contain
    sampled rows, and only the rows in those bins are shuffled.
    """
    bin_keys = [*by, "_cell"]
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 1)
    hashed_df = df.withColumns({"_ticket": key_hash, "_cell": log_scale_bin(key_hash)})
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bin_quotas = (
        hashed_df.groupBy(*bin_keys)
        .count()
        .select(
            *bin_keys,
            (size - F.coalesce(F.sum("count").over(preceding_window), F.lit(0))).alias(
                "_places"
            )
        )
        .filter("_places > 0")
    )
    return (
        lookup(hashed_df, materialize(bin_quotas), bin_keys, null_safe=True)
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(*bin_keys).orderBy("_ticket", key_col)
            ),
        )
        .filter("_place <= _places")
        .select(*df.columns)
    )
