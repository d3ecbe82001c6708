"""Equi-joins that broadcast tables measured to be small, and otherwise salt hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.reshape import explode_range
from tallyhouse.operators.blocks import BLOCK_COL, has_block_column
from tallyhouse.operators.materialize import SizedFrame
from tallyhouse.session import parallelism

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10


def lookup(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows``, using a broadcast join if it is small and a salted shuffle join otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys match.
    To skip hot-key detection on ``rows``, set ``hot`` to the result of an earlier :func:`hot_keys` call,
    or to ``()`` if its keys are unique. A table co-partitioned with the :mod:`blocks` of ``rows`` is
    joined within each block.
    """
    if has_block_column(table.frame):
        return _equi_join(
            rows, table.frame.hint("shuffle_hash"), [BLOCK_COL, *on], how, null_safe
        )
    if table.is_small:
        return _equi_join(rows, F.broadcast(table.frame), on, how, null_safe)
    hot = hot_keys(rows, on) if hot is None else hot
    hot_right = [] if table.has_unique_keys else hot_keys(table.frame, on)
    # If each partition of the table fits in memory, a shuffle hash join avoids sorting the rows.
    use_hash_join = not hot_right and table.fits_in(parallelism(rows.sparkSession))
    right = table.frame.hint("shuffle_hash") if use_hash_join else table.frame
    return salted_join(
        rows, right, on, hot, hot_right if how == "inner" else (), how, null_safe
    )


def lookup_each(
    rows: DataFrame,
    tables: Sequence[tuple[SizedFrame, Sequence[str]]],
    how: str = "inner",
    null_safe: bool = False,
    find_hot: Callable[[Sequence[str]], Sequence[int]] | None = None,
) -> DataFrame:
    """Apply :func:`lookup` to each table on its own join keys, without recomputing earlier joins to detect hot keys.

    ``find_hot`` can supply the hot keys for given columns more cheaply than sampling ``rows``.
    """
    joined = rows
    find_hot = find_hot or partial(hot_keys, rows)
    for table, on in tables:
        skip_salting = table.is_small or has_block_column(table.frame)
        joined = lookup(
            joined, table, on, how, null_safe, hot=() if skip_salting else find_hot(on)
        )
    return joined


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_left: Sequence[int],
    hot_right: Sequence[int] = (),
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting the :func:`hot_keys` of either side to spread them across all tasks.

    Rows with a hot key are salted by input partition ID, and the matching rows on the other side are
    replicated for each salt. All other keys join as usual, so the choice of hot keys affects only load
    balancing, never the result. ``hot_right`` is only valid for inner joins.
    """
    if not hot_left and not hot_right:
        return _equi_join(left, right, on, how, null_safe)
    num_salts = parallelism(left.sparkSession)
    key_hash = _key_hash(left, on)

    def add_salt(
        df: DataFrame, salted_keys: Sequence[int], replicated_keys: Sequence[int]
    ) -> DataFrame:
        df = df.withColumn(
            "_salt",
            F.when(
                key_hash.isin(*salted_keys), F.spark_partition_id() % num_salts
            ).otherwise(0),
        )
        last_salt = F.when(key_hash.isin(*replicated_keys), num_salts - 1).otherwise(
            F.col("_salt")
        )
        return (
            df.withColumn("_salt", explode_range(F.col("_salt"), last_salt))
            if replicated_keys
            else df
        )

    hot_right = sorted(set(hot_right) - set(hot_left))
    salted_dfs = add_salt(left, hot_left, hot_right), add_salt(
        right, hot_right, hot_left
    )
    return _equi_join(*salted_dfs, [*on, "_salt"], how, null_safe).drop("_salt")


def hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Sample ``rows`` and return the hashes of keys that would overload a task. See :func:`max_hot_keys`."""
    counts = (
        rows.select(_key_hash(rows, on).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    threshold = counts.agg(F.sum("count")).scalar() / max_hot_keys(rows.sparkSession)
    return [
        row.key
        for row in counts.filter(
            F.col("count") >= F.greatest(threshold, F.lit(MIN_SAMPLED_ROWS))
        ).collect()
    ]


def hot_keys_from_counts(
    counts: DataFrame, on: Sequence[str], count_col: str, total_rows: int
) -> list[int]:
    """Like :func:`hot_keys`, but use precomputed per-key counts instead of scanning the data."""
    threshold = max(
        total_rows / max_hot_keys(counts.sparkSession),
        MIN_SAMPLED_ROWS / SAMPLE_FRACTION,
    )
    return [
        key
        for (key,) in counts.filter(F.col(count_col) >= threshold)
        .select(_key_hash(counts, on))
        .collect()
    ]


def max_hot_keys(spark: SparkSession) -> int:
    """Return the hot-key limit N. A key is hot at 1/N of all rows, which is at most a quarter of a task's share."""
    return max(1000, 4 * parallelism(spark))


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys, casting integers to long so that equal keys of different widths get the same hash."""
    is_integer = {
        key: isinstance(rows.schema[key].dataType, IntegralType) for key in on
    }
    return F.xxhash64(
        *(F.col(key).cast("long") if is_integer[key] else key for key in on)
    )


def _equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, list(on), how)
    right_names = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(name)) for key, name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), condition, how).drop(
        *right_names.values()
    )
