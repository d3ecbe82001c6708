"""Row numbers, running sums and ranks over tables too large to sort in one task.

A window that is unpartitioned, or partitioned by a low-cardinality key, processes each group in one
task. These operators split the sort key into ranges, process the ranges in parallel, and add an offset
for the preceding ranges. Only the per-range totals go through a group-wide window, and their number
depends on the shuffle parallelism rather than the data volume.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.blocks import BLOCK_COL, repartition_by_block
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, materialize
from tallyhouse.operators.sketching import group_for_partial_merge, merged_quantiles
from tallyhouse.session import parallelism, run_concurrently

# Ranges are hash-partitioned, so each task needs many of them to balance the load.
RANGES_PER_TASK = 16
MAX_RANGES = 60_000
# Small tables use fewer ranges, since every boundary is a constant in the query plan.
MIN_RANGES = 128
MIN_ROWS_PER_RANGE = 10_000
# Number of wide rows that a task can sort in memory alongside its lookup data.
ROWS_PER_BLOCK = 500_000

# monotonically_increasing_id() stores the position within the partition in its low 33 bits.
_POSITION_BITS = 33


def sorted_summary(summary: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a small result (e.g. one row per day or type) in a single partition to avoid range sampling."""
    return summary.repartition(1).sortWithinPartitions(*order)


def running_count_before(condition: str, position_col: str = "position") -> Column:
    """Count the preceding rows in the partition that satisfy ``condition``, without a window or a shuffle.

    The rows and their order must be unchanged since ``monotonically_increasing_id`` generated ``position_col``.
    """
    # Each of the two counters advances only for the rows that take its branch.
    match_count = f"monotonically_increasing_id() & {2**_POSITION_BITS - 1}"
    return F.expr(
        f"if({condition}, {match_count}, {position_col} - monotonically_increasing_id())"
    )


def partition_id_of(position_col: str) -> Column:
    """Extract the partition ID from a column generated by ``monotonically_increasing_id``."""
    return F.shiftright(position_col, _POSITION_BITS)


def assign_blocks(rows: DataFrame, order: str) -> tuple[DataFrame, int]:
    """Assign block IDs by ranges of a unique numeric column, without shuffling the rows.

    Return the rows with their block IDs, and the number of :mod:`blocks`.
    """
    row_count, boundaries = _compute_range_boundaries(rows, [order])
    min_blocks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / MIN_ROWS_PER_RANGE),
    )
    split_points = boundaries[order]
    blocks = min(max(row_count // ROWS_PER_BLOCK, min_blocks, 1), len(split_points) + 1)
    block_starts = {
        split_points[block * (len(split_points) + 1) // blocks - 1]
        for block in range(1, blocks)
    }
    if not block_starts:
        return rows.withColumn(BLOCK_COL, F.lit(0)), 1
    bucketed = _with_buckets(
        rows, order, [-math.inf, *sorted(block_starts), math.inf], BLOCK_COL
    )
    return (
        bucketed.withColumn(BLOCK_COL, F.coalesce(BLOCK_COL, F.lit(0))),
        len(block_starts) + 1,
    )


def number_rows(
    rows: DataFrame, order: str, name: str, after: int = 0, blocks: int | None = None
) -> DataFrame:
    """Add consecutive row numbers as ``name``, starting at ``after + 1`` and ordered by a unique numeric column.

    The rows are shuffled once and never materialized, which suits the largest tables. If :func:`assign_blocks`
    was applied on the same column, pass its block count as ``blocks`` so that the shuffle partitions by block.
    """
    if blocks:
        partition_col = BLOCK_COL
        block_offsets = _row_offsets(rows.select(F.col(BLOCK_COL).alias("_range")))
        bucketed = repartition_by_block(rows, blocks)
        offsets = repartition_by_block(
            block_offsets.withColumnRenamed("_range", BLOCK_COL), blocks
        )
    else:
        partition_col = "_range"
        bucketed = _with_range_ids(rows, {order: "_range"})
        offsets = _row_offsets(bucketed)
    position = F.when(
        F.isnotnull(order),
        F.row_number().over(Window.partitionBy(partition_col).orderBy(order)),
    )
    # Every partition has an offset. A left join lets the optimizer drop the join if the row number is unused.
    numbered = bucketed.withColumn("_position", position).join(
        offsets, partition_col, "left"
    )
    return numbered.select(
        (F.col("_rows_before") + F.col("_position") + after).alias(name), *rows.columns
    )


def number_sorted(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> SizedFrame:
    """Add consecutive row numbers as ``name``, starting at ``after + 1`` and ordered by any unique key.

    Spark resamples its range boundaries on every execution, so the sorted rows are checkpointed before
    they are counted.
    """
    sorted_df = rows.orderBy(*order).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    checkpointed = materialize(
        sorted_df.withColumn("_range", F.spark_partition_id()),
        last_range=F.max("_range"),
    )
    if checkpointed.metrics["last_range"]:
        with_offsets = lookup(
            checkpointed.frame,
            materialize(_row_offsets(checkpointed.frame)),
            ["_range"],
        )
    else:
        with_offsets = checkpointed.frame.withColumn("_rows_before", F.lit(0))
    row_number = (
        F.col("_rows_before")
        + F.col("_place").bitwiseAND(2**_POSITION_BITS - 1)
        + (after + 1)
    )
    return checkpointed.derive(
        with_offsets.select(row_number.alias(name), *rows.columns)
    )


def number_sized_frame(
    rows: SizedFrame, order: Sequence[str], name: str, after: int = 0
) -> SizedFrame:
    """Like :func:`number_sorted`, but number a table known to be small in one task, without an upfront Spark job."""
    if not rows.is_small:
        return number_sorted(rows.frame, order, name, after)
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long") + after
    return rows.derive(rows.frame.coalesce(1).select(row_number.alias(name), "*"))


def running_sums(
    rows: DataFrame,
    order: str,
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute cumulative ``sums``, with one row per group and distinct value of the numeric column ``order``.

    ``sums`` maps output column names to additive aggregates. Each column holds the aggregate up to and
    including the current value, and ``<name>_total`` holds the group total. The ``order`` and ``by``
    columns must not contain nulls.
    """
    names = list(sums)
    range_keys = [*by, "_range"]
    direction = F.desc if descending else F.asc
    aggregates = [aggregate.alias(name) for name, aggregate in sums.items()]
    bucketed = _with_range_ids(rows, {order: "_range"})
    per_value = bucketed.groupBy(*range_keys, order).agg(*aggregates)
    offsets = _with_offsets(
        bucketed.groupBy(*range_keys).agg(*aggregates), names, by, descending
    ).drop(*names)
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(direction(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_range = per_value.withColumns(
        {name: F.sum(name).over(running_window) for name in names}
    )
    return within_range.join(offsets, range_keys, "left").select(
        *by,
        order,
        *((F.col(f"{name}_before") + F.col(name)).alias(name) for name in names),
        *(f"{name}_total" for name in names),
    )


def average_ranks(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_rank``, the rank within the group with ties averaged, for each non-null numeric column.

    Each hot value gets its own range. Its rank is computed from the counts alone, so its rows can be
    salted across all tasks.
    """
    bucketed = _with_range_ids(rows, {column: f"_{column}_range" for column in columns})
    partition_salt = F.spark_partition_id() % parallelism(rows.sparkSession)
    salt = F.when(_is_single_value_range(F.col("_range")), partition_salt).otherwise(0)
    offset_jobs = (
        partial(
            materialize,
            _row_offsets(bucketed.withColumnRenamed(f"_{column}_range", "_range"), by),
        )
        for column in columns
    )
    ranked = bucketed
    for column, offsets in zip(
        columns, run_concurrently(rows.sparkSession, *offset_jobs), strict=True
    ):
        range_window = Window.partitionBy("_range", "_salt", *by).orderBy(column)
        ranked = (
            ranked.withColumnRenamed(f"_{column}_range", "_range")
            .withColumn("_salt", salt)
            .withColumn(
                "_rank",
                (F.rank().over(range_window) + F.count("*").over(range_window)) / 2,
            )
            .drop("_salt")
        )
        rank = F.when(
            _is_single_value_range(F.col("_range")), (F.col("_rows") + 1) / 2
        ).otherwise(F.col("_rank"))
        ranked = (
            lookup(ranked, offsets, [*by, "_range"])
            .withColumn(f"{column}_rank", F.col("_rows_before") + rank)
            .drop("_range", "_rank", "_rows", "_rows_before")
        )
    return ranked


def _with_range_ids(rows: DataFrame, range_columns: Mapping[str, str]) -> DataFrame:
    """Add a range ID for each numeric column, using ranges with roughly equal row counts.

    The boundaries are computed in one pass with a quantile sketch and embedded in the plan as constants,
    so range IDs are deterministic across task retries. Hot values are always among the boundaries.
    """
    row_count, boundaries = _compute_range_boundaries(rows, list(range_columns))
    stride = math.ceil(
        _max_range_count(rows) / max(MIN_RANGES, row_count // MIN_ROWS_PER_RANGE)
    )
    for column, range_column in range_columns.items():
        rows = _with_buckets(
            rows,
            column,
            _bucket_splits(boundaries[column][stride - 1 :: stride]),
            range_column,
        )
    return rows


def _max_range_count(rows: DataFrame) -> int:
    return min(parallelism(rows.sparkSession) * RANGES_PER_TASK, MAX_RANGES)


def _compute_range_boundaries(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, list[float]]]:
    """Return the row count and the boundaries that split each column into the maximum number of ranges."""
    num_ranges = _max_range_count(rows)
    precision = max(num_ranges, 1024)
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    sketches = group_for_partial_merge(rows).agg(
        F.count("*").alias("_rows"),
        *(
            F.kll_sketch_agg_double(F.col(column).cast("double"), precision).alias(
                column
            )
            for column in columns
        ),
    )
    boundaries = sketches.agg(
        F.zeroifnull(F.sum("_rows")).alias("_rows"),
        *(
            F.when(
                F.count("*") > 0, merged_quantiles(name, precision, probabilities)
            ).alias(name)
            for name in columns
        ),
    ).first()
    return boundaries["_rows"], {column: boundaries[column] or [] for column in columns}


def _with_buckets(
    rows: DataFrame, column: str, splits: list[float], name: str
) -> DataFrame:
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket")
    # Add zero to convert -0.0 to 0.0, since Bucketizer would treat them as different values.
    bucketed = bucketizer.transform(
        rows.withColumn("_value", F.col(column).cast("double") + 0.0)
    )
    return bucketed.withColumn(name, F.col("_bucket").cast("int")).drop(
        "_value", "_bucket"
    )


def _bucket_splits(boundaries: Iterable[float]) -> list[float]:
    """Build splits that put each boundary value, always including zero, in its own odd-numbered bucket."""
    splits = [-math.inf]
    for boundary in sorted({0.0, *boundaries}):
        next_float = math.nextafter(boundary, math.inf) + 0.0
        if splits[-1] < boundary and next_float < math.inf:
            splits += [boundary, next_float]
    return [*splits, math.inf]


def _is_single_value_range(range_id: Column) -> Column:
    return range_id.bitwiseAND(1) == 1


def _row_offsets(bucketed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    counts = bucketed.groupBy(*by, "_range").agg(F.count("*").alias("_rows"))
    return _with_offsets(counts, ["_rows"], by).drop("_rows_total")


def _with_offsets(
    range_totals: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(
        F.desc("_range") if descending else F.asc("_range")
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return range_totals.select(
        "*",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_before"
            )
            for name in names
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in names),
    )
