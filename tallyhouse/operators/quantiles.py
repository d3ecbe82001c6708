"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module instead
builds a fine-grained histogram in one scan to locate the few bins containing the target ranks, then
sorts only those bins in a second scan. Bins that are still too large are subdivided first. Only counts
are shuffled, so a skewed group or value never overloads a task.

A *span* is a contiguous range of one group's sorted values: ``_rows`` values from ``_low`` to ``_high``,
preceded by ``_before`` smaller ones. Spans start as bins and are narrowed until each is a single value.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.stats import log_scale_bin
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize

MAX_SORTED_VALUES = 2_000_000
SPLIT_PARTS = 4096


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str],
    max_sorted: int = MAX_SORTED_VALUES,
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group, with its non-null count ``n`` and a quantile column per probability.

    Quantile p is at position (n - 1) * p of the sorted values, or null if there are none. A position
    between two values is interpolated, or takes the higher value if ``interpolate`` is false. Null keys
    form their own group. No task sorts much more than ``max_sorted`` distinct values of one group.
    """
    target_probs = probabilities.values()
    bin_keys = [*by, "_cell"]
    values = df.select(*by, F.col(value_col).cast("double").alias("_value"))
    values = values.withColumn("_cell", log_scale_bin(F.col("_value")))
    histogram = _aggregate_spans(values, bin_keys).withColumns(
        {
            "n": F.sum("_rows").over(Window.partitionBy(*by)),
            "_before": F.lit(0),
            "_distinct": F.col("_rows"),
        }
    )
    spans = _filter_quantile_spans(target_probs, histogram, by)
    distinct_count = F.approx_count_distinct("_value", rsd=0.2).alias("_distinct")
    is_final_pass = False
    while not is_final_pass:
        checkpointed = materialize(
            spans, fullest=F.expr("max(if(_low < _high, _distinct, 0))")
        )
        is_final_pass = (checkpointed.metrics["fullest"] or 0) <= max_sorted
        split_key = F.expr(
            "_value"
            if is_final_pass
            else f"width_bucket(_value, _low, _high, {SPLIT_PARTS})"
        )
        candidates = lookup(values, checkpointed, bin_keys, null_safe=True).filter(
            "_low < _high AND _value BETWEEN _low AND _high"
        )
        subspans = _aggregate_spans(
            candidates,
            [*bin_keys, "n", "_before", split_key.alias("_part")],
            distinct_count,
        ).drop("_part")
        spans = _filter_quantile_spans(
            target_probs, subspans, [*by, "_before"]
        ).unionByName(checkpointed.frame.filter("_low <=> _high"))
    return spans.groupBy(*by, "n").agg(
        *(_quantile(p, interpolate).alias(name) for name, p in probabilities.items())
    )


def overall_quantiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    probabilities: Mapping[str, float],
    interpolate: bool = True,
) -> dict[str, dict[str, float | None]]:
    """Compute and collect exact quantiles of several expressions over all rows, sharing the same scans.

    The result is keyed by measure, then by probability name. Quantiles are None for a measure with no values.
    """
    measures_df = df.select(
        *(measure.cast("double").alias(name) for name, measure in measures.items())
    )
    unpivoted = measures_df.unpivot([], list(measures), "measure", "value").filter(
        "value IS NOT NULL"
    )
    quantiles_df = exact_quantiles(
        unpivoted, "value", probabilities, ["measure"], interpolate=interpolate
    )
    results = {row.measure: row.asDict() for row in quantiles_df.collect()}
    return {
        measure: {name: results.get(measure, {}).get(name) for name in probabilities}
        for measure in measures
    }


def overall_quantile(df: DataFrame, value_col: str, probability: float) -> float | None:
    """Return one exact quantile of a column, or None if it has no non-null values."""
    return overall_quantiles(
        df, {value_col: F.col(value_col)}, {"quantile": probability}
    )[value_col]["quantile"]


def _aggregate_spans(
    values: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count("_value").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        *extra_aggs,
    )


def _filter_quantile_spans(
    probabilities: Collection[float], spans: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Compute each span's offset and keep the spans containing the floor or ceiling of a quantile position."""
    preceding_window = (
        Window.partitionBy(*parent_keys)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = spans.withColumn(
        "_before",
        F.col("_before") + F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)),
    )
    conditions = (
        f"_before <= ceil({_position(p)}) AND floor({_position(p)}) < _before + _rows"
        for p in probabilities
    )
    return with_offsets.filter(" OR ".join(["n = 0", *conditions]))


def _quantile(probability: float, interpolate: bool) -> Column:
    position = _position(probability)
    lower = F.expr(f"max(if(_before <= floor({position}), _low, NULL))")
    upper = F.expr(f"max(if(_before <= ceil({position}), _low, NULL))")
    return (
        lower + (upper - lower) * F.expr(f"{position} - floor({position})")
        if interpolate
        else upper
    )


def _position(probability: float) -> str:
    return f"(n - 1) * {float(probability)!r}D"
