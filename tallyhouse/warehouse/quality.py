"""Warehouse data quality checks: the quality gate, declared constraints and row-count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis import macro
from tallyhouse.errors import DataQualityError, QualityGateError
from tallyhouse.functions import bits, calendar
from tallyhouse.functions.reshape import stack
from tallyhouse.operators.constraints import (
    ForeignKey,
    NotNegative,
    NotNull,
    Unique,
    count_violations,
    require_same_row_count,
    with_violated_rules,
)
from tallyhouse.operators.joins import lookup_each
from tallyhouse.operators.materialize import materialize
from tallyhouse.schemas import STORED_FACTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse.star import BALANCE_NAMES, Star, join_dimensions

# Maps each foreign key of the fact table to the dimension and column it references.
FACT_KEYS = {
    "transaction_type_id": ("types", "id"),
    "sender_account_id": ("accounts", "id"),
    "receiver_account_id": ("accounts", "id"),
    "step": ("steps", "step"),
}

# Checks that must pass before any analysis runs, in reporting order.
GATE = {
    "duplicate_ids": Unique("facts", "transaction_id", include_nulls=True),
    "null_is_fraud": NotNull("facts", "is_fraud"),
    **{
        f"fk_{key}": ForeignKey("facts", key, *target, include_nulls=True)
        for key, target in FACT_KEYS.items()
    },
    "negative_amounts": NotNegative("facts", "amount"),
}

_CANDIDATE_KEYS = (
    ("wh_types", "id"),
    ("wh_types", "type_name"),
    ("wh_accounts", "id"),
    ("wh_accounts", "name"),
    ("wh_steps", "step"),
    ("complaints", "complaint_id"),
)

MANDATORY_FACT_COLUMNS = tuple(
    column for column in STORED_FACTS.names if column not in BALANCE_NAMES.values()
)

CONSTRAINTS = (
    *(rule(*key) for key in _CANDIDATE_KEYS for rule in (NotNull, Unique)),
    *(NotNull("wh_facts", column) for column in MANDATORY_FACT_COLUMNS),
    Unique("wh_facts", "transaction_id"),
    *(
        ForeignKey("wh_facts", key, f"wh_{dimension}", column)
        for key, (dimension, column) in FACT_KEYS.items()
    ),
)


def build_gate_report(star: Star) -> DataFrame:
    """Count ``violations`` for each gate check; ``stops_run`` flags the first failing check."""
    numbered_rules = {
        (check_no, name): rule
        for check_no, (name, rule) in enumerate(GATE.items(), start=1)
    }
    first_failure = F.min(F.when(F.col("violations") > 0, F.col("check_no"))).over(
        Window.partitionBy()
    )
    report = count_violations(vars(star), numbered_rules, ["check_no", "check_name"])
    return report.withColumn("stops_run", F.col("check_no").eqNullSafe(first_failure))


def enforce_gate(report: DataFrame) -> None:
    """Raise for the first failing check from :func:`build_gate_report`, with its violation count."""
    if failure := report.filter("stops_run").first():
        raise QualityGateError(failure.check_name, failure.violations)


def filter_valid_rows(star: Star) -> Star:
    """Drop invalid facts and deduplicate the dimensions of a star schema that has not passed the quality gate."""
    return Star(
        star.facts.dropna(subset=MANDATORY_FACT_COLUMNS).filter("amount >= 0"),
        star.types.groupBy("id").agg(F.min("type_name").alias("type_name")),
        star.accounts.groupBy("id").agg(F.min("name").alias("name")),
        star.steps.distinct(),
    )


def quarantine_invalid_facts(star: Star, lake: Lake) -> DataFrame:
    """Split the facts into ``clean_facts`` and ``quarantined_facts``, and return the latter with their ``reasons``."""
    checked_df = with_violated_rules(vars(star), "facts", GATE, "reasons")
    quarantined_df, clean_df, source_rows = run_concurrently(
        lake.spark,
        lambda: lake.replace("quarantined_facts", checked_df.filter("reasons <> ''")),
        lambda: lake.replace(
            "clean_facts", checked_df.filter("reasons = ''").drop("reasons")
        ),
        star.facts.count,
    )
    require_same_row_count(
        "Splitting the facts",
        source_rows,
        quarantined_df.drop("reasons").unionByName(clean_df).count(),
    )
    return quarantined_df


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``violations`` of each constraint declared for ``tables``, by table, column and rule."""
    labelled_rules = {
        (rule.table, rule.column, rule.kind): rule
        for rule in CONSTRAINTS
        if rule.table in tables
    }
    return count_violations(
        tables, labelled_rules, ["table_name", "column_name", "rule_name"]
    )


def enforce_constraints(report: DataFrame) -> None:
    """Raise if :func:`build_constraint_report` found violations, listing each violated rule and its count."""
    if failures := report.filter("violations > 0").collect():
        details = "; ".join(
            f"{r.table_name}.{r.column_name} {r.rule_name}: {r.violations}"
            for r in sorted(failures)
        )
        raise DataQualityError(f"The tables break their constraints: {details}")


def write_if_valid(
    tables: Mapping[str, DataFrame], report: DataFrame, lake: Lake
) -> None:
    """Write ``tables`` if :func:`build_constraint_report` found no violations; otherwise raise without writing."""
    enforce_constraints(report)
    run_concurrently(
        lake.spark, *(partial(lake.replace, name, df) for name, df in tables.items())
    )


def build_reconciliation_report(
    staged_payments: DataFrame, star: Star, observations: DataFrame
) -> DataFrame:
    """Compare the input and expected output row counts of each join stage, without building its output."""
    stages = {
        "fact_load": _count_fact_load_rows(staged_payments),
        "star_join": _count_star_join_rows(star),
        "macro_join": _count_macro_join_rows(staged_payments, observations),
    }
    stage_reports = (
        counts_df.select(F.lit(stage).alias("stage"), "*")
        for stage, counts_df in stages.items()
    )
    return reduce(DataFrame.unionByName, stage_reports).withColumn(
        "counts_match", F.expr("source_rows = output_rows")
    )


def enforce_reconciliation(report: DataFrame) -> None:
    """Raise if :func:`build_reconciliation_report` found a row count mismatch in any stage."""
    if mismatch := report.filter("NOT counts_match").first():
        require_same_row_count(
            mismatch.stage, mismatch.source_rows, mismatch.output_rows
        )


def compute_control_totals(star: Star) -> DataFrame:
    """Compute weekly totals per type with all dimensions joined. Two loads of the same payments must match on these.

    Distinct ids are counted with bitmaps (:mod:`bits`); counts and amounts are pre-aggregated per bitmap word.
    """
    group_columns = ["sim_week", "type_name"]
    null_padding = [F.lit(None)] * 3
    unpivot_rows = [
        (
            "id",
            F.lit(None),
            bits.word_index("transaction_id"),
            bits.bit_mask("transaction_id"),
            F.col("amount"),
        ),
        ("sender", F.col("sender_name"), *null_padding),
        ("receiver", F.col("receiver_name"), *null_padding),
    ]
    facts = join_dimensions(star).withColumn("sim_week", calendar.sim_week())
    return (
        facts.select(
            *group_columns,
            stack(["kind", "name", "word", "bit", "amount"], unpivot_rows),
        )
        .groupBy(*group_columns, "kind", "name", "word")
        .agg(
            F.expr("count_if(kind = 'id') AS facts"),
            bits.count_distinct("bit").alias("ids"),
            F.sum("amount").alias("amount"),
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("facts").alias("transaction_count"),
            F.sum("ids").alias("distinct_ids"),
            F.expr("count(name) FILTER (WHERE kind = 'sender') AS senders"),
            F.expr("count(name) FILTER (WHERE kind = 'receiver') AS receivers"),
            F.sum("amount").alias("total_amount"),
        )
    )


def _count_fact_load_rows(staged_payments: DataFrame) -> DataFrame:
    """Count fact load rows. The dimensions come from the same payments, so only null join keys are unmatched."""
    return staged_payments.selectExpr(
        "count(*) AS source_rows", "count(type, name_orig, name_dest) AS output_rows"
    )


def _count_star_join_rows(star: Star) -> DataFrame:
    """Count star join rows. Each fact fans out to the product of its match counts across all foreign keys."""
    dimension_keys = list(dict.fromkeys(FACT_KEYS.values()))
    key_counts = run_concurrently(
        star.facts.sparkSession,
        *(
            partial(materialize, vars(star)[dimension].groupBy(column).count())
            for dimension, column in dimension_keys
        ),
    )
    match_counts = dict(zip(dimension_keys, key_counts, strict=True))
    lookups = [
        (
            match_counts[dimension, column].renamed(
                **{column: key, "count": f"{key}_matches"}
            ),
            [key],
        )
        for key, (dimension, column) in FACT_KEYS.items()
    ]
    facts = lookup_each(star.facts, lookups, "left")
    fanout_expr = " * ".join(f"{key}_matches" for key in FACT_KEYS)
    return facts.selectExpr(
        "count(*) AS source_rows", f"coalesce(sum({fanout_expr}), 0) AS output_rows"
    )


def _count_macro_join_rows(
    staged_payments: DataFrame, observations: DataFrame
) -> DataFrame:
    days_df = (
        staged_payments.select(calendar.sim_day().alias("sim_day")).dropna().distinct()
    )
    joined_df = macro.with_calendar_month(days_df, "sim_day").join(
        macro.pivot_indicators_by_date(observations), "month", "left"
    )
    return joined_df.selectExpr(
        "count(*) AS source_rows", "count_if(has_both) AS output_rows"
    )
