"""Repair key constraint violations in a star schema whose source data is no longer available."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import require_same_row_count
from tallyhouse.operators.joins import lookup, lookup_each
from tallyhouse.operators.materialize import SizedFrame, checkpoint, materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import quality
from tallyhouse.warehouse.star import Star


@dataclass(frozen=True)
class _RepairedDimension:
    rows: DataFrame
    dropped: DataFrame
    # Maps each usable original id to its ``repaired_id``.
    moves: SizedFrame


def repair(source: Star, lake: Lake) -> Star:
    """Write the repaired ``wh_*`` tables, and the rejected rows with their ``reject_reason``.

    Raises unless every input fact is accounted for and the written tables pass all checks.
    """
    spark = lake.spark
    types, accounts = run_concurrently(
        spark,
        lambda: _repair_dimension(source.types, "type_name"),
        lambda: _repair_dimension(source.accounts, "name"),
    )
    classified_facts = _classify_facts(source.facts, types.moves, accounts.moves)
    facts = classified_facts.frame.filter("reject_reason IS NULL").select(
        *source.facts.columns
    )
    tables = {
        "wh_facts": facts,
        "wh_types": types.rows,
        "wh_accounts": accounts.rows,
        "wh_steps": source.steps.select("step")
        .union(facts.select("step"))
        .dropna()
        .distinct(),
        "quarantined_facts": classified_facts.frame.filter("reject_reason IS NOT NULL"),
        "dropped_types": types.dropped,
        "dropped_accounts": accounts.dropped,
    }
    written_tables = dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(lake.replace, *table) for table in tables.items())
            ),
        )
    )
    repaired = Star(*(written_tables[f"wh_{name}"] for name in vars(source)))
    source_rows, valid_rows, quarantined_rows, _, _ = run_concurrently(
        spark,
        source.facts.count,
        repaired.facts.count,
        written_tables["quarantined_facts"].count,
        lambda: quality.enforce_constraints(
            quality.build_constraint_report(written_tables)
        ),
        lambda: quality.enforce_gate(quality.build_gate_report(repaired)),
    )
    require_same_row_count(
        "The repair",
        source_rows,
        valid_rows + quarantined_rows + classified_facts.metrics["removed_copies"],
    )
    return repaired


def _repair_dimension(dimension: DataFrame, name_column: str) -> _RepairedDimension:
    """Drop rows with nulls and ids that map to multiple names, then keep the smallest remaining id for each name."""
    pair_counts_df = checkpoint(
        dimension.groupBy("id", name_column).agg(F.count("*").alias("copies"))
    )
    name_counts_df = (
        pair_counts_df.dropna()
        .groupBy("id")
        .agg(F.min(name_column).alias(name_column), F.count("*").alias("names"))
    )
    unambiguous_df = name_counts_df.filter("names = 1").drop("names")
    canonical_ids = materialize(
        unambiguous_df.groupBy(name_column).agg(F.min("id").alias("repaired_id"))
    )
    id_mapping = materialize(
        lookup(unambiguous_df, canonical_ids, [name_column]).select("id", "repaired_id")
    )
    reason = (
        F.when(F.isnull("id") | F.isnull(name_column), "missing_value")
        .when(F.isnull("repaired_id"), "ambiguous_id")
        .when(F.expr("id <> repaired_id"), "merged_id")
        .otherwise("repeated_row")
    )
    classified_df = lookup(pair_counts_df, id_mapping, ["id"], "left").withColumn(
        "reject_reason", reason
    )
    dropped_df = classified_df.withColumn(
        "copies", F.expr("copies - int(reject_reason = 'repeated_row')")
    ).filter("copies > 0")
    return _RepairedDimension(
        canonical_ids.frame.selectExpr("repaired_id AS id", name_column),
        dropped_df,
        id_mapping,
    )


def _classify_facts(
    facts: DataFrame, type_mapping: SizedFrame, account_mapping: SizedFrame
) -> SizedFrame:
    """Remap foreign keys and deduplicate the facts, adding each row's number of ``copies`` and any ``reject_reason``."""
    id_mappings = {
        "transaction_type_id": type_mapping,
        "sender_account_id": account_mapping,
        "receiver_account_id": account_mapping,
    }
    lookups = [
        (mapping.renamed(id=key, repaired_id=f"new_{key}"), [key])
        for key, mapping in id_mappings.items()
    ]
    remapped_df = lookup_each(facts, lookups, "left").withColumns(
        {key: F.coalesce(f"new_{key}", key) for key in id_mappings}
    )
    reason = (
        F.when(
            F.greatest(*map(F.isnull, quality.MANDATORY_FACT_COLUMNS)), "missing_value"
        )
        .when(F.col("amount") < 0, "negative_amount")
        .when(
            F.greatest(*(F.isnull(f"new_{key}") for key in id_mappings)), "unknown_key"
        )
    )
    row_counts_df = remapped_df.groupBy(
        *facts.columns, reason.alias("reject_reason")
    ).agg(F.count("*").alias("copies"))
    distinct_facts = materialize(
        row_counts_df, removed_copies=F.expr("coalesce(sum(copies - 1), 0)")
    )
    id_counts_df = (
        distinct_facts.frame.filter("reject_reason IS NULL")
        .groupBy("transaction_id")
        .count()
    )
    duplicate_ids = materialize(
        id_counts_df.filter("count > 1").selectExpr(
            "transaction_id", "'repeated_id' AS conflict"
        )
    )
    classified_df = lookup(
        distinct_facts.frame, duplicate_ids, ["transaction_id"], "left"
    )
    return distinct_facts.derive(
        classified_df.withColumn(
            "reject_reason", F.coalesce("reject_reason", "conflict")
        ).drop("conflict")
    )
