"""Full warehouse loads, which replace every table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import EmptyLoadError, WarehouseError
from tallyhouse.functions import ledger
from tallyhouse.functions.reshape import cast_to_schema, stack
from tallyhouse.ingest.register import REGISTRY_TABLE
from tallyhouse.operators.blocks import (
    BLOCK_COL,
    BLOCK_SET_COL,
    repartition_by_block,
    replicate_to_blocks,
    collect_block_set,
)
from tallyhouse.operators.joins import hot_keys_from_counts
from tallyhouse.operators.materialize import SizedFrame, store
from tallyhouse.operators.ordering import assign_blocks
from tallyhouse.schemas import REJECTED_PAYMENTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import star
from tallyhouse.warehouse.draft import Draft, drafting
from tallyhouse.warehouse.stored import (
    ACCOUNT_DIM_TABLE,
    COMPLAINTS_TABLE,
    FACTS_TABLE,
    HOURLY_TOTALS_TABLE,
    REJECTED_TABLE,
    TIME_DIM_TABLE,
    TYPE_DIM_TABLE,
    Warehouse,
)
from tallyhouse.warehouse.transform import transform


def load(
    lake: Lake,
    payments: DataFrame,
    complaints: DataFrame | None = None,
    reload: bool = False,
    allow_empty: bool | None = None,
    file_register: DataFrame | None = None,
) -> Warehouse:
    """Rebuild the warehouse, reconcile row counts, run the quality gate, and publish the tables and views.

    ``payments`` may be staged or already transformed, and ``complaints`` must have one row per id. Schema
    changes to live tables require ``reload``. A load with no facts fails unless ``allow_empty`` is true;
    by default it fails only if it would replace existing facts. Dimension ids depend on the full set of
    names, so the tables are always rebuilt together. Safe to rerun after an interruption.
    """
    live = Warehouse.live(lake)
    payments, blocks = assign_blocks(payments, "payment_id")
    stats = _compute_load_stats(payments, blocks)
    if not stats.metrics["valid_rows"]:
        _check_empty_load_allowed(lake, allow_empty)
    tables = _build_tables(payments, blocks, stats) | _get_optional_tables(
        complaints, file_register
    )
    if live and not reload:
        for name, df in tables.items():
            if (
                name in live.version.schemas
                and live.schema(name).simpleString() != df.schema.simpleString()
            ):
                raise WarehouseError(
                    f"The stored table {name} has other columns; reload to recreate it"
                )
    with drafting(lake, "full", live) as draft:
        _write_tables(draft, tables, stats.metrics["source_rows"], tasks=blocks)
    stats.release()
    return Warehouse(lake, draft.version)


def import_star_schema(
    lake: Lake,
    source: star.Star,
    allow_empty: bool | None = None,
    gate: bool = True,
    complaints: DataFrame | None = None,
    file_register: DataFrame | None = None,
) -> Warehouse:
    """Publish an externally built star schema as the live warehouse, under the same rules as :func:`load`.

    If ``gate`` is false, the data is imported as is, and analyses skip its invalid facts.
    """
    live = Warehouse.live(lake)
    source_rows = source.facts.count()
    if not source_rows:
        _check_empty_load_allowed(lake, allow_empty)
    staged_names = {name: staged for staged, name in star.BALANCE_NAMES.items()}
    staged_df = source.with_payment_ids().facts.withColumnsRenamed(staged_names)
    enriched_df = staged_df.withColumns(
        {"log_amount": ledger.log_amount(), "balance_drain": ledger.balance_drain()}
    )
    facts = enriched_df.withColumnsRenamed(star.BALANCE_NAMES).select(
        *star.FACT_COLUMNS
    )
    steps = (
        star.build_time_dimension(source.steps)
        if gate
        else star.with_calendar(source.steps.select("step"))
    )
    tables = {
        FACTS_TABLE: facts,
        TYPE_DIM_TABLE: source.types,
        ACCOUNT_DIM_TABLE: source.accounts,
        TIME_DIM_TABLE: steps,
    }
    with drafting(lake, "copy", live) as draft:
        _write_tables(
            draft,
            tables | _get_optional_tables(complaints, file_register),
            source_rows,
            gate,
        )
    return Warehouse(lake, draft.version)


def copy(lake: Lake, source: Warehouse) -> Warehouse:
    """Copy all tables of ``source`` into ``lake`` as a single load, preserving every row and id.

    Copying a warehouse into its own lake compacts the small files left by repeated appends.
    """
    live = source if source.lake == lake else Warehouse.live(lake)
    tables = {
        name: source.table(name)
        for name in source.version.schemas
        if name != HOURLY_TOTALS_TABLE
    }
    with drafting(lake, "copy", live) as draft:
        _write_tables(
            draft,
            tables,
            source.version.fact_rows + source.table(REJECTED_TABLE).count(),
            source.version.is_checked,
        )
        draft.version.is_extended = source.version.is_extended
    return Warehouse(lake, draft.version)


def build_facts(
    transformed: DataFrame,
    types: SizedFrame,
    accounts: SizedFrame,
    find_hot: Callable | None = None,
) -> DataFrame:
    """Build fact rows from the valid transformed payments."""
    facts = star.with_dimension_keys(
        transformed.filter(ledger.is_valid()), types, accounts, find_hot
    )
    return facts.select(*star.FACT_COLUMNS)


def get_invalid_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that fail validation, each with its ``reject_reason``."""
    invalid_df = payments.withColumn("reject_reason", ledger.reject_reason()).filter(
        "reject_reason IS NOT NULL"
    )
    return cast_to_schema(invalid_df, REJECTED_PAYMENTS)


def _get_optional_tables(
    complaints: DataFrame | None, file_register: DataFrame | None
) -> dict[str, DataFrame]:
    return {
        name: df
        for name, df in {
            COMPLAINTS_TABLE: complaints,
            REGISTRY_TABLE: file_register,
        }.items()
        if df is not None
    }


def _compute_load_stats(payments: DataFrame, blocks: int) -> SizedFrame:
    """Compute the statistics for the dimensions, hot key detection and reconciliation in a single scan.

    Rows with a ``step`` hold the payment count for type ``name`` in that step. Rows with a null step hold the blocks
    in which account ``name`` appears as sender or receiver. Invalid payments are counted under a null name.
    """
    name_columns = ["name_orig", "name_dest", "type"]
    masked_df = payments.select(
        BLOCK_COL,
        *(
            F.when(ledger.is_valid(), F.col(name)).alias(name)
            for name in (*name_columns, "step")
        ),
    )
    unpivot_rows = [
        (
            F.col(column),
            F.when(F.lit(column == "type"), F.col("step")),
            column == "type",
        )
        for column in name_columns
    ]
    grouped = masked_df.select(
        BLOCK_COL, stack(["name", "step", "type"], unpivot_rows)
    ).groupBy("name", "step")
    return store(
        grouped.agg(F.count_if("type").alias("type"), collect_block_set(blocks)),
        source_rows=F.expr("coalesce(sum(type), 0)"),
        valid_rows=F.expr("sum(if(name IS NULL, 0, type))"),
    )


def _build_tables(
    payments: DataFrame, blocks: int, stats: SizedFrame
) -> dict[str, DataFrame]:
    """Build the fact, dimension and rejected payment tables, keyed by name, without writing them."""
    step_stats_df = stats.frame.filter("step IS NOT NULL")
    account_stats_df = stats.frame.filter("step IS NULL AND name IS NOT NULL")

    def find_hot_keys(on: Sequence[str]) -> list[int]:
        counts_df = step_stats_df.groupBy("name").agg(F.sum("type").alias("type"))
        return hot_keys_from_counts(
            counts_df, ["name"], on[0], stats.metrics["source_rows"]
        )

    types, accounts = run_concurrently(
        payments.sparkSession,
        lambda: star.build_type_dimension(step_stats_df.selectExpr("name AS type")),
        lambda: star.assign_account_ids(account_stats_df.select("name", BLOCK_SET_COL)),
    )
    transformed = (
        repartition_by_block(payments, blocks)
        if "transaction_id" in payments.columns
        else transform(payments, blocks)
    )
    return {
        FACTS_TABLE: build_facts(
            transformed, types, replicate_to_blocks(accounts, blocks), find_hot_keys
        ),
        REJECTED_TABLE: get_invalid_payments(payments),
        TYPE_DIM_TABLE: types.frame,
        ACCOUNT_DIM_TABLE: accounts.frame.drop(BLOCK_SET_COL),
        TIME_DIM_TABLE: star.build_time_dimension(step_stats_df),
    }


def _check_empty_load_allowed(lake: Lake, allow_empty: bool | None) -> None:
    if allow_empty is None:
        live = Warehouse.live(lake)
        allow_empty = not live or not live.parts(FACTS_TABLE)
    if not allow_empty:
        raise EmptyLoadError(
            f"The load has no facts, so the warehouse in {lake.root} stays as it is"
        )


def _write_tables(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    source_rows: int,
    gate: bool = True,
    tasks: int | None = None,
) -> None:
    other_writes = (
        partial(draft.add, name, df)
        for name, df in tables.items()
        if name != FACTS_TABLE
    )
    facts, *_ = run_concurrently(
        draft.lake.spark,
        lambda: draft.write_facts(tables[FACTS_TABLE], source_rows, tasks),
        *other_writes,
    )
    draft.accept_facts(facts, source_rows, gate)
