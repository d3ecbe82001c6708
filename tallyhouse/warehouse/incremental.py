"""Incrementally load new payments into a warehouse without modifying existing rows or ids.

An append follows the same workflow as any other load (:mod:`draft`), but its folder holds only the new rows.
Appends are idempotent: a run can be interrupted at any point or repeated and still produce the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.errors import WarehouseError
from tallyhouse.functions import ledger
from tallyhouse.functions.reshape import cast_to_schema
from tallyhouse.ingest import deliveries, register
from tallyhouse.ingest.payments import inspect_new_files, parse_payments
from tallyhouse.operators.blocks import replicate_to_blocks
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, materialize, measure
from tallyhouse.operators.ordering import assign_blocks, number_rows, number_sorted
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files as file_system
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import star
from tallyhouse.warehouse.draft import Draft, drafting, finish_noop_load
from tallyhouse.warehouse.history import LoadHistory, Load, Version
from tallyhouse.warehouse.stored import (
    ACCOUNT_DIM_TABLE,
    COMPLAINTS_TABLE,
    EMPTY_TABLE_SCHEMAS,
    REJECTED_TABLE,
    TIME_DIM_TABLE,
    TYPE_DIM_TABLE,
    Warehouse,
)
from tallyhouse.warehouse.transform import with_features

DELIVERED_RECORDS_TABLE = "ingested_payments"
DELIVERED_FILES_TABLE = "payments_files"


def open_for_append(lake: Lake) -> Warehouse | None:
    """Return the live warehouse in ``lake``, or None if a new one can be created. Raise if appending is not possible."""
    if live := Warehouse.live(lake):
        for table, expected_schema in EMPTY_TABLE_SCHEMAS.items():
            if table != COMPLAINTS_TABLE and set(live.schema(table).names) != set(
                expected_schema.names
            ):
                raise WarehouseError(
                    f"The stored table {table} has other columns and cannot be extended; reload first"
                )
        return live
    if file_system.exists(lake.spark, lake.path("wh_facts")):
        raise WarehouseError(
            f"{lake.root} holds a star schema that no load has published; append to a copy of it"
        )
    if Warehouse.exists(lake) and {
        load.kind for load in LoadHistory(lake).loads().values()
    } != {"delivery"}:
        raise WarehouseError(
            f"The load into {lake.root} was never finished; run it again before appending"
        )
    return None


def get_file_register(warehouse: Warehouse) -> register.FileRegistry:
    """Return the warehouse's file registry, which also assigns file numbers for later deliveries."""
    return register.FileRegistry(
        warehouse.file_register(), warehouse.version.last_payment_id
    )


def append_delivery(lake: Lake, files: CsvFiles, strict: bool = False) -> Warehouse:
    """Ingest the payment files that are new to the warehouse in ``lake``, and append their payments.

    A file whose name is already registered adds no payments. If its content has changed, its records are
    quarantined. If an earlier run staged a delivery but was interrupted, that delivery is completed first.
    """
    live = _resume_interrupted_delivery(lake, open_for_append(lake))
    with deliveries.failing_as_ingest("transactions"):
        checked_files = inspect_new_files(
            files, get_file_register(live or Warehouse(lake, Version(0))), strict
        )
    if live and not checked_files.rows:
        return finish_noop_load(live)
    with drafting(lake, "delivery", live, base=live) as draft:
        stage(draft, files, checked_files)
        LoadHistory(lake).update(draft.load.load_no, staged=draft.load.load_no)
        extend(draft, add_staged_to_draft(draft, draft.load))
    return Warehouse(lake, draft.version)


def append_payments(live: Warehouse, payments_df: DataFrame) -> Warehouse:
    """Append staged payments, using ``payment_id`` to skip those already in the warehouse.

    Invalid payments go to ``rejected_transactions``. A payment whose id already exists with a different
    step or amount is also rejected, with the reason ``conflicting_id``.
    """
    in_id_range = F.col("payment_id").between(
        *payments_df.agg(F.min("payment_id"), F.max("payment_id")).first()
    )
    existing_df = live.star.facts.filter(in_id_range).selectExpr(
        "payment_id", "struct(step, amount) AS stored"
    )
    rejected_ids_df = (
        live.table(REJECTED_TABLE).filter(in_id_range).select("payment_id")
    )
    existing, rejected_ids = run_concurrently(
        live.lake.spark, lambda: measure(existing_df), lambda: measure(rejected_ids_df)
    )
    new_df = payments_df.withColumn("reject_reason", ledger.reject_reason())
    if existing.rows:
        new_df = lookup(new_df, existing, ["payment_id"], "left", hot=()).filter(
            "stored IS DISTINCT FROM struct(step, amount)"
        )
        new_df = new_df.withColumn(
            "reject_reason",
            F.expr("coalesce(reject_reason, nvl2(stored, 'conflicting_id', NULL))"),
        )
    if rejected_ids.rows:
        new_df = lookup(new_df, rejected_ids, ["payment_id"], "left_anti", hot=())
    if new_df.isEmpty():
        return finish_noop_load(live)
    with drafting(live.lake, "append", live, base=live) as draft:
        extend(draft, new_df.drop("stored"))
    return Warehouse(live.lake, draft.version)


def append_ingested(
    live: Warehouse, payments_df: DataFrame, source_files_df: DataFrame
) -> Warehouse:
    """Like :func:`append_delivery`, but for separately ingested payments with registry entries in ``source_files_df``.

    Each ingest numbers its files from 1, so payment ids are reassigned from the warehouse's file registry.
    """
    registry = get_file_register(live)
    incoming_files_df = source_files_df.selectExpr(
        "file_name", "checksum", "file_no AS staged_no"
    )
    new_files = registry.number(
        materialize(registry.match(incoming_files_df).filter("is_new")),
        order="staged_no",
    )
    if not new_files.rows:
        return finish_noop_load(live)
    decoded_df = payments_df.withColumns(
        register.decode_payment_id()
    ).withColumnRenamed("file_no", "staged_no")
    reject_reason = F.when(F.col("is_changed"), "changed_file").otherwise(
        ledger.reject_reason()
    )
    column_updates = {
        "payment_id": register.payment_id(),
        "reject_reason": reject_reason,
    }
    new_df = lookup(decoded_df, new_files, ["staged_no"]).withColumns(column_updates)
    with drafting(live.lake, "append", live, base=live) as draft:
        draft.add(register.REGISTRY_TABLE, register.get_new_entries(new_files))
        extend(draft, new_df)
    return Warehouse(live.lake, draft.version)


def stage(draft: Draft, files: CsvFiles, checked_files: SizedFrame) -> None:
    """Write the parsed records, file report and registry entries for ``checked_files`` to the draft's folder."""
    tables = {
        DELIVERED_RECORDS_TABLE: deliveries.with_outcome(
            parse_payments(files, checked_files, quarantine_known=False)
        ),
        DELIVERED_FILES_TABLE: checked_files.frame.select(
            *deliveries.FILE_REPORT_COLUMNS
        ),
        register.REGISTRY_TABLE: register.get_new_entries(checked_files),
    }
    with deliveries.failing_as_ingest("transactions"):
        run_concurrently(
            draft.lake.spark,
            *(partial(draft.folder.replace, *table) for table in tables.items()),
        )


def add_staged_to_draft(draft: Draft, source_load: Load) -> DataFrame:
    """Add the tables that :func:`stage` wrote for ``source_load`` to the draft, and return the staged payments."""
    folder = draft.lake.within(source_load.folder)
    table_names = (
        DELIVERED_RECORDS_TABLE,
        DELIVERED_FILES_TABLE,
        register.REGISTRY_TABLE,
    )
    tables = run_concurrently(
        draft.lake.spark, *(partial(folder.read, name) for name in table_names)
    )
    for name, df in zip(table_names, tables, strict=True):
        draft.include(name, df, source_load)
    return deliveries.get_staged_rows(tables[0])


def extend(draft: Draft, payments_df: DataFrame, order: str = "payment_id") -> None:
    """Append payments to a draft, inserting any missing dimension rows.

    Valid payments become facts with ids assigned by the ``order`` column; the rest are rejected. An existing
    ``reject_reason`` column is used as is.
    """
    if "reject_reason" not in payments_df.columns:
        payments_df = payments_df.withColumn("reject_reason", ledger.reject_reason())
    base, (valid_df, num_blocks) = draft.base, assign_blocks(
        payments_df.filter("reject_reason IS NULL"), order
    )

    def get_or_create_ids(table: str, names_df: DataFrame) -> SizedFrame:
        return _extend_dimension(
            base.table(table), names_df, partial(draft.add, table)
        )[1]

    def build_account_lookup() -> SizedFrame:
        account_names_df = materialize(
            star.get_account_names(valid_df, num_blocks)
        ).frame
        account_ids = get_or_create_ids(
            ACCOUNT_DIM_TABLE, account_names_df.select("name")
        )
        return replicate_to_blocks(
            account_ids.derive(lookup(account_names_df, account_ids, ["name"], hot=())),
            num_blocks,
        )

    type_lookup, account_lookup, numbered_df, source_rows, _, _ = run_concurrently(
        draft.lake.spark,
        lambda: get_or_create_ids(TYPE_DIM_TABLE, star.get_type_names(valid_df)),
        build_account_lookup,
        lambda: number_rows(
            valid_df,
            order,
            "transaction_id",
            after=base.last_transaction_id,
            blocks=num_blocks,
        ),
        payments_df.count,
        lambda: draft.add(
            TIME_DIM_TABLE,
            star.build_time_dimension(valid_df).join(
                base.table(TIME_DIM_TABLE), "step", "left_anti"
            ),
        ),
        lambda: draft.add(
            REJECTED_TABLE,
            cast_to_schema(
                payments_df.filter("reject_reason IS NOT NULL"),
                schemas.REJECTED_PAYMENTS,
            ),
        ),
    )
    facts_df = star.with_dimension_keys(
        with_features(numbered_df), type_lookup, account_lookup
    ).select(*star.FACT_COLUMNS)
    draft.accept_facts(
        draft.write_facts(facts_df, source_rows, num_blocks), source_rows
    )
    draft.version.is_extended = True


def upsert_accounts(
    lake: Lake, accounts_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Insert new accounts from valid payments into ``wh_accounts``; ``is_new`` flags the rows added by this run.

    The table is initialized from ``accounts_df``, and each run appends a batch.
    """
    write_batch = partial(lake.write_batch, "wh_accounts")
    existing_df = (
        lake.read_all_batches("wh_accounts", accounts_df.schema)
        if lake.batches("wh_accounts")
        else write_batch(accounts_df)
    )
    inserted_df, _ = _extend_dimension(
        existing_df,
        star.get_account_names(payments_df.filter(ledger.is_valid())),
        write_batch,
    )
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        inserted_df.withColumn("is_new", F.lit(True))
    )


def get_delivered_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts loaded from delivered files, with their dimension names and source file lineage."""
    facts_df = star.join_dimensions(warehouse.star).withColumns(
        register.decode_payment_id()
    )
    return lookup(facts_df, measure(warehouse.file_register()), ["file_no"]).select(
        *(
            "transaction_id",
            "delivery_no",
            "file_name",
            "record_no",
            "step",
            "type_name",
            "amount",
        ),
        *(
            "sender_account_id",
            "sender_name",
            "receiver_account_id",
            "receiver_name",
            "is_fraud",
        ),
    )


def _extend_dimension(
    dimension_df: DataFrame,
    names_df: DataFrame,
    write_rows: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, SizedFrame]:
    """Write the names missing from a dimension, with surrogate keys assigned in name order after the maximum id.

    Returns the inserted rows and a name-to-id lookup for all of ``names_df``, using the lowest id if a name
    has several. Unless ``names_df`` is large, the existing dimension is scanned but not shuffled.
    """
    (natural_key,) = names_df.columns
    incoming_names, (max_id,) = run_concurrently(
        names_df.sparkSession,
        lambda: materialize(names_df),
        dimension_df.agg(F.max("id")).first,
    )
    matched_df = lookup(
        dimension_df.dropna(subset="id"), incoming_names, [natural_key], "left_semi"
    )
    existing_ids = materialize(
        matched_df.groupBy(natural_key).agg(F.min("id").alias("id"))
    )
    new_ids = number_sorted(
        lookup(incoming_names.frame, existing_ids, [natural_key], "left_anti", hot=()),
        [natural_key],
        "id",
        after=max_id or 0,
    )
    inserted_df = write_rows(new_ids.frame.to(dimension_df.schema))
    return inserted_df, SizedFrame(
        existing_ids.frame.unionByName(inserted_df),
        existing_ids.rows + new_ids.rows,
        existing_ids.size + new_ids.size,
    )


def _resume_interrupted_delivery(
    lake: Lake, live: Warehouse | None
) -> Warehouse | None:
    loads = LoadHistory(lake).loads()
    newer_loads = (
        load
        for load in loads.values()
        if not live or load.load_no > live.version.load_no
    )
    last_staged_load = max(
        (load for load in newer_loads if load.staged),
        key=lambda load: load.load_no,
        default=None,
    )
    if not last_staged_load or last_staged_load.outcome in ("refused", "expired"):
        return live
    with drafting(
        lake, "delivery", live, base=live, staged=last_staged_load.staged
    ) as draft:
        extend(draft, add_staged_to_draft(draft, loads[last_staged_load.staged]))
    return Warehouse(lake, draft.version)
