"""The write-audit-publish workflow used for every warehouse change.

New data is written alongside the live tables, validated, and then published. Readers always see a consistent
version, and a failed or interrupted load leaves the last good version in place.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis import volumes
from tallyhouse.errors import QualityGateError, TallyhouseError
from tallyhouse.functions import calendar
from tallyhouse.functions.reshape import cast_to_schema
from tallyhouse.operators.constraints import require_same_row_count
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize
from tallyhouse.schemas import TOTALS
from tallyhouse.session import parallelism, run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import quality, sql_catalog
from tallyhouse.warehouse.history import LoadHistory, Load, Partition, Version
from tallyhouse.warehouse.star import Star
from tallyhouse.warehouse.stored import (
    ACCOUNT_DIM_TABLE,
    FACTS_TABLE,
    HOURLY_TOTALS_TABLE,
    REJECTED_TABLE,
    TIME_DIM_TABLE,
    TYPE_DIM_TABLE,
    Warehouse,
)

logger = logging.getLogger(__name__)

# Below this many rows per task, rebalance the facts by day before writing to avoid small files.
_MIN_FACTS_PER_TASK = 500_000


class Draft:
    """An unpublished warehouse version being written by a load. Starts from ``base``, or empty if there is none."""

    def __init__(self, lake: Lake, load: Load, base: Warehouse | None):
        self.lake = lake
        self.load = load
        self.folder = lake.within(load.folder)
        self.base = base or Warehouse(lake, Version(0))
        self.version = replace(deepcopy(self.base.version), load_no=load.load_no)
        self._is_removed = F.lit(False)

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to any table other than the fact table, and return them as written."""
        written_df = self.folder.replace(table, self._conformed(table, rows))
        self.include(table, written_df, self.load)
        return written_df

    def include(self, table: str, rows: DataFrame, source_load: Load) -> None:
        """Register the ``rows`` already written by ``source_load`` as a partition of ``table``."""
        self.version.schemas.setdefault(table, rows.schema.jsonValue())
        self.version.parts.setdefault(table, []).append(
            Partition(f"{source_load.folder}/{table}.parquet", source_load.load_no)
        )

    def remove_days(self, first: int, last: int) -> None:
        """Exclude the existing fact partitions for days ``first`` to ``last`` inclusive from the draft."""
        self._is_removed = calendar.sim_day().between(first, last)
        self.version.parts[FACTS_TABLE] = [
            part
            for part in self.base.parts(FACTS_TABLE)
            if not part.lies_within(first, last)
        ]

    def write_facts(
        self, facts: DataFrame, estimated_rows: int, tasks: int | None = None
    ) -> DataFrame:
        """Write ``facts`` partitioned by day. They are not part of the draft until :meth:`accept_facts` is called.

        ``tasks`` is the number of tasks that the rows are distributed across, if known.
        """
        facts = self._conformed(FACTS_TABLE, facts)
        dated_df = facts.withColumn("sim_day", calendar.sim_day())
        if estimated_rows < _MIN_FACTS_PER_TASK * (
            tasks or parallelism(self.lake.spark)
        ):
            dated_df = dated_df.hint("rebalance", "sim_day")
        self.version.schemas.setdefault(FACTS_TABLE, facts.schema.jsonValue())
        return self.folder.replace(
            FACTS_TABLE, dated_df.sortWithinPartitions("sim_day", "step"), "sim_day"
        ).drop("sim_day")

    def accept_facts(
        self, written_df: DataFrame, source_rows: int, gate: bool = True
    ) -> None:
        """Validate and register the new facts, and update the hourly totals. Call after all tables are written.

        The new fact and rejected payment counts must sum to ``source_rows``. Existing facts have already passed
        the quality gate, so it is enough that the new facts pass it and have higher ids.
        """
        self.version.is_checked &= gate
        draft_warehouse = Warehouse(self.lake, self.version)
        new_star = Star(
            written_df,
            *map(
                draft_warehouse.table,
                (TYPE_DIM_TABLE, ACCOUNT_DIM_TABLE, TIME_DIM_TABLE),
            ),
        )
        new_rejected_parts = [
            part
            for part in draft_warehouse.parts(REJECTED_TABLE)
            if part.load_no == self.load.load_no
        ]
        daily_stats, (rejected_count, max_rejected_id), existing_count, _, _ = (
            run_concurrently(
                self.lake.spark,
                lambda: self._tally_days(written_df),
                draft_warehouse.table(REJECTED_TABLE, new_rejected_parts)
                .selectExpr("count(*)", "max(payment_id)")
                .first,
                draft_warehouse.table(FACTS_TABLE).count,
                lambda: gate
                and quality.enforce_gate(
                    quality.build_gate_report(self._with_used_accounts(new_star))
                ),
                lambda: self._update_totals(new_star, draft_warehouse),
            )
        )
        loaded_count = sum(stats.rows for stats in daily_stats)
        require_same_row_count(
            "The fact load", source_rows, loaded_count + rejected_count
        )
        require_same_row_count(
            "Keeping the earlier facts", self.version.fact_rows, existing_count
        )
        if existing_count and (
            reused_id_count := sum(stats.reused_ids for stats in daily_stats)
        ):
            raise QualityGateError("duplicate_ids", reused_id_count)
        self.version.parts[FACTS_TABLE] = draft_warehouse.parts(FACTS_TABLE) + [
            Partition(
                f"{self.load.folder}/{FACTS_TABLE}.parquet/{stats.folder}",
                self.load.load_no,
                stats.day,
                stats.rows,
                stats.last_id,
            )
            for stats in daily_stats
        ]
        payment_ids = (
            self.version.last_payment_id,
            max_rejected_id,
            *(stats.last_payment for stats in daily_stats),
        )
        self.version.last_payment_id = max(filter(None, payment_ids), default=0)
        logger.info(
            "Load %d has %d payments and rejects %d",
            self.load.load_no,
            loaded_count,
            rejected_count,
        )

    def _conformed(self, table: str, rows: DataFrame) -> DataFrame:
        return (
            cast_to_schema(rows, self.base.schema(table))
            if table in self.base.version.schemas
            else rows
        )

    def _tally_days(self, facts: DataFrame) -> list:
        agg_exprs = [
            "'sim_day=' || coalesce(string(day), '__HIVE_DEFAULT_PARTITION__') AS folder",
            "count(*) AS rows",
            "max(transaction_id) AS last_id",
            "max(payment_id) AS last_payment",
            f"count_if(transaction_id <= {self.base.last_transaction_id}) AS reused_ids",
        ]
        return (
            facts.withColumn("day", calendar.sim_day())
            .groupBy("day")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )

    def _with_used_accounts(self, new_star: Star) -> Star:
        """Filter the account dimension to the accounts referenced by the new facts, if its ids have gaps.

        With non-contiguous ids, the quality gate would otherwise shuffle every account, even for a small load.
        """
        ids_are_contiguous = "count(id) - 1 = try_subtract(max(id), min(id))"
        if (
            not self.base.parts(ACCOUNT_DIM_TABLE)
            or new_star.accounts.selectExpr(ids_are_contiguous).first()[0]
        ):
            return new_star
        referenced_ids_df = new_star.facts.selectExpr(
            "explode(array(sender_account_id, receiver_account_id)) AS id"
        ).distinct()
        return replace(
            new_star,
            accounts=lookup(
                new_star.accounts,
                materialize(referenced_ids_df),
                ["id"],
                "left_semi",
                hot=(),
            ),
        )

    def _update_totals(self, new_star: Star, draft_warehouse: Warehouse) -> None:
        """Update the hourly totals, pre-aggregating by type id so only the aggregates are joined to type names."""
        existing_totals_df = self.base.table(HOURLY_TOTALS_TABLE).filter(
            ~self._is_removed
        )
        if not self.version.is_checked:
            # Recompute from all facts: an unvalidated fact may reference a type id that was only just assigned.
            full_star = replace(
                new_star, facts=draft_warehouse.table(FACTS_TABLE).union(new_star.facts)
            )
            new_star = quality.filter_valid_rows(full_star)
            existing_totals_df = existing_totals_df.limit(0)
        facts_df = new_star.facts.withColumnRenamed("transaction_type_id", "type_name")
        totals_by_id_df = volumes.hourly_totals(volumes.select_measures(facts_df))
        new_totals_df = (
            totals_by_id_df.withColumnRenamed("type_name", "id")
            .join(new_star.types, "id")
            .select(*TOTALS.names)
        )
        totals_df = self.folder.replace(
            HOURLY_TOTALS_TABLE,
            volumes.hourly_totals(new_totals_df.union(existing_totals_df)),
        )
        self.include(HOURLY_TOTALS_TABLE, totals_df, self.load)
        self.version.parts[HOURLY_TOTALS_TABLE] = [
            replace(self.version.parts[HOURLY_TOTALS_TABLE][-1], rows=totals_df.count())
        ]


@contextmanager
def drafting(
    lake: Lake,
    kind: str,
    live: Warehouse | None,
    base: Warehouse | None = None,
    staged: int | None = None,
) -> Iterator[Draft]:
    """Start a load of the given ``kind`` and yield its draft, which replaces ``live`` if the block succeeds."""
    history = LoadHistory(lake)
    draft = Draft(
        lake, history.begin(kind, [base.version.load_no] if base else [], staged), base
    )
    try:
        yield draft
        history.publish(draft.version, replaces=live and live.version)
    except Exception as error:
        history.update(
            draft.load.load_no,
            outcome="refused" if isinstance(error, TallyhouseError) else "stopped",
        )
        raise
    warehouse = Warehouse(lake, draft.version)
    warehouse.publish_views()
    sql_catalog.refresh(warehouse)


def finish_noop_load(live: Warehouse) -> Warehouse:
    """Finish a no-op load, refreshing the catalog in case an earlier run was interrupted just after publishing."""
    sql_catalog.refresh_if_stale(live)
    return live
