"""Build the star schema's dimension and fact tables, and join them for reading."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import calendar
from tallyhouse.operators.blocks import (
    BLOCK_COL,
    repartition_by_block,
    replicate_to_blocks,
    collect_block_set,
)
from tallyhouse.operators.joins import hot_keys, lookup, lookup_each
from tallyhouse.operators.materialize import SizedFrame, measure
from tallyhouse.operators.ordering import assign_blocks, number_sorted
from tallyhouse.schemas import FACTS
from tallyhouse.session import run_concurrently

BALANCE_NAMES = {
    "old_balance_org": "old_balance_sender",
    "new_balance_org": "new_balance_sender",
    "old_balance_dest": "old_balance_receiver",
    "new_balance_dest": "new_balance_receiver",
}

FACT_COLUMNS = tuple(FACTS.names)


@dataclass(frozen=True)
class Star:
    """A fact table and its three dimensions, not necessarily validated."""

    facts: DataFrame
    types: DataFrame
    accounts: DataFrame
    steps: DataFrame

    def with_payment_ids(self) -> Star:
        """Return the star schema with a null ``payment_id`` column added to the facts if it is missing."""
        if "payment_id" in self.facts.columns:
            return self
        return replace(
            self, facts=self.facts.withColumn("payment_id", F.lit(None).cast("long"))
        )


def build_time_dimension(payments: DataFrame) -> DataFrame:
    """Build the time dimension, with the day, week and hour of each distinct step."""
    return with_calendar(payments.select("step").distinct())


def with_calendar(steps: DataFrame) -> DataFrame:
    """Add the day, week and hour of each ``step``."""
    return steps.withColumns(
        {
            "sim_day": calendar.sim_day(),
            "sim_week": calendar.sim_week(),
            "hour_of_day": calendar.hour_of_day(),
        }
    )


def get_type_names(payments: DataFrame) -> DataFrame:
    """Return the distinct transaction types as ``type_name``."""
    return payments.select(F.col("type").alias("type_name")).distinct()


def get_account_names(payments: DataFrame, blocks: int | None = None) -> DataFrame:
    """Return the distinct senders and receivers as ``name``, with their block sets if a ``blocks`` count is given."""
    name = F.explode(F.array("name_orig", "name_dest")).alias("name")
    if blocks:
        return (
            payments.select(name, BLOCK_COL)
            .groupBy("name")
            .agg(collect_block_set(blocks))
        )
    return payments.select(name).distinct()


def build_type_dimension(payments: DataFrame) -> SizedFrame:
    """Build one row per type, with a surrogate key ``id`` numbered from 1 in name order."""
    types = number_sorted(get_type_names(payments), ["type_name"], "id")
    return types.derive(types.frame.withColumn("id", F.col("id").cast("int")))


def build_account_dimension(
    payments: DataFrame, blocks: int | None = None
) -> SizedFrame:
    """Build one row per account, with ``id`` numbered from 1 in name order. May be larger than the fact table."""
    return assign_account_ids(get_account_names(payments, blocks))


def assign_account_ids(names: DataFrame) -> SizedFrame:
    """Assign surrogate keys to distinct ``name`` values, as in :func:`build_account_dimension`."""
    return number_sorted(names, ["name"], "id")


def with_dimension_keys(
    payments: DataFrame,
    types: SizedFrame,
    accounts: SizedFrame,
    find_hot: Callable | None = None,
) -> DataFrame:
    """Replace type, sender and receiver with their surrogate keys, and rename the balance columns by role."""
    dimensions = [
        (accounts.renamed(id="sender_account_id", name="name_orig"), ["name_orig"]),
        (accounts.renamed(id="receiver_account_id", name="name_dest"), ["name_dest"]),
        (types.renamed(id="transaction_type_id", type_name="type"), ["type"]),
    ]
    joined_df = lookup_each(payments, dimensions, find_hot=find_hot)
    return joined_df.drop("type", "name_orig", "name_dest").withColumnsRenamed(
        BALANCE_NAMES
    )


def join_dimensions(star: Star) -> DataFrame:
    """Inner join the facts to the dimensions, adding ``sim_day``, ``type_name``, ``sender_name`` and ``receiver_name``."""
    steps, types, accounts = run_concurrently(
        star.facts.sparkSession,
        *(
            partial(measure, dimension)
            for dimension in (star.steps.select("step"), star.types, star.accounts)
        ),
    )
    facts, accounts = (
        (star.facts, accounts)
        if accounts.is_small
        else _colocate_facts_and_accounts(star.facts, accounts)
    )
    dimensions = [
        (
            accounts.renamed(id="sender_account_id", name="sender_name"),
            ["sender_account_id"],
        ),
        (
            accounts.renamed(id="receiver_account_id", name="receiver_name"),
            ["receiver_account_id"],
        ),
        (types.renamed(id="transaction_type_id"), ["transaction_type_id"]),
        (steps, ["step"]),
    ]
    joined_df = lookup_each(facts, dimensions, find_hot=partial(hot_keys, star.facts))
    return joined_df.drop(BLOCK_COL).withColumn("sim_day", calendar.sim_day())


def prepare_facts_for_analysis(star: Star, with_names: bool = False) -> DataFrame:
    """Return the facts of a validated warehouse in the schema that the analyses expect.

    Unless ``with_names`` is set, account ids are used in place of names to avoid two large joins.
    """
    if with_names:
        facts = join_dimensions(star)
        sender_column = "sender_name"
        receiver_column = "receiver_name"
    else:
        types = measure(star.types).renamed(id="transaction_type_id")
        facts = lookup(star.facts, types, ["transaction_type_id"]).withColumn(
            "sim_day", calendar.sim_day()
        )
        sender_column = "sender_account_id"
        receiver_column = "receiver_account_id"
    renames = {sender_column: "name_orig", receiver_column: "name_dest"}
    return facts.withColumnsRenamed(
        renames | {stored: staged for staged, stored in BALANCE_NAMES.items()}
    )


def _colocate_facts_and_accounts(
    facts: DataFrame, accounts: SizedFrame
) -> tuple[DataFrame, SizedFrame]:
    """Co-partition facts and their accounts into :mod:`blocks`, so both account joins share one shuffle of the facts.

    A heavily duplicated id in a corrupt table would skew a block, so both tables then fall back to salted joins.
    """
    skew_checks = partial(hot_keys, facts, ["transaction_id"]), partial(
        hot_keys, accounts.frame, ["id"]
    )
    if any(run_concurrently(facts.sparkSession, *skew_checks)):
        return facts, accounts
    facts, blocks = assign_blocks(facts, "transaction_id")
    account_id = F.explode(F.array("sender_account_id", "receiver_account_id")).alias(
        "id"
    )
    account_blocks_df = (
        facts.select(account_id, BLOCK_COL).groupBy("id").agg(collect_block_set(blocks))
    )
    return repartition_by_block(facts, blocks), replicate_to_blocks(
        accounts.derive(lookup(account_blocks_df, accounts, ["id"], hot=())), blocks
    )
