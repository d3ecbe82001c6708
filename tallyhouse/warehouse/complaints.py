"""Type casting, key deduplication and upserts for the complaints table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.parsing import convert
from tallyhouse.ingest.complaints import with_warehouse_names
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, checkpoint, materialize
from tallyhouse.schemas import COMPLAINTS, IN_SCOPE_PRODUCTS
from tallyhouse.sources.lake import Lake

MERGED_TABLE = "merged_complaints"
VERSION_ORDER = ("updated_at", "update_id")
MERGED_COMPLAINTS_SCHEMA = StructType(
    [
        *COMPLAINTS,
        StructField("updated_at", TimestampNTZType()),
        StructField("update_id", LongType()),
        StructField("outcome", StringType()),
    ]
)


def filter_by_products(
    complaints_df: DataFrame, products: Sequence[str] = IN_SCOPE_PRODUCTS
) -> DataFrame:
    """Return the complaints whose product exactly matches one of ``products``."""
    return complaints_df.filter(F.col("product").isin(*products))


def deduplicate_complaints(complaints_df: DataFrame) -> DataFrame:
    """Drop exact duplicates. Unless many ids repeat, only the ids and the rows with a duplicate id are shuffled."""
    duplicate_ids = _find_duplicate_ids(complaints_df)
    if not duplicate_ids.is_small:
        return complaints_df.distinct()
    join_duplicate_ids = partial(
        lookup, complaints_df, duplicate_ids, ["complaint_id"], null_safe=True
    )
    return join_duplicate_ids("left_anti").unionByName(
        join_duplicate_ids("left_semi").distinct()
    )


def conform(
    staged_df: DataFrame, existing_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split staged complaints into typed rows with a unique id, and rejected records with a ``reject_reason``.

    Exact duplicates are dropped. If records with the same id conflict, all of them are rejected, since there is
    no way to tell which is correct. Records that conflict with a row in ``existing_df`` are also rejected.
    """
    raw_df = with_warehouse_names(staged_df).withColumnsRenamed(
        {"complaint_id": "id_text", "date_received": "date_text"}
    )
    typed_df = raw_df.withColumns(
        {
            "complaint_id": convert(F.col("id_text"), LongType()),
            "date_received": convert(F.col("date_text"), DateType()),
        }
    ).withColumn(
        "reject_reason",
        F.when(F.isnull("complaint_id"), "unreadable_id").when(
            F.isnull("date_received") & F.isnotnull("date_text"), "unreadable_date"
        ),
    )
    parsed_df = typed_df.filter("reject_reason IS NULL")
    distinct_df = checkpoint(parsed_df.select(*COMPLAINTS.names).distinct())
    combined_df = (
        distinct_df
        if existing_df is None
        else distinct_df.unionByName(
            _split_by_has_updates(existing_df, distinct_df)[0]
        ).distinct()
    )
    conflicting_ids = _find_duplicate_ids(combined_df)
    conflicting_df = lookup(parsed_df, conflicting_ids, ["complaint_id"], "left_semi")
    rejected_df = typed_df.filter("reject_reason IS NOT NULL").unionByName(
        conflicting_df.withColumn("reject_reason", F.lit("conflicting_id"))
    )
    return lookup(
        distinct_df, conflicting_ids, ["complaint_id"], "left_anti"
    ), rejected_df.drop("complaint_id", "date_received")


def as_initial_versions(complaints_df: DataFrame) -> DataFrame:
    """Add null version columns so that existing complaints sort before any update."""
    return complaints_df.selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS updated_at", "bigint(NULL) AS update_id"
    )


def merge_updates(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each complaint, with its ``outcome`` relative to the initial table.

    Versions are ordered by ``updated_at``, then ``update_id``. Both columns are kept in the table, so merging
    is idempotent and order-independent. ``current_df`` must have one row per complaint. Unless the updates
    are large, rows without an update are not shuffled.
    """
    matched_df, unmatched_df = _split_by_has_updates(current_df, updates_df)
    return unmatched_df.unionByName(
        _get_latest_versions(matched_df, updates_df).drop("is_stored")
    )


def get_changed_rows(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`merge_updates` would insert or update in ``current_df``."""
    matched_df, _ = _split_by_has_updates(current_df, updates_df)
    return (
        _get_latest_versions(matched_df, updates_df)
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def upsert(complaints_df: DataFrame, updates_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert ``updates_df`` into ``merged_complaints`` and return the full table.

    The first batch is ``complaints_df`` with the first updates merged in. Later batches hold only changed
    rows, so the table grows with the number of updates rather than the number of runs.
    """
    if lake.batches(MERGED_TABLE):
        batch_df = get_changed_rows(read_merged(lake), updates_df)
    else:
        batch_df = merge_updates(
            as_initial_versions(complaints_df.distinct()).withColumn(
                "outcome", F.lit("kept")
            ),
            updates_df,
        )
    lake.write_batch(MERGED_TABLE, batch_df.to(MERGED_COMPLAINTS_SCHEMA))
    return read_merged(lake)


def read_merged(lake: Lake) -> DataFrame:
    """Read the latest version of each complaint that :func:`upsert` has written to ``lake``."""
    batch_ids = lake.batches(MERGED_TABLE)
    base_df = lake.read_batches(MERGED_TABLE, MERGED_COMPLAINTS_SCHEMA, batch_ids[:1])
    if len(batch_ids) < 2:
        return base_df
    changes_df = lake.read_batches(
        MERGED_TABLE, MERGED_COMPLAINTS_SCHEMA, batch_ids[1:]
    )
    latest_df = changes_df.groupBy("complaint_id").agg(
        F.max_by(F.struct("*"), F.struct(*VERSION_ORDER)).alias("newest")
    )
    _, unchanged_df = _split_by_has_updates(base_df, changes_df)
    return unchanged_df.unionByName(latest_df.select("newest.*"))


def _find_duplicate_ids(complaints_df: DataFrame) -> SizedFrame:
    return materialize(
        complaints_df.groupBy("complaint_id").count().filter("count > 1").drop("count")
    )


def _split_by_has_updates(
    current_df: DataFrame, updates_df: DataFrame
) -> list[DataFrame]:
    """Split ``current_df`` into rows with and without a matching update."""
    updated_ids = materialize(updates_df.select("complaint_id").distinct())
    return [
        lookup(current_df, updated_ids, ["complaint_id"], how, hot=())
        for how in ("left_semi", "left_anti")
    ]


def _get_latest_versions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each complaint, with ``is_stored`` set if it comes from ``existing_df``."""
    value_columns = [name for name in COMPLAINTS.names if name != "complaint_id"]
    return (
        existing_df.withColumn("is_stored", F.lit(True))
        .unionByName(
            updates_df.withColumns(
                {"outcome": F.lit("inserted"), "is_stored": F.lit(False)}
            )
        )
        .groupBy("complaint_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, "is_stored", *value_columns)).alias(
                "newest"
            ),
            F.expr(
                "if(every(outcome = 'inserted'), 'inserted', 'replaced') AS outcome"
            ),
        )
        .select("complaint_id", "newest.*", "outcome")
    )
