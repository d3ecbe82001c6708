"""Incrementally maintain complaint counts as updates move complaints between groups.

A streaming aggregation cannot retract a row from a group, and does not expose the value that a new maximum
replaced. The state therefore holds two versions per complaint: the latest received (``newest``) and the one reflected
in the counts (``counted``). When they differ, a micro-batch moves the complaint to its new group and appends that
version to the counted versions table. The stream also reads this table, so the two match again in the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.materialize import materialize
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming import runner
from tallyhouse.warehouse.complaints import VERSION_ORDER, as_initial_versions

COUNTS_TABLE = "complaint_counts"
COUNTED_VERSIONS_TABLE = "counted_complaint_versions"

_COUNTS_SCHEMA = "product string, month date, resolution string, complaint_count long"
_GROUP_COLUMNS = ("product", "month", "resolution")


def maintain_complaint_counts(
    complaints: DataFrame,
    updates: DataFrame,
    lake: Lake,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain ``complaint_counts`` per product, month and resolution, and return the latest snapshot.

    Existing complaints are read once as the initial versions. Each micro-batch then reads and writes only the
    updated complaints. Partial aggregation emits one row per complaint per task, regardless of the version count.
    """
    initial_versions = _build_version_structs(as_initial_versions(complaints))
    schema = StructType.fromDDL(_COUNTS_SCHEMA)
    if not lake.has(COUNTED_VERSIONS_TABLE):
        lake.replace(
            COUNTED_VERSIONS_TABLE,
            initial_versions.groupBy("complaint_id").agg(
                F.max("version").alias("version")
            ),
        )
    counted_versions = lake.spark.readStream.schema(initial_versions.schema).parquet(
        lake.path(COUNTED_VERSIONS_TABLE)
    )
    all_versions = counted_versions.withColumn("counted", F.col("version")).unionByName(
        _build_version_structs(updates), allowMissingColumns=True
    )
    version_state = all_versions.groupBy("complaint_id").agg(
        F.max("version").alias("newest"), F.max("counted").alias("counted")
    )

    def read_previous_counts(batch_id: int) -> DataFrame:
        if batch_id:
            return lake.read_latest_batch(COUNTS_TABLE, schema, before=batch_id)
        # Count only initial versions: if batch 0 is replayed, the table already contains its updates.
        return _build_count_deltas(
            lake.read(COUNTED_VERSIONS_TABLE, initial_versions.schema).filter(
                "version.update_id IS NULL"
            ),
            "version",
            1,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed = materialize(batch_df.filter("newest IS DISTINCT FROM counted"))
        deltas = _build_count_deltas(changed.frame, "newest", 1).union(
            _build_count_deltas(changed.frame, "counted", -1)
        )
        counts = (
            read_previous_counts(batch_id)
            .union(deltas)
            .groupBy(*_GROUP_COLUMNS)
            .sum("complaint_count")
            .toDF(*schema.names)
        )
        lake.write_batch(COUNTS_TABLE, counts.filter("complaint_count > 0"), batch_id)
        if changed.rows:
            # Replays are safe: appending duplicate versions does not change any maximum.
            versions = changed.frame.selectExpr("complaint_id", "newest AS version")
            (versions.coalesce(1) if changed.is_small else versions).write.parquet(
                lake.path(COUNTED_VERSIONS_TABLE), mode="append"
            )

    runner.run_query(
        version_state.writeStream.outputMode("update").foreachBatch(process_batch),
        lake,
        COUNTS_TABLE,
        trigger_interval,
        reads_own_output=True,
    )
    return lake.read_latest_batch(COUNTS_TABLE, schema)


def _build_version_structs(complaints: DataFrame) -> DataFrame:
    """Build a sortable ``version`` struct per row: the version ordering columns, then the grouping columns."""
    with_month_df = complaints.withColumn("month", F.trunc("date_received", "month"))
    return with_month_df.select(
        "complaint_id", F.struct(*VERSION_ORDER, *_GROUP_COLUMNS).alias("version")
    )


def _build_count_deltas(
    complaints: DataFrame, version_col: str, delta: int
) -> DataFrame:
    """Emit a count ``delta`` for the group in each complaint's ``version_col``, skipping null versions."""
    group_cols = (F.col(version_col)[name].alias(name) for name in _GROUP_COLUMNS)
    return complaints.dropna(subset=version_col).select(
        *group_cols, F.lit(delta).cast("long").alias("complaint_count")
    )
