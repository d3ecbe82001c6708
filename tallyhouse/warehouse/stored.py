"""Read access to a persisted warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.analysis import volumes
from tallyhouse.errors import WarehouseError
from tallyhouse.functions.reshape import cast_to_schema, create_empty_df
from tallyhouse.ingest.register import REGISTRY_TABLE
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import quality, star, views
from tallyhouse.warehouse.history import FACTS_TABLE, LoadHistory, Partition, Version

REJECTED_TABLE = "rejected_transactions"
TYPE_DIM_TABLE = "dim_transaction_type"
ACCOUNT_DIM_TABLE = "dim_account"
TIME_DIM_TABLE = "dim_time"
COMPLAINTS_TABLE = "complaints"
COMPLAINT_VERSIONS_TABLE = "complaint_versions"
COMPLAINT_REGISTER_TABLE = "complaint_file_register"
HOURLY_TOTALS_TABLE = "hourly_totals"

# Fallback schemas for tables that no load has written yet.
EMPTY_TABLE_SCHEMAS = {
    FACTS_TABLE: schemas.FACTS,
    TYPE_DIM_TABLE: schemas.TYPE_DIMENSION,
    ACCOUNT_DIM_TABLE: schemas.STORED_ACCOUNTS,
    TIME_DIM_TABLE: schemas.TIME_DIMENSION,
    REJECTED_TABLE: schemas.REJECTED_PAYMENTS,
    COMPLAINTS_TABLE: schemas.COMPLAINTS,
    COMPLAINT_VERSIONS_TABLE: schemas.COMPLAINT_VERSIONS,
    COMPLAINT_REGISTER_TABLE: schemas.FILE_REGISTER,
    HOURLY_TOTALS_TABLE: schemas.TOTALS,
    REGISTRY_TABLE: schemas.FILE_REGISTER,
}

# Up to this many hourly totals (over 20 years of five types), aggregating in one task is faster than a shuffle.
SINGLE_TASK_TOTALS_LIMIT = 1_000_000


class Warehouse:
    """A snapshot of the warehouse tables at one version, unaffected by later loads."""

    def __init__(self, lake: Lake, version: Version):
        self.lake, self.version = lake, version

    @staticmethod
    def exists(lake: Lake) -> bool:
        """Return whether a load was ever started in ``lake``."""
        return LoadHistory(lake).exists()

    @classmethod
    def live(cls, lake: Lake) -> Warehouse | None:
        """Return the snapshot from the latest load that passed its checks, or None if there is none."""
        version = LoadHistory(lake).live()
        return cls(lake, version) if version else None

    @classmethod
    def open(cls, lake: Lake, load_no: int | None = None) -> Warehouse:
        """Open the :meth:`live` snapshot, or the snapshot as of ``load_no``, which must not have expired."""
        history = LoadHistory(lake)
        if load_no is None:
            if warehouse := cls.live(lake):
                return warehouse
            raise WarehouseError(
                f"{lake.root} holds no finished load; run the load again"
            )
        version = history.versions().get(load_no)
        if not version or history.load(load_no).outcome == "expired":
            raise WarehouseError(
                f"Load {load_no} of {lake.root} never went live, or has expired"
            )
        return cls(lake, version)

    def schema(self, name: str) -> StructType:
        """Return the schema of a table."""
        return (
            StructType.fromJson(self.version.schemas[name])
            if name in self.version.schemas
            else EMPTY_TABLE_SCHEMAS[name]
        )

    def parts(self, name: str) -> list[Partition]:
        """Return the storage partitions of a table."""
        return self.version.parts.get(name, [])

    def table(
        self, name: str, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        spark, schema = self.lake.spark, self.schema(name)
        paths = [
            self.lake.within(partition.folder).root
            for partition in (self.parts(name) if partitions is None else partitions)
        ]
        return (
            spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
            if paths
            else create_empty_df(spark, schema)
        )

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The star schema tables, rejected payments and any complaints, keyed by table name."""
        star_tables = dict(
            zip(
                (FACTS_TABLE, TYPE_DIM_TABLE, ACCOUNT_DIM_TABLE, TIME_DIM_TABLE),
                vars(self.star).values(),
                strict=True,
            )
        )
        return star_tables | {
            name: self.table(name)
            for name in (REJECTED_TABLE, COMPLAINTS_TABLE)
            if name in self.version.schemas
        }

    @cached_property
    def star(self) -> star.Star:
        """The fact table and its dimensions."""
        return star.Star(
            *map(
                self.table,
                (FACTS_TABLE, TYPE_DIM_TABLE, ACCOUNT_DIM_TABLE, TIME_DIM_TABLE),
            )
        )

    @property
    def last_transaction_id(self) -> int:
        """The maximum transaction id in the fact table, or 0 if it is empty."""
        return max(
            (
                partition.last_id
                for partition in self.parts(FACTS_TABLE)
                if partition.last_id is not None
            ),
            default=0,
        )

    def payments(self, with_names: bool = False) -> DataFrame:
        """Return the facts in the analysis schema, filtering out invalid rows if this version is unchecked."""
        star_schema = (
            self.star
            if self.version.is_checked
            else quality.filter_valid_rows(self.star)
        )
        return star.prepare_facts_for_analysis(star_schema, with_names)

    def staged_payments(self) -> DataFrame:
        """Return the union of loaded and rejected payments in the staging schema. True labels are cast to 1."""
        loaded_df = self.payments(with_names=True).withColumnRenamed(
            "type_name", "type"
        )
        return cast_to_schema(loaded_df, schemas.PAYMENTS).union(
            cast_to_schema(self.table(REJECTED_TABLE), schemas.PAYMENTS)
        )

    def later_facts(self) -> DataFrame:
        """Return the facts loaded incrementally since the last full load."""
        full_load_no = min(
            (partition.load_no for partition in self.parts(TYPE_DIM_TABLE)), default=0
        )
        return self.table(
            FACTS_TABLE,
            [
                partition
                for partition in self.parts(FACTS_TABLE)
                if partition.load_no > full_load_no
            ],
        )

    def hourly_totals(self) -> DataFrame:
        """Return fact totals per step and type. A small table is coalesced to one partition so queries avoid a shuffle."""
        totals_df = self.table(HOURLY_TOTALS_TABLE)
        return (
            totals_df.coalesce(1)
            if sum(partition.rows for partition in self.parts(HOURLY_TOTALS_TABLE))
            <= SINGLE_TASK_TOTALS_LIMIT
            else totals_df
        )

    def daily_status(self) -> DataFrame:
        """Return the reporting totals and the ``last_transaction_id`` of the underlying facts per day and type.

        Every row also includes the warehouse-wide ``account_rows`` and ``complaint_rows`` counts.
        """
        group_keys = ["sim_day", "type_name"]
        totals_df = volumes.daily_totals(self.hourly_totals())
        last_ids_df = (
            self.payments()
            .groupBy(group_keys)
            .agg(F.max("transaction_id").alias("last_transaction_id"))
        )
        row_count_tables = {
            "account_rows": ACCOUNT_DIM_TABLE,
            "complaint_rows": COMPLAINTS_TABLE,
        }
        return totals_df.join(last_ids_df, group_keys, "full").select(
            *(
                *group_keys,
                "transaction_count",
                "fraud_count",
                "total_amount",
                "last_transaction_id",
            ),
            *(
                F.lit(self.table(table_name).count()).cast("long").alias(col_name)
                for col_name, table_name in row_count_tables.items()
            ),
        )

    def file_register(self) -> DataFrame:
        """Return the registry of source files for the payment ids; empty if loaded from a staged table."""
        return self.table(REGISTRY_TABLE)

    def publish_views(self) -> None:
        """Register the warehouse's views as temp views in this session."""
        views.publish_all(
            self.star.facts, self.hourly_totals(), self.tables.get(COMPLAINTS_TABLE)
        )

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the warehouse's tables and views."""
        self.publish_views()
        for name in self.version.schemas:
            self.table(name).createOrReplaceTempView(name)
        return self.lake.spark.sql(statement)

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of each table in :attr:`tables`."""
        count_dfs = (
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in self.tables.items()
        )
        return reduce(DataFrame.unionByName, count_dfs)
