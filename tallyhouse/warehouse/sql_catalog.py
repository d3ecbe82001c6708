"""Expose the live warehouse under stable names in the Spark catalog, for SQL clients that do not use this library.

Tables are registered as external tables over the stored files, with one partition per directory of the live version.
This adds the partition column ``load_no`` to every table, plus ``sim_day`` to the facts and ``folder_no`` to the
complaints. The views are plain SQL over those tables.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tallyhouse.errors import OutputError
from tallyhouse.sources import files
from tallyhouse.warehouse import views
from tallyhouse.warehouse.history import Partition
from tallyhouse.warehouse.stored import (
    ACCOUNT_DIM_TABLE,
    COMPLAINTS_TABLE,
    FACTS_TABLE,
    TIME_DIM_TABLE,
    TYPE_DIM_TABLE,
    Warehouse,
)

TABLES = (
    FACTS_TABLE,
    TYPE_DIM_TABLE,
    ACCOUNT_DIM_TABLE,
    TIME_DIM_TABLE,
    COMPLAINTS_TABLE,
)
SCRIPT = "catalog.sql"

_OWNER = "tallyhouse.warehouse"
_NOTE = "namespaces"
_SWITCHED_NOTE = "catalog"
_PARTITION_KEYS = {
    FACTS_TABLE: ["load_no", "sim_day"],
    COMPLAINTS_TABLE: ["load_no", "folder_no"],
}


def register(warehouse: Warehouse, namespace: str) -> None:
    """Register the tables and views in ``namespace``, and record it so that later loads refresh them.

    Raises rather than replace an object that was not registered for this warehouse. The entries persist if the
    session's catalog is backed by a metastore; otherwise they last only as long as the application.
    """
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError(
            f"The namespace {namespace!r} may have only letters, digits and underscores"
        )
    _execute_ddl(warehouse, namespace)
    if namespace not in (registered := namespaces(warehouse)):
        warehouse.lake.append_note(_NOTE, {"namespaces": [*registered, namespace]})


def namespaces(warehouse: Warehouse) -> list[str]:
    """Return the namespaces in which the warehouse has been registered."""
    return warehouse.lake.latest_note(_NOTE).get("namespaces", [])


def refresh(warehouse: Warehouse) -> None:
    """Update all registered namespaces, and the ``catalog.sql`` script in the warehouse root, to this version."""
    header = f"-- The warehouse after load {warehouse.version.load_no}. Run this in a namespace of its own.\n\n"
    script = header + "".join(
        f"{statement};\n\n" for statement in build_ddl_statements(warehouse)
    )
    files.write_text(warehouse.lake.spark, f"{warehouse.lake.root}/{SCRIPT}", script)
    for namespace in namespaces(warehouse):
        _execute_ddl(warehouse, namespace)
    warehouse.lake.write_note(_SWITCHED_NOTE, {"load_no": warehouse.version.load_no})


def refresh_if_stale(live: Warehouse) -> None:
    """Run :func:`refresh` only if the live load was interrupted before doing so, to avoid disrupting readers."""
    if live.lake.read_note(_SWITCHED_NOTE).get("load_no", 0) < live.version.load_no:
        refresh(live)


def build_ddl_statements(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Build the DDL for all tables and views, prepending ``prefix`` to each name.

    Tables are built under staging names and then swapped in, so queries never see a partially populated table.
    """
    root = files.qualify_path(warehouse.lake.spark, warehouse.lake.root)
    properties_clause = f"TBLPROPERTIES ('{_OWNER}' = {_quote_sql_string(root)})"
    staging_ddl, swap_ddl = [], []
    for table in TABLES:
        name, partition_keys = f"{prefix}{table}", _PARTITION_KEYS.get(
            table, ["load_no"]
        )
        columns = [
            f"`{column.name}` {column.dataType.simpleString()}"
            for column in warehouse.schema(table)
        ]
        columns += [f"{key} int" for key in partition_keys]
        staging_ddl += [
            f"DROP TABLE IF EXISTS {name}__next",
            f"CREATE TABLE {name}__next ({', '.join(columns)})\nUSING parquet PARTITIONED BY ({', '.join(partition_keys)})\n"
            f"LOCATION {_quote_sql_string(f'{root}/catalog/{table}')} {properties_clause}",
        ]
        if parts := warehouse.parts(table):
            specs = (_partition_spec(part, partition_keys) for part in parts)
            locations = (_quote_sql_string(f"{root}/{part.folder}") for part in parts)
            partition_clauses = "".join(
                f"\nPARTITION ({spec}) LOCATION {location}"
                for spec, location in zip(specs, locations)
            )
            staging_ddl.append(f"ALTER TABLE {name}__next ADD{partition_clauses}")
        swap_ddl += [
            f"DROP TABLE IF EXISTS {name}",
            f"ALTER TABLE {name}__next RENAME TO {name}",
        ]
    view_ddl = (
        f"CREATE OR REPLACE VIEW {prefix}{view} {properties_clause} AS{query.format(prefix=prefix)}"
        for view, query in views.VIEW_DEFINITIONS.items()
    )
    return [*staging_ddl, *swap_ddl, *view_ddl]


def _partition_spec(part: Partition, partition_keys: list[str]) -> str:
    day = "NULL" if part.day is None else part.day
    values = {"load_no": part.load_no, "sim_day": day, "folder_no": part.month or 0}
    return ", ".join(f"{key} = {values[key]}" for key in partition_keys)


def _execute_ddl(warehouse: Warehouse, namespace: str) -> None:
    spark = warehouse.lake.spark
    prefix = f"`{namespace}`."
    root = files.qualify_path(spark, warehouse.lake.root)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(f'{root}/catalog')}"
    )
    target_names = {
        *TABLES,
        *(f"{table}__next" for table in TABLES),
        *views.VIEW_DEFINITIONS,
    }
    for existing in spark.sql(f"SHOW TABLES IN `{namespace}`").collect():
        if (
            existing.tableName in target_names
            and not existing.isTemporary
            and _get_owner(spark, prefix + existing.tableName) != root
        ):
            raise OutputError(
                f"{namespace}.{existing.tableName} exists and does not belong to the warehouse in {root}"
            )
    for statement in build_ddl_statements(warehouse, prefix):
        spark.sql(statement)


def _get_owner(spark: SparkSession, name: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_OWNER)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
