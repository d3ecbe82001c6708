"""Helpers for generating rows and conforming DataFrames to a schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stack(names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Expand each input row into ``rows`` of columns or literals, with output columns named ``names``."""
    structs = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(names, row, strict=True))
        )
        for row in rows
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(stack(names, rows))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema``, by name, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{col.name}` AS {col.dataType.simpleString()}) AS `{col.name}`"
            for col in schema
        )
    )


def explode_range(start: Column | int, end: Column | int) -> Column:
    """Generate one row per integer from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end)))
