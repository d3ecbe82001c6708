"""Assign a unique key to every row of a corpus, for operators that compare rows with each other."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.llm._tasks import as_text, unique_column_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.ordering import number_sorted


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique integer key that follows id order, with null ids last.

    Rows with duplicate ids are ordered by a hash of their text. Unique integer ids are used directly
    as keys; otherwise, surrogate keys are generated once.
    """

    rows: DataFrame
    key: str
    id_col: str
    text_col: str
    keys_are_ids: bool

    @classmethod
    def of(cls, docs_df: DataFrame, id_col: str, text_col: str) -> Corpus:
        """Build a corpus by assigning a unique key to each row of ``docs_df``."""
        key_col = unique_column_name("key")
        doc_id = F.col(id_col)
        row_count, distinct_id_count = docs_df.agg(
            F.count("*"), F.count_distinct(doc_id)
        ).first()
        keys_are_ids = row_count == distinct_id_count and isinstance(
            docs_df.select(doc_id).schema[0].dataType, IntegralType
        )
        if keys_are_ids:
            keyed_df = docs_df.withColumn(key_col, doc_id.cast("long"))
        else:
            sort_keys = {
                "no_id": doc_id.isNull(),
                "id": doc_id,
                "digest": F.xxhash64(text_col),
                "part": F.spark_partition_id(),
            }
            nested_df = docs_df.select(
                *(value.alias(name) for name, value in sort_keys.items()),
                F.struct("*").alias("row"),
            )
            keyed_df = number_sorted(nested_df, list(sort_keys), key_col).frame.select(
                "row.*", key_col
            )
        return cls(keyed_df, key_col, id_col, text_col, keys_are_ids)

    @cached_property
    def text_bytes(self) -> int:
        """The total text size in bytes. The first access triggers a full scan."""
        return self.texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    @property
    def texts(self) -> DataFrame:
        """The ``key`` and ``text`` of every row, with null text replaced by an empty string."""
        return self.rows.select(
            F.col(self.key).alias("key"), as_text(self.text_col).alias("text")
        )

    def with_results(self, results_df: DataFrame) -> DataFrame:
        """Left-join ``results_df`` onto the documents. It must have at most one row per ``key``."""
        temp_names = {
            name: unique_column_name(name)
            for name in results_df.columns
            if name != "key"
        }
        joined_df = self.rows.join(
            results_df.withColumnsRenamed({"key": self.key, **temp_names}),
            self.key,
            "left",
        )
        result_columns = {
            name: F.col(temp_name) for name, temp_name in temp_names.items()
        }
        return joined_df.withColumns(result_columns).drop(
            self.key, *temp_names.values()
        )

    def without(self, keys_df: DataFrame) -> DataFrame:
        """Return the documents whose ``key`` is not in ``keys_df``."""
        excluded_keys = materialize(keys_df.select(F.col("key").alias(self.key)))
        return lookup(self.rows, excluded_keys, [self.key], "left_anti", hot=()).drop(
            self.key
        )

    def keys_to_ids(self, results_df: DataFrame, column: str) -> DataFrame:
        """Replace the keys in ``column`` with the corresponding document ids."""
        if self.keys_are_ids:
            return results_df
        id_lookup = materialize(
            self.rows.select(
                F.col(self.key).alias(column), F.col(self.id_col).alias("_id")
            )
        )
        resolved_df = lookup(results_df, id_lookup, [column]).withColumn(
            column, F.col("_id")
        )
        return resolved_df.select(*results_df.columns)
