"""Declarative table constraints and their violation counts. Parquet does not enforce these constraints itself."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.errors import RowCountMismatchError
from tallyhouse.functions.reshape import stack
from tallyhouse.operators.joins import lookup_each
from tallyhouse.operators.materialize import SizedFrame, materialize
from tallyhouse.session import run_concurrently

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class NotNull:
    """One violation per row where ``column`` is null."""

    table: str
    column: str
    kind = "not_null"

    def broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class NotNegative:
    """One violation per row where ``column`` is negative. Nulls are allowed."""

    table: str
    column: str
    kind = "not_negative"

    def broken(self) -> Column:
        return F.col(self.column) < 0


@dataclass(frozen=True)
class Unique:
    """One violation per distinct duplicated value. Nulls are ignored unless ``include_nulls`` is set."""

    table: str
    column: str
    include_nulls: bool = False
    kind = "unique"

    def broken_keys(self, tables: Tables) -> DataFrame:
        return (
            _keys(tables, self)
            .groupBy("key")
            .count()
            .filter("count > 1")
            .selectExpr("key", "1L AS violations")
        )


@dataclass(frozen=True)
class ForeignKey:
    """One violation per row whose key is missing from the parent table. Nulls count only with ``include_nulls``."""

    table: str
    column: str
    parent: str
    parent_column: str
    include_nulls: bool = False
    kind = "foreign_key"

    def broken_keys(self, tables: Tables) -> DataFrame:
        parent_keys = (
            tables[self.parent]
            .select(F.col(self.parent_column).alias("key"), F.lit(0).alias("uses"))
            .dropna()
        )
        child_keys = _keys(tables, self).withColumn("uses", F.lit(1))
        # Union both sides and use partial aggregation; an anti join would send a hot key to a single task.
        counts = (
            child_keys.unionByName(parent_keys)
            .groupBy("key")
            .agg(F.sum("uses").alias("violations"), F.count("*").alias("n"))
        )
        return counts.filter("violations = n").drop("n")


Rule = NotNull | NotNegative | Unique | ForeignKey


def count_violations(
    tables: Tables, rules: Mapping[tuple, Rule], label_columns: Sequence[str]
) -> DataFrame:
    """Return one row per rule, with its key from ``rules`` in ``label_columns`` and its ``violations`` count.

    Row-level rules share one scan per table, as do a table's foreign keys with compatible types.
    """
    scans = defaultdict(dict)
    for label, rule in rules.items():
        if isinstance(rule, ForeignKey):
            key_type = tables[rule.table].schema[rule.column].dataType
            scans[
                _count_orphans,
                rule.table,
                isinstance(key_type, IntegralType) or key_type,
            ][label] = rule
        else:
            scans[
                (
                    (_count_duplicate_keys, label)
                    if isinstance(rule, Unique)
                    else (_count_row_violations, rule.table)
                )
            ][label] = rule
    reports = []
    for (count_fn, *_), scan_rules in scans.items():
        totals = count_fn(tables, list(scan_rules.values())).toDF("totals")
        rows = [(*label, totals.totals[i]) for i, label in enumerate(scan_rules)]
        reports.append(totals.select(stack([*label_columns, "violations"], rows)))
    return reduce(DataFrame.unionByName, reports)


def _count_row_violations(
    tables: Tables, rules: Sequence[NotNull | NotNegative]
) -> DataFrame:
    return tables[rules[0].table].agg(
        F.array(*(F.count_if(rule.broken()) for rule in rules))
    )


def _count_duplicate_keys(tables: Tables, rules: Sequence[Unique]) -> DataFrame:
    return rules[0].broken_keys(tables).agg(F.array(F.count("*")))


def _count_orphans(tables: Tables, rules: Sequence[ForeignKey]) -> DataFrame:
    """Count orphan rows per rule by aggregating child and parent keys together, including each parent only once.

    If a parent's integer keys are contiguous, a range filter removes the matching keys before the shuffle.
    """
    parents = list(dict.fromkeys((rule.parent, rule.parent_column) for rule in rules))
    references = [
        (parents.index((rule.parent, rule.parent_column)), F.col(rule.column), i)
        for i, rule in enumerate(rules)
    ]
    key_dfs = [
        tables[rules[0].table].select(stack(["parent", "key", "rule"], references))
    ]
    for i, (table, column) in enumerate(parents):
        key_dfs.append(
            tables[table]
            .filter(F.isnotnull(column))
            .select(F.lit(i), column, F.lit(-1))
        )
    count_exprs = (
        F.count_if(
            (F.col("rule") == i) & (F.isnotnull("key") | F.lit(rule.include_nulls))
        )
        for i, rule in enumerate(rules)
    )
    candidates = reduce(DataFrame.union, key_dfs)
    if isinstance(candidates.schema["key"].dataType, IntegralType):
        for parent, min_key, max_key in _find_contiguous_key_ranges(
            reduce(DataFrame.union, key_dfs[1:]).toDF(*candidates.columns)
        ):
            in_parent_range = (F.col("parent") == parent) & F.col("key").between(
                min_key, max_key
            )
            candidates = candidates.filter(F.isnull("key") | ~in_parent_range)
    grouped = candidates.groupBy("parent", "key")
    orphans = grouped.agg(
        F.array(*count_exprs).alias("uses"), F.expr("min(rule) < 0 AS is_known")
    ).filter("NOT is_known")
    return orphans.agg(
        F.array(*(F.zeroifnull(F.sum(orphans.uses[i])) for i in range(len(rules))))
    )


def _find_contiguous_key_ranges(keys: DataFrame) -> list[tuple[int, int, int]]:
    """Return ``(parent, min_key, max_key)`` for each parent with contiguous integer keys, ignoring duplicates."""
    key = F.col("key").cast("long")
    word_stats = keys.groupBy("parent", F.shiftright(key, 6)).agg(
        F.expr("bit_count(bit_or(shiftleft(1L, int(key & 63)))) AS keys"),
        F.min(key).alias("first"),
        F.max(key).alias("last"),
    )
    ranges = (
        word_stats.groupBy("parent")
        .agg(F.min("first"), F.max("last"), F.sum("keys"))
        .collect()
    )
    return [
        (parent, min_key, max_key)
        for parent, min_key, max_key, count in ranges
        if max_key - min_key + 1 == count
    ]


def with_violated_rules(
    tables: Tables, table: str, rules: Mapping[str, Rule], output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``table``: the comma-separated names of the ``rules`` each row violates, empty if none.

    Violating keys are computed first. There are usually few, so the table itself is not shuffled.
    """
    df = tables[table]
    key_rules = {
        f"_breaks_{label}": rule for label, rule in rules.items() if _is_key_rule(rule)
    }

    def find_violating_keys(flag: str, rule: Unique | ForeignKey) -> SizedFrame:
        return materialize(
            rule.broken_keys(tables).select(
                F.col("key").alias(rule.column), F.lit(True).alias(flag)
            )
        )

    violating_keys = run_concurrently(
        df.sparkSession,
        *(partial(find_violating_keys, *item) for item in key_rules.items()),
    )
    lookups = [
        (keys, [rule.column])
        for keys, rule in zip(violating_keys, key_rules.values(), strict=True)
    ]
    flagged = lookup_each(df, lookups, "left", null_safe=True)
    violated_labels = (
        F.when(
            F.col(f"_breaks_{label}") if _is_key_rule(rule) else rule.broken(), label
        )
        for label, rule in rules.items()
    )
    return flagged.select(
        *df.columns, F.concat_ws(",", *violated_labels).alias(output_col)
    )


def require_same_row_count(stage: str, source_rows: int, output_rows: int) -> None:
    """Raise ``RowCountMismatchError`` if ``stage`` changed the row count."""
    if source_rows != output_rows:
        raise RowCountMismatchError(
            f"{stage} turned {source_rows} rows into {output_rows}"
        )


def _is_key_rule(rule: Rule) -> bool:
    return isinstance(rule, (Unique, ForeignKey))


def _keys(tables: Tables, rule: Unique | ForeignKey) -> DataFrame:
    keys = tables[rule.table].select(F.col(rule.column).alias("key"))
    return keys if rule.include_nulls else keys.filter("key IS NOT NULL")
