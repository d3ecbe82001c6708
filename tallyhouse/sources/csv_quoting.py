"""Determine which CSV lines start inside a quoted field, using Spark expressions within each file block.

A quote opens a quoted field only at the start of the field. Elsewhere in an unquoted field it is a literal. A block
is *regular* if no such literal breaks quote parity: a line starts inside quotes if an odd number of quotes precede
it, which a task can compute during the scan. Other blocks need line-by-line state tracking over a window.

Input columns are ``line``, ``file``, ``block`` and ``position`` (from ``monotonically_increasing_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import running_count_before

_QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_UNQUOTED_TEXT = r'(?:[^",](?>[^,]*))?+'
_UP_TO_OPEN_FIELD = rf'(?:(?:"{_QUOTED_TEXT}")?+{_UNQUOTED_TEXT},)*+"{_QUOTED_TEXT}'
_OPENS_FIELD = rf"\A{_UP_TO_OPEN_FIELD}\z"
_STAYS_IN_FIELD = rf'\A{_QUOTED_TEXT}(?:"{_UNQUOTED_TEXT},{_UP_TO_OPEN_FIELD})?\z'


def with_quote_counts(lines: DataFrame) -> DataFrame:
    """Add the per-line ``quotes`` count and ``odd_before``, the number of prior odd-count lines in the partition."""
    quote_count_sql = """if(contains(line, '"'), octet_length(line) - octet_length(replace(line, '"')), 0) AS quotes"""
    return lines.selectExpr("*", quote_count_sql).withColumn(
        "odd_before", running_count_before("quotes % 2 = 1")
    )


def with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add ``from_outside`` and ``from_inside``: whether each line ends inside quotes given that initial state."""
    line = F.col("line")
    has_quotes = F.expr("quotes > 0")
    from_outside = has_quotes & line.rlike(_OPENS_FIELD)
    from_inside = ~has_quotes | line.rlike(_STAYS_IN_FIELD)
    return lines.withColumns({"from_outside": from_outside, "from_inside": from_inside})


def by_counting(lines: DataFrame, name: str, reading: int | str) -> DataFrame:
    """Add column ``name``, using quote parity to flag the lines of a regular block that start inside quotes.

    A task cannot know its initial quote state, so ``reading`` (0 or 1) selects the parity to assume.
    """
    return lines.selectExpr("*", f"(odd_before + {reading}) % 2 = 1 AS {name}")


def by_following(lines: DataFrame, name: str, reading: int | str) -> DataFrame:
    """Like :func:`by_counting`, but handles any block at the cost of a shuffle.

    ``lines`` must have the columns added by :func:`with_quote_transitions`.
    """
    initial_parity = F.first("odd_before").over(block_window()) + F.expr(str(reading))
    return propagate_quote_state(lines, name, block_window(), initial_parity)


def block_window() -> WindowSpec:
    """Return a window over the lines of each block, ordered by position."""
    return Window.partitionBy("file", "block").orderBy("position")


def propagate_quote_state(
    segments: DataFrame, name: str, window: WindowSpec, initial_parity: Column
) -> DataFrame:
    """Add column ``name``, flagging which consecutive segments (lines or blocks) start inside quotes.

    The first segment does if ``initial_parity`` is odd. Depending on ``from_outside`` and ``from_inside``, a segment
    preserves, toggles or resets the state, so it is enough to count the toggles since the last reset.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    flip_counts_df = segments.withColumn(
        "flips",
        F.expr("count_if(from_outside AND NOT from_inside)").over(preceding_window),
    )
    last_reset = F.last(
        F.expr("if(from_outside = from_inside, int(from_outside) + flips, NULL)"),
        ignorenulls=True,
    )
    state = F.coalesce(last_reset.over(preceding_window), initial_parity) + F.col(
        "flips"
    )
    return flip_counts_df.withColumn(name, state % 2 == 1).drop("flips")
