"""Detect and mask credentials in text columns.

Three regex patterns produce the base findings. The lexer in :mod:`assignments` adds literals bound to a
sensitive name in any other way. A linear-time prefilter first skips texts that cannot contain either.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm._tasks import annotate, as_text, unique_column_name
from tallyhouse.llm.assignments import (
    SENSITIVE_PREFILTER_PATTERN,
    find_sensitive_literals,
)

# Maps each base kind to (regex, capture group containing the secret, minimum secret length in characters).
BASE_KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
LITERAL = "literal"
MASK = "[SECRET]"


def find_secrets(
    docs: DataFrame, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add a ``secrets`` column listing each row's findings, sorted by start offset and then by kind.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Matches of
    the same base kind are leftmost and non-overlapping. A literal with a lexer score of at least
    ``min_score`` includes the sensitive ``name`` and the ``score``. It is merged into an ``assign`` finding
    with the same span if there is one, and reported as kind ``literal`` otherwise.

    ``match_start`` is the offset of the full match: the keyword before the secret for ``assign``, else ``start``.

    Rows are scanned independently, null text is treated as empty, and texts are never truncated. Empty
    input produces empty output. Existing columns with the same names as the output columns are overwritten.
    """
    schema = "secrets array<struct<kind: string, start: int, end: int, name: string, score: double, match_start: int>>"
    return annotate(
        docs, as_text(text_col), schema, lambda texts: [_scan_texts(texts, min_score)]
    )


def mask_secrets(
    docs: DataFrame,
    text_col: str = "text",
    min_score: float = 0.5,
    length_col: str | None = None,
) -> DataFrame:
    """Replace every secret detected by :func:`find_secrets` with ``MASK`` and update ``length_col`` if given.

    Rows with no findings, including those with null text, are left unchanged.
    """
    masked_col = unique_column_name("masked")
    scanned_df = annotate(
        docs, as_text(text_col), f"{masked_col} string", partial(_mask_texts, min_score)
    )
    if length_col:
        scanned_df = scanned_df.withColumn(
            length_col, F.coalesce(F.length(masked_col), length_col)
        )
    return scanned_df.withColumn(text_col, F.coalesce(masked_col, text_col)).drop(
        masked_col
    )


def _scan_texts(texts: pa.Array, min_score: float) -> list[list[tuple]]:
    findings = [{} for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in BASE_KINDS.items():
        for row, text in _filter_matching_texts(texts, pattern):
            matches = (
                match
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[group]) >= min_length
            )
            findings[row].update(
                {
                    (kind, *match.span(group)): (None, None, match.start())
                    for match in matches
                }
            )
    for row, text in _filter_matching_texts(
        texts, rf"{SENSITIVE_PREFILTER_PATTERN}|://[^\s:/@]*:[^\s/@]+@"
    ):
        for start, end, name, score in find_sensitive_literals(text, min_score):
            if assign_finding := findings[row].get(("assign", start, end)):
                findings[row]["assign", start, end] = name, score, assign_finding[-1]
            else:
                findings[row][LITERAL, start, end] = name, score, start
    # Kinds were inserted in order, so a stable sort on the start offset breaks ties by kind.
    return [
        sorted((span + details for span, details in spans.items()), key=lambda x: x[1])
        for spans in findings
    ]


def _filter_matching_texts(texts: pa.Array, pattern: str) -> zip:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _mask_texts(min_score: float, texts: pa.Array) -> list:
    masked = [None] * len(texts)
    for row, secrets in enumerate(_scan_texts(texts, min_score)):
        if secrets:
            text, segments, cursor = texts[row].as_py(), [], 0
            for _, start, end, *_ in secrets:
                if start > cursor or not segments:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            masked[row] = MASK.join([*segments, text[cursor:]])
    return [masked]
