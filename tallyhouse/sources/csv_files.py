"""Read a directory of CSV files into records: ``file_name``, 1-based ``record_no`` and ``record_text``.

Spark's multi-line CSV reader assigns each file to a single task. This module reads files as splittable text
instead. A first pass summarises each block for both possible initial quote states (outside or inside quotes), and
chaining the summaries resolves the actual state. Records are then assembled from all blocks in parallel.

Quote state is tracked in the JVM (:mod:`csv_quoting`). Only the text of multi-line records is sent to Python, where
it is concatenated without a shuffle. Only headers and records that span block boundaries are checkpointed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, checkpoint, materialize
from tallyhouse.operators.ordering import running_count_before, partition_id_of
from tallyhouse.session import ship_library, with_defaults
from tallyhouse.sources import csv_quoting, files

IS_DATA_RECORD = "record_no <> 1 AND record_text <> ''"

# Strip the trailing carriage return. Avoids trim(), which would scan every character of the line.
_LINE_CONTENT = r"if(endswith(line, '\r'), string(left(binary(line), octet_length(line) - 1)), line)"
# The largest prime below 2^27, so the remainders of 2^36 records can be summed without overflowing a long.
_MODULUS = 134_217_689


@dataclass(frozen=True)
class CsvFiles:
    """CSV ``records`` and per-file ``profiles``: ``file_name``, ``header``, ``data_records``, ``checksum``.

    The checksum is position-weighted, so it also detects reordered records. It is independent of line endings
    and block boundaries.
    """

    records: DataFrame
    profiles: DataFrame

    @property
    def summaries(self) -> DataFrame:
        """The file profiles without the checksum column."""
        return self.profiles.drop("checksum")

    @classmethod
    def of_records(cls, records: DataFrame) -> CsvFiles:
        """Build an instance from an existing DataFrame of CSV records."""
        agg_exprs = (
            "max(header) AS header",
            "sum(records) AS data_records",
            f"sum(hash_sum) % {_MODULUS} AS checksum",
        )
        # Group by the header first to use hash aggregation; applying max() directly would sort all records.
        profiles = (
            records.groupBy(
                "file_name", F.expr("if(record_no = 1, record_text, NULL) AS header")
            )
            .agg(
                F.expr(f"count_if({IS_DATA_RECORD}) AS records"),
                F.expr(_weighted_hash_sum_sql("record_text", "record_no")),
            )
            .groupBy("file_name")
            .agg(*map(F.expr, agg_exprs))
        )
        return cls(records, profiles)

    @classmethod
    def of_lines(cls, lines: DataFrame) -> CsvFiles:
        """Build an instance from the lines of complete files, exactly as returned by :func:`read_lines`.

        If a quoted field is unterminated at the end of a file, every line from the start of that record is
        treated as a separate record, so that only the malformed one is rejected downstream.
        """
        lines = lines.selectExpr(
            "*", "xxhash64(path) AS file", "monotonically_increasing_id() AS position"
        )
        lines = csv_quoting.with_quote_counts(lines)
        blocks = _compute_block_layout(lines)
        index_sql = "position - first_position"
        indexed_lines = lookup(
            lines, blocks, ["file", "block"], "left", hot=()
        ).selectExpr(
            "*",
            f"if({index_sql} BETWEEN 0 AND lines - 1, {index_sql}, raise_error('The file splits have changed')) AS index",
        )
        boundary_records = checkpoint(_extract_boundary_records(indexed_lines))
        profiles = boundary_records.filter("record_no = 1").selectExpr(
            "file_name",
            "record_text AS header",
            "filled_records - int(record_text <> '') AS data_records",
            "file_checksum AS checksum",
        )
        return cls(
            _extract_interior_records(indexed_lines, blocks).unionByName(
                boundary_records.drop("filled_records", "file_checksum")
            ),
            profiles,
        )


def read_csv_files(spark: SparkSession, path: str) -> CsvFiles:
    """Read the CSV files under ``path``. ``file_name`` is each file's path relative to that directory.

    Every pass must see the same file splits, but Spark sizes them from the executors currently available. The
    files are therefore read in a cloned session with a fixed minimum partition count.
    """
    pinned_session = with_defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    return CsvFiles.of_lines(read_lines(pinned_session, pinned_session.read, path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return only the records from :func:`read_csv_files`."""
    return read_csv_files(spark, path).records


def read_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read text files in batch or streaming mode, tagging each line with its source file and block.

    If ``path`` is a glob pattern, file names start at the first directory level that contains a wildcard.
    """
    base_path = re.sub(r"[^/]*[*?\[{].*", "", path, flags=re.DOTALL)
    depth = urlsplit(files.get_uri(spark, base_path or ".")).path.rstrip("/").count("/")
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        f"{depth} AS depth",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _weighted_hash_sum_sql(text: str, weight: str, name: str = "hash_sum") -> str:
    """Build a SQL aggregate that sums each text's hash times its ``weight``. It is additive across file splits."""
    return f"sum(crc32(binary({text})) * ({weight} % {_MODULUS}) % {_MODULUS}) % {_MODULUS} AS {name}"


def _compute_block_layout(lines: DataFrame) -> SizedFrame:
    """Compute the block layout from quote parity, falling back to line-by-line tracking for files where it fails."""
    flagged_lines = csv_quoting.with_quote_transitions(lines).selectExpr(
        "*", r"line IN ('', '\r') AS is_blank"
    )
    annotated_lines = flagged_lines.withColumn(
        "blanks_before", running_count_before("is_blank")
    )
    summaries = _summarise_blocks(annotated_lines, csv_quoting.by_counting)
    blocks = _resolve_block_boundaries(summaries)
    if not blocks.metrics["irregular"]:
        return blocks
    irregular_files = materialize(
        blocks.frame.filter("NOT is_regular").select("file").distinct()
    )
    fallback_summaries = _summarise_blocks(
        lookup(annotated_lines, irregular_files, ["file"], "left_semi"),
        csv_quoting.by_following,
    )
    regular_summaries = lookup(
        blocks.frame.select(summaries.columns), irregular_files, ["file"], "left_anti"
    )
    return _resolve_block_boundaries(fallback_summaries.unionByName(regular_summaries))


def _summarise_blocks(lines: DataFrame, with_quote_state: Callable) -> DataFrame:
    """Return one row per block, with statistics for both possible initial quote states in ``readings``.

    ``ends`` counts the records that end in the block, and ``blanks`` the empty ones among them. ``head`` counts
    the lines up to and including the first record end, and ``tail`` the lines after the last.
    """

    def build_stats_sql(starts_quoted: str) -> str:
        is_record_end = f"NOT if({starts_quoted}, from_inside, from_outside)"
        return f"""named_struct(
            'ends', count_if({is_record_end}),
            'blanks', count_if(is_blank AND {is_record_end}),
            'head', coalesce(min(position) FILTER (WHERE {is_record_end}) - min(position) + 1, count(*)),
            'tail', coalesce(max(position) - max(position) FILTER (WHERE {is_record_end}), count(*)),
            'tail_blanks', min(blanks_before) + count_if(is_blank)
                - coalesce(max(blanks_before + int(is_blank)) FILTER (WHERE {is_record_end}), min(blanks_before)),
            'is_regular', every(({starts_quoted} = ({is_record_end})) = (quotes % 2 = 1)))"""

    relative_path_sql = (
        "regexp_replace(path, '^[^/]*(//[^/]*)?(/[^/]+){0,' || depth || '}/', '')"
    )
    agg_exprs = [
        f"url_decode(replace({relative_path_sql}, '+', '%2B')) AS file_name",
        "min(position) AS first_position",
        "count(*) AS lines",
        "int(min(odd_before) % 2) AS outside_reading",
        f"array({build_stats_sql('quoted_0')}, {build_stats_sql('quoted_1')}) AS readings",
        _weighted_hash_sum_sql(_LINE_CONTENT, "position"),
        _weighted_hash_sum_sql(_LINE_CONTENT, "1", "plain_sum"),
    ]
    lines_with_states = with_quote_state(
        with_quote_state(lines, "quoted_0", 0), "quoted_1", 1
    )
    return (
        lines_with_states.groupBy("file", "block", "path", "depth")
        .agg(*map(F.expr, agg_exprs))
        .drop("path", "depth")
    )


def _resolve_block_boundaries(summaries: DataFrame) -> SizedFrame:
    """Resolve each block's actual ``reading``, and set ``head`` and ``tail`` to its boundary record line counts.

    ``loose`` counts the block's lines after the last record end in the file. ``counted_before`` counts the records
    in preceding regular blocks of the same partition.
    """
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_window = Window.partitionBy(partition_id_of("first_position")).orderBy(
        "first_position"
    )
    # Line hashes were weighted by position within the partition. Rebase the weights to line numbers in the file.
    rebased_hash_sql = f"(hash_sum + plain_sum * pmod(lines_so_far - lines + 1 - first_position, {_MODULUS})) % {_MODULUS}"
    window_totals = {
        "records_before": F.expr("sum(ends + loose)").over(preceding_window),
        "filled_records": F.expr(
            "sum(ends - blanks + if(is_last, tail - tail_blanks, 0))"
        ).over(full_window),
        "file_checksum": F.sum(F.expr(rebased_hash_sql)).over(full_window) % _MODULUS,
        "counted_before": F.expr("sum(counted)").over(partition_window)
        - F.col("counted"),
    }
    head_sql = "if(loose = lines, int(records_before = 0), if(starts_inside OR records_before = 0, head, 0))"
    transition_exprs = (
        "readings[outside_reading].tail > 0 AS from_outside",
        "readings[1 - outside_reading].tail > 0 AS from_inside",
    )
    blocks = (
        csv_quoting.propagate_quote_state(
            summaries.selectExpr("*", *transition_exprs),
            "starts_inside",
            file_window,
            F.lit(0),
        )
        .selectExpr(
            *summaries.columns,
            "starts_inside",
            "(outside_reading + int(starts_inside)) % 2 AS reading",
        )
        .selectExpr("*", "inline(array(readings[reading]))")
        .withColumn(
            "is_last",
            F.sum("ends").over(file_window) == F.sum("ends").over(full_window),
        )
        .withColumn("lines_so_far", F.sum("lines").over(file_window))
        .selectExpr(
            "*",
            "if(is_last, tail, 0) AS loose",
            "if(is_regular, ends + loose, 0) AS counted",
        )
        .withColumns(
            {name: F.zeroifnull(total) for name, total in window_totals.items()}
        )
        .withColumns({"head": F.expr(head_sql), "tail": F.expr("tail - loose")})
    )
    return materialize(
        blocks,
        irregular=F.expr("any(NOT is_regular)"),
        joins_lines=F.expr("any(ends + loose < lines)"),
    )


def _extract_boundary_records(indexed_lines: DataFrame) -> DataFrame:
    """Return the headers and the records that span multiple blocks."""
    record_no = F.expr("records_before + if(index < head, 0, ends) + 1 AS record_no")
    joined_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "index", "line")))["line"], "\n"
    )
    boundary_lines = indexed_lines.filter("index < head OR index >= lines - tail")
    by_record = boundary_lines.groupBy(
        "file_name", record_no, "filled_records", "file_checksum"
    )
    return (
        by_record.agg(joined_text.alias("line"))
        .withColumn("record_text", F.expr(_LINE_CONTENT))
        .drop("line")
    )


def _extract_interior_records(
    indexed_lines: DataFrame, blocks: SizedFrame
) -> DataFrame:
    is_interior = "index >= head AND index < lines - tail"
    if blocks.metrics["joins_lines"]:
        ship_library(indexed_lines.sparkSession)
        interior_lines = _with_record_numbers(indexed_lines, blocks).filter(is_interior)
        # Mark the UDF nondeterministic so that the subsequent filter is not pushed down below it.
        join_lines_udf = F.arrow_udf(_join_lines, "binary").asNondeterministic()
        joined_text = join_lines_udf(
            F.expr("if(is_first AND is_final, NULL, binary(line))"), "is_final"
        ).cast("string")
        records = interior_lines.withColumn(
            "line", F.coalesce(joined_text, "line")
        ).filter("is_final")
    else:
        records = indexed_lines.filter(is_interior).selectExpr(
            "*", "records_before + index + 1 AS record_no"
        )
    return records.selectExpr(
        "file_name", "record_no", f"{_LINE_CONTENT} AS record_text"
    )


def _with_record_numbers(indexed_lines: DataFrame, blocks: SizedFrame) -> DataFrame:
    """Add ``record_no``, and flag the first and last line of each record with ``is_first`` and ``is_final``."""

    def with_record_flags(lines: DataFrame, ends_quoted: str) -> DataFrame:
        is_unterminated = "index >= lines - loose"
        flag_exprs = (
            f"{is_unterminated} OR NOT is_quoted AS is_first",
            f"{is_unterminated} OR NOT {ends_quoted} AS is_final",
        )
        return lines.selectExpr(*indexed_lines.columns, *flag_exprs)

    numbered_dfs = []
    # Parity counting needs the original read order, which is lost in the shuffle join with a large block table.
    if blocks.is_small:
        parity_lines = with_record_flags(
            csv_quoting.by_counting(indexed_lines, "is_quoted", "reading"),
            "(is_quoted = (quotes % 2 = 0))",
        )
        record_no = running_count_before("is_regular AND is_final") + F.expr(
            "records_before - counted_before + 1"
        )
        numbered_dfs.append(
            parity_lines.withColumn("record_no", record_no).filter("is_regular")
        )
    if blocks.metrics["irregular"] or not blocks.is_small:
        fallback_lines = csv_quoting.with_quote_transitions(
            indexed_lines.filter("NOT is_regular") if blocks.is_small else indexed_lines
        )
        tracked_lines = csv_quoting.by_following(fallback_lines, "is_quoted", "reading")
        record_no = F.count_if("is_final").over(csv_quoting.block_window()) + F.expr(
            "records_before + int(NOT is_final)"
        )
        numbered_dfs.append(
            with_record_flags(
                tracked_lines, "if(is_quoted, from_inside, from_outside)"
            ).withColumn("record_no", record_no)
        )
    return reduce(DataFrame.union, numbered_dfs)


def _join_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Emit each concatenated record on its final line. A null input marks a single-line record and stays null."""
    pending_lines = []
    for lines, final_flags in batches:
        is_final = final_flags.to_numpy(zero_copy_only=False)
        end_offsets = np.flatnonzero(is_final) + 1
        records = lines[:0]
        if len(end_offsets):
            offsets = np.append(0, end_offsets + sum(map(len, pending_lines)))
            records = pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, pa.concat_arrays([*pending_lines, lines])
                ),
                b"\n",
            )
            pending_lines = []
            lines = lines[end_offsets[-1] :]
        pending_lines.append(lines)
        yield records.take(pa.array(np.cumsum(is_final) - 1, mask=~is_final))
