"""Allow or block URLs by host and path rules, using a memory-mapped array of sorted digests.

Spark writes the rules to index files sorted by 64-bit xxHash. Each executor fetches the files once and its
workers share the mapped pages, so millions of rules use no heap memory and the URLs are not shuffled.
A URL's host and parent domains are looked up first. Their entries list the path lengths that have rules,
and only prefixes of those lengths are looked up next. Every hash match is verified against the stored string.

An index too large for the executors' disks stays in shared storage. The distinct lookup keys are then
repartitioned by index file instead, so that a task holds only one file at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm._arrays import (
    extract_byte_ranges,
    flatten_bytes,
    lengths_to_row_indices,
    find_runs,
)
from tallyhouse.llm._tasks import annotate, resolve_uri, map_groups, map_slices, as_text
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, checkpoint, materialize
from tallyhouse.session import fresh_dir, parallelism
from tallyhouse.sources import files

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Must match the seed used by Spark's xxhash64.
_SEED = 42


@dataclass(frozen=True)
class UrlIndex:
    """Index files in ``folder``, keyed by file id. Each ``digest_bits``-bit digest is in file ``digest % file_count``."""

    folder: str
    names: dict[int, str]
    file_count: int
    digest_bits: int
    longest_rule: int
    is_on_executors: bool

    def entries(self, file_id: int) -> pa.RecordBatch:
        """Read one index file from within a task. The file is memory-mapped unless it is in remote storage."""
        if self.is_on_executors:
            source = pa.memory_map(SparkFiles.get(self.names[file_id]))
        else:
            file_system, path = resolve_uri(f"{self.folder}/{self.names[file_id]}")
            is_local = isinstance(file_system, LocalFileSystem)
            source = (
                pa.memory_map(path) if is_local else file_system.open_input_file(path)
            )
        return pa.ipc.open_file(source).get_batch(0)


def build_url_index(
    rules: DataFrame,
    file_bytes: int = 64 << 20,
    digest_bits: int = 64,
    executor_bytes: int = 4 << 30,
) -> UrlIndex:
    """Build a lookup index from ``rules``, which has the columns ``host``, ``path`` and ``verdict``.

    An index of up to ``executor_bytes`` is copied to every executor; this does not affect the verdicts.
    A null path is treated as empty, and rules with no host or verdict are ignored. If a rule appears with
    both verdicts, block takes precedence. Lowering ``digest_bits`` only increases hash collisions. Raises
    ``ValueError`` for an unknown verdict or a rule that no URL can match.
    """
    spark = rules.sparkSession
    normalised_df = rules.select(
        _lower_case(as_text("host")).alias("host"),
        as_text("path").alias("path"),
        "verdict",
    )
    # Each rule emits its own entry plus a row that records its path length in the entry for its host.
    stacked_df = normalised_df.filter("host <> '' AND verdict IS NOT NULL").selectExpr(
        "stack(2, host || path, verdict, NULL, host, NULL, nullif(octet_length(path), 0)) AS (rule, verdict, length)",
        f"verdict NOT IN ('{ALLOW}', '{BLOCK}') OR host RLIKE '[/?#]' OR path RLIKE '^[^/]|[?#]' AS is_faulty",
    )
    merged_df = stacked_df.groupBy("rule").agg(
        F.max("verdict").alias("verdict"),
        F.collect_set("length").alias("lengths"),
        F.max("is_faulty").alias("faulty"),
    )
    entries = materialize(
        merged_df,
        faulty=F.expr("min(if(faulty, rule, NULL))"),
        longest=F.max(F.octet_length("rule")),
    )
    if entries.metrics["faulty"]:
        raise ValueError(
            f"A rule for {entries.metrics['faulty']} has an unknown verdict, or a malformed host or path"
        )

    file_count = max(1, math.ceil(entries.size / file_bytes))
    folder = fresh_dir(spark, "url-index")
    files.create_dir(spark, folder)
    folder = files.resolved_uri(spark, folder)
    hashed_df = entries.frame.withColumn("digest", _digest("rule", digest_bits))
    bucketed_df = hashed_df.withColumn("file", F.pmod("digest", F.lit(file_count)))
    file_names = dict(
        map_groups(
            bucketed_df,
            ["file"],
            "file long, name string",
            partial(_write_file, folder),
        ).collect()
    )
    is_on_executors = entries.size <= executor_bytes
    if is_on_executors:
        for file_name in file_names.values():
            spark.sparkContext.addFile(f"{folder}/{file_name}")
    return UrlIndex(
        folder,
        file_names,
        file_count,
        digest_bits,
        entries.metrics["longest"] or 0,
        is_on_executors,
    )


def classify_urls(
    rows: DataFrame, index: UrlIndex, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path, or null) and the ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased; the path runs from there to any ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match takes precedence, with ties going to the
    longer host. If no rule matches, the verdict is ``default``. Rows are classified independently.

    URLs are never truncated, and empty input produces empty output. Existing columns with the same names
    as the output columns are overwritten.
    """
    host, path = (
        F.regexp_extract(as_text(url_col), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = rows.withColumns({"host": _lower_case(host), "path": path})
    if not index.is_on_executors:
        return _classify_with_shuffle(parsed_df, index, default)
    return annotate(
        parsed_df,
        F.struct("host", "path"),
        "rule string, verdict string",
        partial(_classify_batch, index, default),
    )


def _lower_case(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _digest(column: str, bits: int) -> Column:
    return F.shiftright(F.xxhash64(column), 64 - bits)


def _write_file(folder: str, entries: pa.Table) -> list:
    file_system, root = resolve_uri(folder)
    file_name = f"rules-{uuid.uuid4().hex}.arrow"
    table = (
        entries.select(["digest", "rule", "verdict", "lengths"])
        .sort_by("digest")
        .combine_chunks()
    )
    with file_system.open_output_stream(f"{root}/{file_name}") as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    return [entries["file"][:1].combine_chunks(), [file_name]]


def _probe_index(
    index: UrlIndex, keys: pa.Array, read_file: Callable[[int], pa.RecordBatch]
) -> tuple[np.ndarray, pa.Table]:
    """Return the positions of the ``keys`` found in the index, along with their entries."""
    hashes = map(
        xxhash.xxh64_intdigest, keys.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    digests = (
        np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        >> 64 - index.digest_bits
    )
    schema = pa.schema(
        {"rule": pa.string(), "verdict": pa.string(), "lengths": pa.list_(pa.int32())}
    )
    hits = [np.zeros(0, np.int64)]
    entries = [schema.empty_table()]
    file_ids = digests % index.file_count
    for file_id in index.names.keys() & np.unique(file_ids).tolist():
        bucket, key_indices = read_file(file_id), np.flatnonzero(file_ids == file_id)
        positions, ends = (
            bucket["digest"].to_numpy().searchsorted(digests[key_indices], side)
            for side in ("left", "right")
        )
        while len(active := np.flatnonzero(positions < ends)):
            key_indices, positions, ends = (
                key_indices[active],
                positions[active],
                ends[active],
            )
            is_match = pc.equal(
                bucket["rule"].take(positions).cast(pa.binary()), keys.take(key_indices)
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            hits.append(key_indices[is_match])
            entries.append(
                pa.table(bucket.select(schema.names).take(positions[is_match])).cast(
                    schema
                )
            )
            positions = positions + 1
    return np.concatenate(hits), pa.concat_tables(entries)


def _classify_batch(index: UrlIndex, default: str, urls: pa.StructArray) -> list:
    hosts, paths = urls.flatten()
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(hosts, paths, pa.scalar("", hosts.type))
    )
    host_ends = offsets[:-1] + pc.binary_length(hosts).to_numpy()
    dots = np.flatnonzero(data == ord("."))
    dot_row_ids = np.searchsorted(offsets, dots, "right") - 1
    in_host = dots < host_ends[dot_row_ids]
    starts = np.concatenate([offsets[:-1], dots[in_host] + 1])
    row_ids = np.concatenate([np.arange(len(urls)), dot_row_ids[in_host]])
    in_bounds = host_ends[row_ids] - starts <= index.longest_rule
    starts = starts[in_bounds]
    row_ids = row_ids[in_bounds]

    domain_hits, domains = _probe_index(
        index,
        extract_byte_ranges(data, starts, host_ends[row_ids] - starts),
        index.entries,
    )
    candidates = domain_hits[
        lengths_to_row_indices(pc.list_value_length(domains["lengths"]).to_numpy())
    ]
    ends = (
        host_ends[row_ids[candidates]] + pc.list_flatten(domains["lengths"]).to_numpy()
    )
    in_bounds = ends <= offsets[row_ids[candidates] + 1]
    candidates = candidates[in_bounds]
    ends = ends[in_bounds]
    prefix_hits, prefixes = _probe_index(
        index,
        extract_byte_ranges(data, starts[candidates], ends - starts[candidates]),
        index.entries,
    )

    entries = pa.concat_tables([domains, prefixes])
    domain_ids = np.concatenate([domain_hits, candidates[prefix_hits]])
    order = np.lexsort(
        [
            starts[domain_ids],
            -pc.utf8_length(entries["rule"]).to_numpy(),
            row_ids[domain_ids],
        ]
    )
    order = order[entries["verdict"].is_valid().to_numpy()[order]]
    best_matches = order[find_runs(row_ids[domain_ids[order]])[0]]
    match_by_row = np.full(len(urls), -1)
    match_by_row[row_ids[domain_ids[best_matches]]] = best_matches
    results = entries.take(pa.array(match_by_row, mask=match_by_row < 0))
    return [
        results["rule"].combine_chunks(),
        results["verdict"].fill_null(default).combine_chunks(),
    ]


def _classify_with_shuffle(
    parsed_df: DataFrame, index: UrlIndex, default: str
) -> DataFrame:
    """Run the domain and prefix lookups of :func:`_classify_batch` once per distinct key and join the results back."""
    host_suffix = F.right(F.concat(F.lit("."), "host"), F.lit(index.longest_rule + 1))
    domain_keys = F.regexp_extract_all(host_suffix, F.lit(r"(?s)\.(?=(.+))")).cast(
        "array<binary>"
    )
    domains_df = checkpoint(parsed_df.select("host", "path").distinct()).withColumn(
        "key", F.explode(domain_keys)
    )
    prefixes_df = checkpoint(
        lookup(domains_df, _find_entries(domains_df, index), ["key"])
        .selectExpr(
            "host", "path", "key", "explode(array_append(lengths, 0)) AS length"
        )
        .filter("length <= octet_length(path)")
        .selectExpr(
            "host",
            "path",
            "length(key) AS host_length",
            "key || substring(binary(path), 1, length) AS key",
        )
    )
    matches_df = lookup(prefixes_df, _find_entries(prefixes_df, index), ["key"]).filter(
        "verdict IS NOT NULL"
    )
    best_match = F.max(
        F.struct(F.length("rule"), "host_length", "rule", "verdict")
    ).alias("best")
    verdicts_df = (
        matches_df.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.verdict")
    )
    nested_df = parsed_df.drop("rule", "verdict").select(
        "host", "path", F.struct("*").alias("row")
    )
    classified_df = lookup(
        nested_df, materialize(verdicts_df), ["host", "path"], "left"
    )
    return classified_df.select(
        "row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def _find_entries(probe_df: DataFrame, index: UrlIndex) -> SizedFrame:
    """Return each distinct ``key`` in ``probe_df`` that exists in the index, along with its entry."""

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        read_file = lru_cache(maxsize=1)(index.entries)
        for batch in batches:
            yield [
                column.combine_chunks()
                for column in _probe_index(index, batch["key"], read_file)[1].columns
            ]

    tasks_per_file = math.ceil(parallelism(probe_df.sparkSession) / index.file_count)
    file_id = F.pmod(_digest("key", index.digest_bits), F.lit(index.file_count))
    keys_df = probe_df.select("key").distinct().withColumn("file", file_id)
    partitioned_df = keys_df.repartition(
        "file", F.pmod(F.hash("key"), F.lit(tasks_per_file))
    ).sortWithinPartitions("file")
    entries_df = map_slices(
        partitioned_df,
        "rule string, verdict string, lengths array<int>",
        probe_partition,
    )
    return materialize(entries_df.withColumn("key", F.col("rule").cast("binary")))
