"""Find near-duplicate embeddings with a cosine self-join, prefiltered by binary codes and verified exactly.

1. Exact duplicates are collapsed into one weighted vector, and each vector is encoded once (:mod:`rotation_codes`).
2. Random-hyperplane LSH splits each group into buckets (*cells*) in several hash tables. Larger groups use more
   hyperplanes, and enough tables to keep the probability that a matching pair shares no cell below ``miss``. Large
   cells are split into blocks, and each pair of blocks forms a *tile*, the unit of work.
3. Only the codes are shuffled to the tiles, where confidence bounds prune nearly all pairs.
4. Full vectors are joined to the remaining pairs to compute exact cosine similarities. Each tile returns per-vector
   edge counts and a spanning forest rather than the pairs themselves.

A *core* (:mod:`vector_cores`) is a clique of matching vectors. When a core fills a block, its edges are counted
without comparing its blocks, which avoids quadratic work on dense clusters of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm import rotation_codes
from tallyhouse.llm._tasks import map_slices, map_small_groups, unique_column_name
from tallyhouse.llm._vectors import (
    COSINE_MARGIN,
    as_matrix,
    is_finite_nonzero,
    rescale_rows,
    normalize_rows,
)
from tallyhouse.llm.vector_cores import NO_CORE, find_dense_cores
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, checkpoint, materialize, store

_VALUES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Settings:
    """Settings for the near-duplicate search.

    Vectors match when their cosine similarity is at least ``threshold``. A pair exactly at the threshold is missed
    with probability below ``miss``. ``block_vectors`` only affects task sizing, and ``seed`` determines the rotation
    and the hyperplanes.
    """

    threshold: float = 0.93
    miss: float = 1e-4
    block_vectors: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.miss < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and miss between 0 and 1"
            )

    @property
    def code_risk(self) -> float:
        """The share of the ``miss`` budget allocated to the confidence bounds. LSH uses the remainder."""
        return self.miss / 100

    def layout(self, vectors: int) -> tuple[int, int]:
        """Return the table count and hyperplanes per table that minimise replication for a group of this size."""
        collision_prob = min(1 - math.acos(self.threshold) / math.pi, 1 - COSINE_MARGIN)
        n_blocks = math.ceil(vectors / self.block_vectors)
        lsh_layouts = [
            (
                math.ceil(
                    math.log(self.miss - self.code_risk)
                    / math.log1p(-(collision_prob**n_planes))
                ),
                n_planes,
            )
            for n_planes in range(1, n_blocks.bit_length() + 2)
        ]
        # Cell sizes are skewed, so the average cell must be smaller than a block for cells to fit in one.
        return min(
            [(1, 0), *lsh_layouts],
            key=lambda layout: layout[0]
            * max(1, 2 * n_blocks / 2 ** max(layout[1], 1)),
        )


def find_near_duplicate_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    by: str | None = None,
    **settings: float,
) -> DataFrame:
    """Add ``n_links``, the number of other rows that meet the cosine similarity threshold, and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, including its own. Vectors are compared
    only if they have the same length and, when ``by`` is set, the same value in that column. Matches are verified
    in double precision and the threshold is inclusive; see :class:`Settings` for the false negative probability.

    A row has no matches if its ``by`` value is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Duplicate rows and ids are counted separately, and identical vectors always match.
    ``component_id`` is null only if every id in the component is null. Empty input returns an empty result, and
    existing columns with the same names as the output columns are overwritten.
    """
    options = Settings(**settings)
    label = F.col(by) if by else F.lit(0)
    vector = F.col(vector_col)
    valid_rows = rows.filter(label.isNotNull() & is_finite_nonzero(vector))
    distinct = valid_rows.groupBy(label.alias("label"), vector.alias("vector")).agg(
        F.count("*").alias("copies"), F.min(id_col).alias("first_id")
    )
    # Sort so that the generated keys are deterministic across task retries.
    hashed = distinct.withColumn(
        "draw", F.xxhash64("label", "vector")
    ).sortWithinPartitions("draw", "label", "vector")
    vectors = store(
        hashed.selectExpr(
            "*", "size(vector) AS length", "monotonically_increasing_id() AS key"
        )
    )
    encoded = _encode(vectors, options)
    summary = _summarise_components(encoded.frame, _find_edges(encoded.frame, options))
    for table in (vectors, encoded):
        table.release()

    aliases = {name: unique_column_name(name) for name in summary.frame.columns}
    keyed = rows.withColumns({aliases["label"]: label, aliases["vector"]: vector})
    joined = lookup(
        keyed, summary.renamed(**aliases), [aliases["label"], aliases["vector"]], "left"
    )
    outputs = {
        "n_links": F.zeroifnull(aliases["n_links"]),
        "component_id": F.coalesce(aliases["component_id"], id_col),
    }
    return joined.withColumns(outputs).drop(*aliases.values())


def drop_near_duplicate_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    by: str | None = None,
    **settings: float,
) -> DataFrame:
    """Keep the rows with the smallest id per :func:`find_near_duplicate_vectors` component, with columns unchanged."""
    columns = {
        "id": F.col(id_col),
        "vector": F.col(vector_col),
        "label": F.col(by) if by else F.lit(0),
    }
    wrapped = rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return (
        find_near_duplicate_vectors(wrapped, *columns, **settings)
        .filter("id <=> component_id")
        .select("row.*")
    )


def _encode(vectors: SizedFrame, options: Settings) -> SizedFrame:
    """Add each vector's ``group``, encoded ``record``, LSH ``cells`` (one per table) and ``core``."""
    by_group = vectors.frame.groupBy("label", "length")
    groups = materialize(
        by_group.agg(F.min("key").alias("group"), F.count("*").alias("members"))
    )
    grouped = lookup(vectors.frame, groups, ["label", "length"])
    cores = find_dense_cores(
        grouped, vectors.rows, options.threshold, options.block_vectors, options.seed
    )
    kernel = partial(
        _encode_slices, options, grouped.sparkSession.sparkContext.broadcast(cores)
    )
    schema = f"{grouped.schema.toDDL()}, record binary, cells array<long>, core int"
    return store(map_slices(grouped, schema, kernel))


def _encode_slices(
    options: Settings, cores: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        batch = batch.sort_by([("length", "ascending"), ("members", "ascending")])
        block_counts = -(-batch["members"].to_numpy() // options.block_vectors)
        for start, count in zip(
            *arrays.find_runs(batch["length"].to_numpy(), block_counts)
        ):
            chunk = batch.slice(start, count)
            unit_vectors = normalize_rows(as_matrix(chunk["vector"]))
            groups = chunk["group"].to_numpy()
            records = rotation_codes.encode(
                unit_vectors, chunk["draw"].to_numpy(), options.seed
            )
            n_tables, n_planes = options.layout(chunk["members"][0].as_py())
            sign_bits = (
                unit_vectors
                @ _random_hyperplanes(
                    unit_vectors.shape[1], n_tables * n_planes, options.seed
                )
                > 0
            )
            cells = sign_bits.reshape(count, n_tables, n_planes) @ (
                1 << np.arange(n_planes)
            )
            packed = arrays.to_binary_array(
                records.view(np.uint8), np.arange(count + 1) * records.itemsize
            )
            cell_lists = arrays.to_list_array(cells.ravel(), np.full(count, n_tables))
            yield [
                *chunk.columns,
                packed,
                cell_lists,
                cores.value.of(unit_vectors, groups),
            ]


@lru_cache(maxsize=16)
def _random_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, 1]).standard_normal((dimensions, count))


def _find_edges(encoded: DataFrame, options: Settings) -> SizedFrame:
    """Return, per tile, each matched ``key`` with its matching row count (``linked``) and spanning tree ``root``."""
    tiles = _tiles(encoded, options.block_vectors)
    schema = (
        "tile long, key long, table int, cell long, first long, second long, block long"
    )
    candidates = map_small_groups(
        tiles, "tile", schema, partial(_prefilter_tiles, options)
    )
    joined = candidates.join(
        encoded.drop("label", "first_id", "draw", "members"), "key"
    )
    return store(
        map_small_groups(
            joined,
            "tile",
            "key long, linked long, root long",
            partial(_find_tile_edges, options),
        )
    )


def _tiles(encoded: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate each record to every tile (``first``, ``second``) that pairs its ``block`` with itself or another.

    Within a cell, blocks of vectors that belong to no core are numbered first, followed by each core's blocks.
    """
    cell_keys = ["group", "table", "cell"]
    exploded = encoded.selectExpr("*", "posexplode(cells) AS (table, cell)")
    over_cell = f"OVER (PARTITION BY {', '.join(f'`{name}`' for name in cell_keys)}"
    block_ranges = (
        exploded.groupBy(*cell_keys, "core")
        .agg(F.expr(f"bigint(ceil(count(*) / {block_vectors})) AS own"))
        .selectExpr(
            "*",
            f"sum(own) {over_cell} ORDER BY core) - own AS earlier",
            f"sum(own) {over_cell}) AS blocks",
        )
    )
    with_ranges = lookup(
        exploded,
        materialize(block_ranges.filter("blocks > 1")),
        [*cell_keys, "core"],
        "left",
    )
    skipped = f"if(core = {NO_CORE}, 0, own)"
    return (
        with_ranges.fillna({"own": 1, "earlier": 0, "blocks": 1})
        .filter(f"blocks > {skipped}")
        .selectExpr(
            "*",
            "earlier + pmod(draw, own) AS block",
            f"explode(sequence(0, blocks - {skipped} - 1)) AS step",
        )
        .withColumn("other", F.expr(f"if(step < earlier, step, step + {skipped})"))
        .withColumns(
            {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
        )
        .select("key", "length", "record", *cell_keys, "first", "second", "block")
        .withColumn("tile", F.xxhash64(*cell_keys, "first", "second"))
    )


def _generate_candidate_pairs(
    options: Settings, rows: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each tile in ``rows`` with the left and right row indices of the pairs that pass the code prefilter."""
    tile_keys = ["group", "table", "cell", "first", "second"]
    rows = rows.sort_by(
        [(name, "ascending") for name in (*tile_keys, "block", "record", "key")]
    ).combine_chunks()
    for start, count in zip(
        *arrays.find_runs(*(rows[name].to_numpy() for name in tile_keys))
    ):
        if count > 1:
            tile = rows.slice(start, count)
            records = arrays.flatten_bytes(tile["record"])[0].view(
                rotation_codes.record_type(tile["length"][0].as_py())
            )
            left, right = (
                np.flatnonzero(pc.equal(tile["block"], tile[side]))
                for side in ("first", "second")
            )
            is_candidate = rotation_codes.may_reach_threshold(
                records[left], records[right], options.threshold, options.code_risk
            )
            left, right = (
                side[indices]
                for side, indices in zip((left, right), np.nonzero(is_candidate))
            )
            if (is_ordered := left < right).any():
                yield tile, left[is_ordered], right[is_ordered]


def _prefilter_tiles(options: Settings, rows: pa.Table) -> list:
    """Return the keys and tile assignments of records that appear in at least one candidate pair."""
    candidates = [
        tile.filter(np.bincount(np.append(left, right), minlength=len(tile)) > 0)
        for tile, left, right in _generate_candidate_pairs(options, rows)
    ]
    result = pa.concat_tables([rows[:0], *candidates]).select(
        ["tile", "key", "table", "cell", "first", "second", "block"]
    )
    return [column.combine_chunks() for column in result.columns]


def _find_tile_edges(options: Settings, rows: pa.Table) -> np.ndarray:
    results = [np.zeros((3, 0), np.int64)]
    for tile, left, right in _generate_candidate_pairs(options, rows):
        keys, cores, copies = (
            tile[name].to_numpy() for name in ("key", "core", "copies")
        )
        should_compare = (cores[left] != cores[right]) | (cores[left] == NO_CORE)
        left = left[should_compare]
        right = right[should_compare]
        # To avoid double counting, process a pair only in the first table where it shares a cell.
        for cells in (
            pc.list_flatten(tile["cells"])
            .to_numpy()
            .reshape(len(tile), -1)
            .T[: tile["table"][0].as_py()]
        ):
            should_compare = cells[left] != cells[right]
            left = left[should_compare]
            right = right[should_compare]
        is_match = (
            _cosine_similarities(as_matrix(tile["vector"]), left, right)
            >= options.threshold
        )
        src = np.append(left[is_match], right[is_match])
        dst = np.append(right[is_match], left[is_match])
        degrees = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
        results.append(
            np.stack([keys, degrees, keys[_find_component_roots(len(tile), src, dst)]])[
                :, degrees > 0
            ]
        )
    return np.concatenate(results, axis=1)


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact cosine similarities for row pairs. Scaling by powers of two is lossless and prevents overflow."""
    scaled = rescale_rows(vectors)
    dot_products = np.zeros(len(left))
    chunk_size = _VALUES_AT_ONCE // vectors.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    ):
        dot_products[chunk] = np.vecdot(scaled[left[chunk]], scaled[right[chunk]])
    squared_norms = np.vecdot(scaled, scaled)
    return dot_products / np.sqrt(squared_norms[left] * squared_norms[right])


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each of ``count`` nodes to the smallest index in its component. Edges must be given in both directions."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, src, dst)
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _summarise_components(encoded: DataFrame, tile_edges: SizedFrame) -> SizedFrame:
    """Return ``label``, ``vector``, ``n_links`` and ``component_id`` for each distinct vector that has a match."""
    in_core = encoded.filter(F.col("core") != NO_CORE)
    cores = materialize(
        in_core.groupBy("core").agg(
            F.sum("copies").alias("weight"), F.min("key").alias("root")
        )
    )
    edges = tile_edges.frame.union(
        lookup(in_core, cores, ["core"]).selectExpr("key", "weight - copies", "root")
    )
    exact_duplicates = encoded.filter("copies > 1").selectExpr(
        "key", "copies - 1", "key"
    )
    degrees = materialize(
        edges.union(exact_duplicates)
        .groupBy("key")
        .agg(F.sum("linked").alias("n_links"))
    )
    matched = lookup(encoded, degrees, ["key"], hot=()).withColumn(
        "component_id", F.col("first_id")
    )
    if tile_edges.rows or cores.rows:
        components = connected_components(
            edges.filter("key <> root").selectExpr("key AS src", "root AS dst")
        )
        members = checkpoint(
            components.toDF("key", "tree").join(
                encoded.select("key", "first_id"), "key"
            )
        )
        min_ids = materialize(
            members.groupBy("tree").agg(F.min("first_id").alias("smallest"))
        )
        component_ids = materialize(
            lookup(members, min_ids, ["tree"]).select("key", "smallest")
        )
        joined = lookup(matched, component_ids, ["key"], "left", hot=())
        matched = joined.withColumn("component_id", F.least("first_id", "smallest"))
    summary = store(matched.select("label", "vector", "n_links", "component_id"))
    tile_edges.release()
    return summary
