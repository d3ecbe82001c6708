"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

An extra coordinate projects all vectors onto a sphere, where maximum inner product equals minimum distance.
This lets one set of hash functions (:mod:`probe_index`) index the whole table. Buckets are partitioned into *shards*.
Each vector is sent to one shard per hash table, and each query only to the shards of the buckets it probes.
Skewed shards are split into tiles by both vectors and queries. Candidates are ranked by exact score, and
Spark merges the per-shard top-k results.

The shard count grows with the table, so the per-shard results would grow faster than the input. To limit them, each
query first runs a small, fixed number of probes. The k-th score from that pass is a lower bound (the ``floor``
column), and the full search prunes candidates below it.

The hash functions and probe count depend on the data. They are calibrated once, from the exact neighbours
of ``CALIBRATION_QUERIES`` queries and the buckets of ``CALIBRATION_VECTORS`` vectors. Both are sampled by
id hash, so the result is independent of the cluster and of the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm._tasks import map_groups, map_slices
from tallyhouse.llm._vectors import as_matrix, is_finite_nonzero, normalize_rows
from tallyhouse.llm.probe_index import ProbeHashes, choose_hashes
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize, store
from tallyhouse.session import run_concurrently

CALIBRATION_QUERIES = 256
CALIBRATION_VECTORS = 2048
FLOOR_PROBES_PER_TABLE = 3

_PAIRS_AT_ONCE = 1 << 19
_VALUES_AT_ONCE = 1 << 16
# When sizing blocks, count each vector as at least this many values to allow for its keys and candidates.
_MIN_VECTOR_COST = 64


@dataclass(frozen=True)
class Hashing:
    """LSH settings: the number of hash ``tables`` (each holds a copy of the vectors) and the target ``recall``."""

    tables: int = 3
    recall: float = 0.96


@dataclass(frozen=True)
class _BucketRouter:
    """Routes vectors and queries of one dimensionality to buckets. ``radius`` is the maximum vector norm."""

    radius: float
    hashes: ProbeHashes
    probes: int
    shards_per_table: int

    @property
    def floor_probes(self) -> int:
        """Number of initial probes used to compute a query's score lower bound."""
        return min(self.probes, FLOOR_PROBES_PER_TABLE * self.hashes.tables)

    def routes(self, vectors: np.ndarray, is_query: bool) -> list[pa.Array]:
        """Return each vector's bucket keys grouped by shard, plus the lower-bound routes (null except for queries)."""
        if not is_query:
            routes = self._by_shard(
                self.hashes.keys(_project_to_unit_sphere(vectors, self.radius))
            )
            return [routes, pa.nulls(len(routes), routes.type)]
        keys = self.hashes.probe_sequences(_project_to_unit_sphere(vectors, None))
        return [
            self._by_shard(keys[:, :num_probes])
            for num_probes in (self.probes, self.floor_probes)
        ]

    def _by_shard(self, keys: np.ndarray) -> pa.Array:
        shards = keys % self.hashes.tables + self.hashes.tables * (
            arrays.hash64(keys) % self.shards_per_table
        ).astype(int)
        order = np.argsort(shards, axis=1)
        keys, shards = (
            np.take_along_axis(values, order, axis=1).ravel()
            for values in (keys, shards)
        )
        row_indices = np.repeat(np.arange(len(order)), order.shape[1])
        starts, sizes = arrays.find_runs(row_indices, shards)
        routes = pa.StructArray.from_arrays(
            [shards[starts], arrays.to_list_array(keys, sizes)], ["shard", "keys"]
        )
        return arrays.to_list_array(routes, np.bincount(row_indices[starts]))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    hashing: Hashing | None = Hashing(),
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``score``.

    The score is the exact inner product in double precision; ties are broken by the smaller id. A query never
    matches its own id. Queries with too few candidates fall back to brute-force search, so they return fewer than
    ``k`` rows only if no more neighbours exist. Rows are dropped if their id is null, or their vector is null, zero,
    or has a null or non-finite component. Only vectors of the same dimensionality are compared. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. If ``hashing`` is None, all queries use
    brute-force search. Each task holds two blocks of about ``block_values`` values.

    The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Only the first k + 1 copies of a vector can appear in a top-k result, allowing for an excluded self-match.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    capped_df = (
        _prepare_vectors(vectors, id_col, vector_col, False)
        .withColumn("copy_no", duplicate_rank)
        .filter(f"copy_no <= {k + 1}")
    )
    inputs = capped_df.drop("copy_no"), _prepare_vectors(
        queries, id_col, vector_col, True
    )
    vectors_df, queries_df = (
        stored.frame
        for stored in run_concurrently(
            vectors.sparkSession, *(partial(store, df) for df in inputs)
        )
    )

    def search_exact(query_subset_df: DataFrame) -> DataFrame:
        return _search(
            vectors_df.union(query_subset_df).selectExpr(
                "*", "0L AS shard", "array(0L) AS keys"
            ),
            k,
            block_values,
        )

    if not hashing:
        return search_exact(queries_df)
    routers = _calibrate_routers(
        vectors_df, queries_df, search_exact, hashing, block_values
    )
    combined_df = vectors_df.union(queries_df)
    routes_type = "array<struct<shard: long, keys: array<long>>>"
    schema = f"{combined_df.schema.toDDL()}, routes {routes_type}, floor_routes {routes_type}"
    routed = store(map_slices(combined_df, schema, partial(_route_slices, routers)))
    needs_lower_bounds = any(
        router.probes > router.floor_probes for router in routers.values()
    )
    bounded_df = (
        _with_score_lower_bounds(routed.frame, combined_df.columns, k, block_values)
        if needs_lower_bounds
        else routed.frame
    )
    neighbours_df = store(
        _search(
            bounded_df.selectExpr(*combined_df.columns, "inline(routes)"),
            k,
            block_values,
        )
    ).frame
    routed.release()
    complete_ids_df = neighbours_df.filter(F.col("rank") == k).select("query_id")
    incomplete = materialize(
        queries_df.join(complete_ids_df.toDF("id"), "id", "left_anti")
    )
    return (
        neighbours_df.join(complete_ids_df, "query_id", "left_semi").union(
            search_exact(incomplete.frame)
        )
        if incomplete.rows
        else neighbours_df
    )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of exact neighbours present in ``approximate_df``, or None if ``exact_df`` is empty."""
    join_keys = ["query_id", "neighbour_id"]
    joined_df = exact_df.select(*join_keys).join(
        approximate_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


def _prepare_vectors(
    rows: DataFrame, id_col: str, vector_col: str, is_query: bool
) -> DataFrame:
    renamed_df = rows.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    valid_df = renamed_df.filter(F.isnotnull("id") & is_finite_nonzero(F.col("vector")))
    deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.selectExpr(
        "*",
        "size(vector) AS length",
        f"{is_query} AS is_query",
        "double('-inf') AS floor",
    )


def _project_to_unit_sphere(vectors: np.ndarray, radius: float | None) -> np.ndarray:
    """Project to unit vectors with an extra coordinate, preserving inner-product order. ``radius`` is None for queries."""
    if radius is None:
        return np.pad(normalize_rows(vectors), ((0, 0), (0, 1)))
    points = vectors / radius
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - np.vecdot(points, points), 0))]
    )


def _calibrate_routers(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    search_exact: Callable,
    hashing: Hashing,
    block_values: int,
) -> dict[int, _BucketRouter]:
    """Build a router for each dimensionality with at least 25% of the sampled queries. Others use brute-force search."""

    def sample(rows: DataFrame, size: int) -> DataFrame:
        return rows.orderBy(F.hash("id"), "id").limit(size)

    query_sample = materialize(sample(queries_df, CALIBRATION_QUERIES))
    query_table = query_sample.frame.toArrow().sort_by("id")
    dims, counts = np.unique(query_table["length"], return_counts=True)
    eligible_df = vectors_df.filter(
        F.col("length").isin(*dims[4 * counts >= len(query_table)].tolist())
    )
    norm = F.expr(
        "aggregate(vector, 0D, (so_far, component) -> hypot(so_far, component))"
    )
    ground_truth, vector_sample, dim_stats = run_concurrently(
        vectors_df.sparkSession,
        lambda: lookup(
            eligible_df,
            materialize(search_exact(query_sample.frame)).renamed(neighbour_id="id"),
            ["id"],
        ).toArrow(),
        sample(eligible_df, CALIBRATION_VECTORS).toArrow,
        eligible_df.groupBy("length").agg(F.count("*"), F.max(norm)).collect,
    )
    routers = {}
    num_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    for dim, count, radius in dim_stats:
        dim_tables = [
            table.filter(pc.equal(table["length"], dim))
            for table in (query_table, ground_truth, vector_sample)
        ]
        if all(dim_tables):
            points = (
                _project_to_unit_sphere(as_matrix(rows["vector"]), r)
                for rows, r in zip(dim_tables, (None, radius, radius))
            )
            query_indices = pc.index_in(
                dim_tables[1]["query_id"], dim_tables[0]["id"]
            ).to_numpy()
            hashes, num_probes = choose_hashes(
                *points, query_indices, count, hashing.tables, hashing.recall
            )
            shards_per_table = max(
                2 * count * max(dim, _MIN_VECTOR_COST) / block_values,
                num_cores / hashing.tables,
            )
            routers[dim] = _BucketRouter(
                radius, hashes, num_probes, math.ceil(shards_per_table)
            )
    return routers


def _route_slices(
    routers: dict[int, _BucketRouter], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for dim, router in routers.items():
            dim_batch = batch.filter(pc.equal(batch["length"], dim))
            for is_query in (False, True):
                if rows := dim_batch.filter(pc.equal(dim_batch["is_query"], is_query)):
                    yield [
                        *rows.columns,
                        *router.routes(as_matrix(rows["vector"]), is_query),
                    ]


def _with_score_lower_bounds(
    routed_df: DataFrame, columns: list[str], k: int, block_values: int
) -> DataFrame:
    """Set each query's ``floor`` to the ``k``-th score from its initial probes. More probes cannot lower that score."""
    initial_results_df = _search(
        routed_df.selectExpr(*columns, "inline(coalesce(floor_routes, routes))"),
        k,
        block_values,
    )
    lower_bounds = materialize(
        initial_results_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score"
        )
    )
    queries_df = lookup(
        routed_df.filter("is_query"), lower_bounds, ["id"], "left", hot=()
    )
    return routed_df.filter("NOT is_query").unionByName(
        queries_df.withColumn("floor", F.nvl("score", "floor")).drop("score")
    )


def _search(sharded_df: DataFrame, k: int, block_values: int) -> DataFrame:
    """Return each query's top ``k`` vectors among those that share a bucket with it and score at least its ``floor``."""
    shard_cols = ["length", "shard"]
    block_fraction = f"greatest(length, {_MIN_VECTOR_COST}) / {block_values}"
    block_counts = (
        f"ceil(count_if(is_query) * {block_fraction}) AS wide",
        f"ceil(count_if(NOT is_query) * {block_fraction}) AS high",
    )
    grid_sizes_df = sharded_df.groupBy(shard_cols).agg(*map(F.expr, block_counts))
    tiles_df = (
        lookup(
            sharded_df, materialize(grid_sizes_df.filter("wide * high > 0")), shard_cols
        )
        .withColumn("own", F.expr("pmod(xxhash64(id), if(is_query, wide, high))"))
        .withColumn(
            "other", F.expr("explode(sequence(0, if(is_query, high, wide) - 1))")
        )
        .selectExpr(
            *sharded_df.columns,
            "if(is_query, own * high + other, other * high + own) AS tile",
        )
    )
    id_type = sharded_df.schema["id"].dataType.simpleString()
    schema = f"query_id {id_type}, neighbour_id {id_type}, score double"
    candidates_df = map_groups(
        tiles_df, [*shard_cols, "tile"], schema, partial(_search_tile, k)
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
    )
    return (
        candidates_df.select("query_id", rank.alias("rank"), "neighbour_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _search_tile(k: int, tile: pa.Table) -> list:
    vector_table, query_table = (
        tile.filter(pc.equal(tile["is_query"], is_query)).sort_by("id")
        for is_query in (False, True)
    )
    if not len(vector_table) or not len(query_table):
        return [[], [], []]
    vectors = as_matrix(vector_table["vector"])
    queries = as_matrix(query_table["vector"])
    self_match_indices = (
        pc.index_in(query_table["id"], vector_table["id"]).fill_null(-1).to_numpy()
    )
    select_top_k = partial(_select_top_k, queries, vectors, self_match_indices, k)
    pair_buffer = [np.zeros((2, 0), np.int64)]
    num_pending = 0
    for pairs in _find_candidate_pairs(
        queries,
        vectors,
        _probed_buckets(query_table["keys"], vector_table["keys"]),
        k + 1,
    ):
        pair_buffer.append(pairs)
        if (num_pending := num_pending + pairs.shape[1]) > _PAIRS_AT_ONCE:
            pair_buffer = [select_top_k(np.hstack(pair_buffer))[0]]
            num_pending = 0
    pairs, scores = select_top_k(np.hstack(pair_buffer))
    is_below_bound = scores < query_table["floor"].to_numpy()[pairs[0]]
    pairs, scores = pairs[:, ~is_below_bound], scores[~is_below_bound]
    return [
        *(
            table["id"].combine_chunks().take(indices)
            for table, indices in zip((query_table, vector_table), pairs)
        ),
        scores,
    ]


def _probed_buckets(
    probes: pa.ChunkedArray, keys: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and vector row indices for each probed bucket, with the queries split into batches."""
    query_indices = pc.list_parent_indices(probes).to_numpy()
    probes, keys = (pc.list_flatten(lists).to_numpy() for lists in (probes, keys))
    probe_order = np.argsort(probes)
    key_order = np.argsort(keys)
    starts, sizes = arrays.find_runs(keys[key_order])
    probe_starts, probe_ends = (
        np.searchsorted(probes[probe_order], keys[key_order[starts]], side)
        for side in ("left", "right")
    )
    probed = np.flatnonzero(probe_starts < probe_ends)
    # Process the largest buckets first, since they prune the most candidates from the others.
    for bucket in probed[np.argsort(-sizes[probed])]:
        vector_indices = key_order[starts[bucket] :][: sizes[bucket]]
        batch_size = _PAIRS_AT_ONCE // sizes[bucket] + 1
        for start in range(probe_starts[bucket], probe_ends[bucket], batch_size):
            yield query_indices[
                probe_order[start : min(start + batch_size, probe_ends[bucket])]
            ], vector_indices


def _find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, buckets: Iterator, k: int
) -> Iterator[np.ndarray]:
    """Yield (query, vector) index pairs that may be in the top ``k``, using float32 scores and a worst-case error bound."""
    points = vectors / np.abs(vectors).max()
    points = (points / np.linalg.norm(points, axis=1).max()).astype(np.float32)
    unit_queries = normalize_rows(queries).astype(np.float32)
    tolerance = 2 * (points.shape[1] + 2) * np.finfo(np.float32).eps
    lower_bounds = np.full(len(queries), -np.inf, np.float32)
    for query_indices, vector_indices in buckets:
        approx_scores = unit_queries[query_indices] @ points[vector_indices].T
        is_candidate = approx_scores >= lower_bounds[query_indices, None]
        if (exceeds_k := np.count_nonzero(is_candidate, axis=1) > k).any():
            lower_bounds[query_indices[exceeds_k]] = (
                np.partition(approx_scores[exceeds_k], -k, axis=1)[:, -k] - tolerance
            )
            is_candidate = approx_scores >= lower_bounds[query_indices, None]
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(vector_indices))
        yield np.stack([query_indices[rows], vector_indices[columns]])


def _select_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    own_rows: np.ndarray,
    k: int,
    pairs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` pairs and their exact scores, excluding the self-matches in ``own_rows``."""
    query_indices, vector_indices = pairs = pairs[:, own_rows[pairs[0]] != pairs[1]]
    scores = np.zeros(len(vector_indices))
    batch_size = _VALUES_AT_ONCE // vectors.shape[1] + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(vector_indices), batch_size)
    ):
        # Sum left to right so that floating-point results are identical on every machine.
        scores[batch] += np.cumsum(
            vectors[vector_indices[batch]] * queries[query_indices[batch]], axis=1
        )[:, -1]
    order = np.lexsort([vector_indices, -scores, query_indices])
    top_indices = order[
        arrays.concat_ranges(0, arrays.find_runs(query_indices[order])[1]) < k
    ]
    return pairs[:, top_indices], scores[top_indices]
