"""Graph algorithms on edge tables with the columns ``src`` and ``dst``.

Each iteration uses only joins and partial aggregations. Adjacency lists are never collected, so even
a hub with a third of the edges is distributed across all tasks. State is written to shared storage
between iterations, and the algorithms run until convergence rather than for a fixed number of steps.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import hot_keys, lookup, lookup_each, salted_join
from tallyhouse.operators.materialize import SizedFrame, checkpoint, materialize, store

HOPS_BEFORE_SHORTCUTS = 6
HOPS_PER_CLEAN_UP = 16
MAX_PUSHES_PER_JOB = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a numeric ``label`` that identifies its connected component.

    Each iteration merges nodes into a neighbour chosen by random priority. This contracts even a
    single long chain by a constant factor, so the number of iterations is logarithmic.
    """
    # Sort so that labels are deterministic across task retries.
    nodes = materialize(
        _nodes(edges)
        .sortWithinPartitions("node")
        .withColumn("label", F.monotonically_increasing_id())
    )
    remaining_edges = store(_relabel(edges.select("src", "dst"), nodes))
    merges = []
    while remaining_edges.rows:
        merges.append(_choose_merge_targets(remaining_edges.frame))
        previous_edges = remaining_edges
        remaining_edges = store(_relabel(remaining_edges.frame, merges[-1]))
        previous_edges.release()
    remaining_edges.release()
    return reduce(
        lambda acc, labels: _compose_labels(labels, acc), reversed([nodes, *merges])
    ).frame


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def _relabel(edges: DataFrame, labels: SizedFrame) -> DataFrame:
    """Replace endpoints with their labels and return the distinct undirected edges, without self-loops."""
    lookups = [
        (labels.renamed(node="src", label="a"), ["src"]),
        (labels.renamed(node="dst", label="b"), ["dst"]),
    ]
    return (
        lookup_each(edges, lookups)
        .filter("a <> b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame) -> SizedFrame:
    """Label each node with its highest-priority neighbour (or itself), then apply one pointer-jumping step."""
    preferred_endpoint = F.expr("if(xxhash64(src) < xxhash64(dst), src, dst)")
    targets = materialize(
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            preferred_endpoint.alias("label"),
        )
        .groupBy("node")
        .agg(F.min_by("label", F.xxhash64("label")).alias("label"))
    )
    return materialize(_compose_labels(targets, targets).frame)


def _compose_labels(first: SizedFrame, second: SizedFrame) -> SizedFrame:
    """Compose two label mappings. Labels with no match in ``second`` are unchanged."""
    joined = lookup(
        first.frame,
        second.renamed(label="next_label").renamed(node="label"),
        ["label"],
        "left",
    )
    return first.derive(
        joined.select("node", F.coalesce("next_label", "label").alias("label"))
    )


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> SizedFrame:
    """Find the earliest ``arrival`` at every ``node`` reachable from ``seeds`` by a time-respecting path.

    ``edges`` has a ``time`` column, and ``seeds`` has ``node`` and ``arrival``. An edge can be traversed
    if its source was reached at or before its time. Each iteration expands and writes only the frontier:
    the nodes whose arrival just improved. If paths turn out to be long, edges that cannot improve any
    arrival are pruned, and shortcuts are added to the rest by path doubling.
    """
    routes = edges.selectExpr("src", "dst", "time AS departure", "time AS arrival")
    states = [frontier := store(_min_arrival_per_node(seeds))]
    reached, shortcuts = frontier.frame, None
    for hops in count(1):
        if not frontier.rows:
            break
        if hops % HOPS_PER_CLEAN_UP == HOPS_BEFORE_SHORTCUTS:
            states += [
                earliest := store(_min_arrival_per_node(reached)),
                pruned := store(_prune_routes(routes, earliest.frame)),
            ]
            reached, routes = earliest.frame, pruned.frame
            shortcuts = shortcuts or _deduplicate_routes(routes)
        if shortcuts and shortcuts.rows:
            states.append(shortcuts := _double_routes(shortcuts))
            routes = routes.unionByName(shortcuts.frame.drop("ready"))
        traversed = lookup(
            routes, frontier.renamed(node="src", arrival="ready"), ["src"]
        ).filter("ready <= departure")
        improved_arrivals = _compute_arrival_bounds(traversed, reached).filter(
            "arrival IS DISTINCT FROM known"
        )
        states.append(frontier := store(improved_arrivals.drop("known")))
        reached = reached.unionByName(frontier.frame)
    arrivals = materialize(_min_arrival_per_node(reached))
    for state in states:
        state.release()
    return arrivals


def _min_arrival_per_node(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("node").agg(F.min("arrival").alias("arrival"))


def _compute_arrival_bounds(routes: DataFrame, reached: DataFrame) -> DataFrame:
    """Return each node's ``known`` arrival, and its earliest ``arrival`` if all ``routes`` are traversable."""
    candidates = routes.selectExpr("dst AS node", "arrival", "NULL AS known")
    combined = candidates.unionByName(reached.withColumn("known", F.col("arrival")))
    return combined.groupBy("node").agg(
        F.min("arrival").alias("arrival"), F.min("known").alias("known")
    )


def _prune_routes(routes: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep routes whose source may be reached by departure and that would improve the destination's arrival."""
    bounds = materialize(_compute_arrival_bounds(routes, reached))
    lookups = [
        (
            bounds.derive(bounds.frame.selectExpr("node AS src", "arrival AS at_best")),
            ["src"],
        ),
        (bounds.derive(bounds.frame.selectExpr("node AS dst", "known")), ["dst"]),
    ]
    can_improve = (
        "src <> dst AND at_best <= departure AND (known IS NULL OR arrival < known)"
    )
    return lookup_each(routes, lookups).filter(can_improve).select(*routes.columns)


def _deduplicate_routes(routes: DataFrame) -> SizedFrame:
    """Keep one route per destination and arrival time, so that chaining routes causes no join fan-out.

    ``ready`` is the latest arrival at the source at or before departure, and identifies the predecessor route.
    """
    legs = routes.groupBy("dst", "arrival").agg(
        F.max(F.struct("departure", "src")).alias("leg")
    )
    legs = checkpoint(legs.select("dst", "arrival", "leg.*"))
    events = legs.selectExpr(
        "stack(2, src, departure, NULL, dst, arrival, arrival) AS (src, departure, ready)"
    )
    latest_arrival = F.max(F.max("ready")).over(
        Window.partitionBy("src").orderBy("departure")
    )
    ready_times = materialize(
        events.groupBy("src", "departure").agg(latest_arrival.alias("ready"))
    )
    return materialize(lookup(legs, ready_times, ["src", "departure"]))


def _double_routes(routes: SizedFrame) -> SizedFrame:
    """Run one path-doubling step by joining each route to its predecessor."""
    second_legs = routes.frame.selectExpr(
        "src AS via", "ready AS reaches_via", "dst", "arrival"
    )
    joined = lookup(
        second_legs,
        routes.renamed(dst="via", arrival="reaches_via"),
        ["via", "reaches_via"],
    )
    return store(
        joined.filter("src <> dst").select(
            "src", "dst", "departure", "arrival", "ready"
        )
    )


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by their positive ``weight``.

    Every node starts with one unit of rank, accumulates the rank it receives, and pushes the damped
    residual along its outgoing edges. Dangling nodes only rescale the result, so normalisation accounts
    for them. Once no source node's residual exceeds ``tolerance``, every score's relative error is within
    that tolerance. Edges whose source has no residual are pruned between iterations.
    """
    weights = checkpoint(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    out_weights = materialize(weights.groupBy("src").agg(F.sum("weight").alias("sent")))
    transitions = lookup(weights, out_weights, ["src"]).select(
        "src", "dst", (F.expr("weight / sent") * damping).alias("share")
    )
    source_nodes = out_weights.frame.selectExpr("src AS node", "0D AS share")
    first_hop = transitions.selectExpr("dst AS node", "share").unionByName(source_nodes)
    state = store(
        first_hop.groupBy("node").agg(
            F.expr("1 + sum(share) AS received"), F.expr("sum(share) AS pending")
        )
    )
    states = [state]
    while True:
        residuals = state.derive(
            state.frame.filter("pending > 0").selectExpr("node AS src", "pending")
        )
        active_edges = materialize(
            lookup(transitions, residuals, ["src"]), most=F.max("pending")
        )
        if (active_edges.metrics["most"] or 0) <= tolerance:
            break
        # Run few pushes per job while the edge set is shrinking fast, and no more than damping alone would need.
        pushes_needed = math.ceil(
            math.log(tolerance / active_edges.metrics["most"], damping)
        )
        state = store(
            _propagate_residuals(
                active_edges, min(pushes_needed, 4 ** len(states), MAX_PUSHES_PER_JOB)
            )
        )
        states.append(state)
        transitions = active_edges.frame.drop("pending")
    contributions = reduce(DataFrame.unionByName, (state.frame for state in states))
    ranks = materialize(
        contributions.groupBy("node").agg(F.sum("received").alias("received")),
        overall=F.sum("received"),
    )
    for state in states:
        state.release()
    return ranks.frame.select(
        "node",
        (F.col("received") / F.lit(ranks.metrics["overall"] or 1.0)).alias("score"),
    )


def _propagate_residuals(active_edges: SizedFrame, num_pushes: int) -> DataFrame:
    """Propagate residuals ``num_pushes`` hops and return each node's ``received`` rank and ``pending`` residual."""
    # Add a self-loop to each node to carry its accumulated rank between pushes.
    self_loops = active_edges.frame.selectExpr(
        "dst AS node", "dst", "0D AS share", "1 AS keep"
    ).distinct()
    links = active_edges.frame.selectExpr(
        "src AS node", "dst", "share", "0 AS keep"
    ).unionByName(self_loops)
    if active_edges.is_small:
        join_links = partial(F.broadcast(links).join, on="node")
    else:
        join_links = partial(
            salted_join,
            links,
            on=["node"],
            hot_left=hot_keys(active_edges.frame, ["src"]),
        )
    residual_sum = F.expr("sum(share * pending) AS pending")
    received_sum = F.expr("sum(keep * received + share * pending) AS received")
    messages = active_edges.frame.selectExpr("*", "0 AS keep", "0D AS received")
    for _ in range(num_pushes - 1):
        messages = join_links(
            messages.groupBy(F.col("dst").alias("node")).agg(received_sum, residual_sum)
        )
    return messages.groupBy(F.col("dst").alias("node")).agg(received_sum, residual_sum)
