import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.operators import graph
from tallyhouse.plans import detection
from tallyhouse.schemas import OUTFLOW_TYPES
from tallyhouse.session import shared_dir
from tallyhouse.sources import files
from tests.compare import assert_same_rows, read_valid_payments
from tests.made_up import frame


def exact_connected_components(edges):
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def exact_page_rank(edges):
    nodes = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    sources, targets = (
        np.array([nodes[edge[position]] for edge in edges]) for position in (0, 1)
    )
    weights = np.array([edge[2] for edge in edges])
    out_weights = np.bincount(sources, weights, len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            targets, scores[sources] * weights / out_weights[sources], len(nodes)
        )
        scores = 0.15 / len(nodes) + 0.85 * (
            scores[out_weights == 0].sum() / len(nodes) + contributions
        )
    return dict(zip(nodes, scores))


@pytest.fixture
def stored_states(monkeypatch):
    calls, original_store = [], graph.store
    monkeypatch.setattr(
        graph,
        "store",
        lambda *args, **metrics: calls.append(1) or original_store(*args, **metrics),
    )
    return calls


def test_components_match_union_find(case):
    transfers = read_valid_payments(case.data_dir).query("type == 'TRANSFER'")
    labels = exact_connected_components(zip(transfers.name_orig, transfers.name_dest))
    sizes = Counter(labels.values())
    fraud_counts = Counter(
        labels[account] for account in transfers[transfers.fraud].name_orig
    )
    expected = [
        (account, label, sizes[label], fraud_counts[label])
        for account, label in labels.items()
    ]
    assert_same_rows(detection.transfer_components(*case).collect(), expected)


def test_components_converge_quickly_on_long_chain(spark, stored_states):
    edges = [(node, node + 1) for node in range(3000) if node != 1000] + [(5000, 5000)]
    labels = graph.connected_components(
        frame(spark, edges, "src long, dst long")
    ).collect()
    assert sorted(Counter(row.label for row in labels).values()) == [1, 1001, 2000]
    assert len(stored_states) < 15


def test_earliest_arrivals_converge_quickly_on_long_chain(spark, stored_states):
    chain = [(node, node + 1, node // 3) for node in range(600)]
    pre_arrival_path = [(600, 601, 5), (601, 602, 900)]
    unreachable_cycle = [(700, 701, 1), (701, 700, 1), (701, 300, 0)]
    edges = frame(
        spark,
        chain + pre_arrival_path + unreachable_cycle,
        "src long, dst long, time int",
    )
    arrivals = graph.earliest_arrivals(
        edges, frame(spark, [(0, 0)], "node long, arrival int")
    )
    assert dict(arrivals.frame.collect()) == {0: 0} | {
        target: time for _, target, time in chain
    }
    assert len(stored_states) < 50


def test_unreachable_edges_do_not_slow_convergence_on_long_chain(spark, monkeypatch):
    iterations = []
    monkeypatch.setattr(
        graph,
        "count",
        lambda start: (iterations.append(1) or hop for hop in range(start, 1000)),
    )
    chain = [(node, node + 1, 10 * node + 10) for node in range(200)]
    pre_arrival_edges = [(500, 501, 0), (501, 500, 0)] + [
        (500, node, 1) for node in range(1, 201)
    ]
    post_arrival_edges = [(600 + node, node, 10 * node + 5) for node in range(1, 201)]
    edges = frame(
        spark,
        chain + pre_arrival_edges + post_arrival_edges,
        "src long, dst long, time int",
    )
    existing_state_dirs = files.glob(spark, f"{shared_dir(spark)}/state-*")
    arrivals = graph.earliest_arrivals(
        edges, frame(spark, [(0, 0)], "node long, arrival int")
    )
    assert dict(arrivals.frame.collect()) == {node: 10 * node for node in range(201)}
    assert len(iterations) < 25
    assert sorted(files.glob(spark, f"{shared_dir(spark)}/state-*")) == sorted(
        existing_state_dirs
    )


def test_longer_path_with_earlier_arrival_reaches_more_nodes(spark):
    edges = [("a", "d", 9), ("a", "b", 1), ("b", "c", 2), ("c", "d", 3), ("d", "e", 4)]
    arrivals = graph.earliest_arrivals(
        frame(spark, edges, "src string, dst string, time int"),
        frame(spark, [("a", 1)], "node string, arrival int"),
    )
    assert dict(arrivals.frame.collect()) == {"a": 1, "b": 1, "c": 2, "d": 3, "e": 4}


def test_flow_rank_is_within_tolerance_of_power_iteration(spark, sample_dir):
    flows = read_valid_payments(sample_dir).query(
        f"type in {OUTFLOW_TYPES} and amount > 0"
    )
    scores = dict(detection.account_flow_rank(spark, sample_dir).collect())
    expected = exact_page_rank(
        list(zip(flows.name_orig, flows.name_dest, flows.amount))
    )
    assert scores == pytest.approx(expected, rel=0.0051)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_handles_hub_and_cycles_without_broadcast(large_data_spark):
    rng = random.Random(6)
    edges = [(0, node, rng.random()) for node in range(1, 3000)] + [
        (node, 0, 1.0) for node in range(1, 900)
    ]
    edges += [
        (1, 1, 5.0),
        (1000, 1001, 1.0),
        (1001, 1000, 1.0),
        (1001, 1000, 2.0),
        (1001, 2000, 9.0),
    ]
    scores = graph.page_rank(
        frame(large_data_spark, edges, "src long, dst long, weight double"), 0.85, 0.005
    )
    assert dict(scores.collect()) == pytest.approx(exact_page_rank(edges), rel=0.0051)
