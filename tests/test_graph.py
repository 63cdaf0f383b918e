"""Tests for graph algorithms, compared with in-memory reference implementations."""

import heapq
import math
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from epiloom.graph import communities, components, forest, pagerank, paths
from epiloom.plans import network

EDGE_SCHEMA = "source string, target string, weight double"


@pytest.fixture(scope="module")
def weights(stated) -> dict:
    return {
        (row["origin"], row["destination"]): row["weight"]
        for row in stated("travel_links")
    }


@pytest.fixture(scope="module")
def graph(frame):
    return lambda nodes, edges: (
        frame("node string", *zip(nodes)),
        frame(EDGE_SCHEMA, *((*edge, w) for edge, w in edges.items())),
    )


def sum_outgoing_weights(weights: dict) -> Counter:
    totals = Counter()
    for (source, _), weight in weights.items():
        totals[source] += weight
    return totals


def exact_pagerank(nodes: list, weights: dict) -> dict:
    index = {node: i for i, node in enumerate(nodes)}
    totals = sum_outgoing_weights(weights)
    n = len(nodes)
    transition_matrix = np.array(
        [[0.0 if source in totals else 1 / n for source in nodes]] * n
    )
    for (source, target), weight in weights.items():
        transition_matrix[index[target], index[source]] = weight / totals[source]
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)),
        )
    )


def modularity(weights: dict, membership: dict) -> float:
    total, volumes = sum(weights.values()), Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[membership[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if membership[a] == membership[b]
    )
    return internal_weight / total - sum(
        (volume / (2 * total)) ** 2 for volume in volumes.values()
    )


def louvain(weights: dict) -> dict:
    adjacency = defaultdict(Counter)
    for (a, b), weight in weights.items():
        adjacency[a][b] += weight
        adjacency[b][a] += weight
    degree = {node: neighbours.total() for node, neighbours in adjacency.items()}
    membership = {node: node for node in adjacency}
    volume = dict(degree)
    total = sum(degree.values())
    moved = True
    while moved:
        moved = False
        for node in sorted(adjacency):
            volume[membership[node]] -= degree[node]
            community_weights = Counter({membership[node]: 0})
            for neighbour, weight in adjacency[node].items():
                community_weights[membership[neighbour]] += weight * (neighbour != node)
            best = max(
                community_weights,
                key=lambda c: community_weights[c] - degree[node] * volume[c] / total,
            )
            moved, membership[node] = moved or best != membership[node], best
            volume[best] += degree[node]
    if len(set(membership.values())) == len(membership):
        return membership
    merged_weights = Counter()
    for (a, b), weight in weights.items():
        merged_weights[membership[a], membership[b]] += weight
    coarse_membership = louvain(merged_weights)
    return {
        node: coarse_membership[community] for node, community in membership.items()
    }


def test_centrality_matches_exact_pagerank(spark, data_dir, weights):
    result = network.mobility_centrality(spark, data_dir).collect()
    scores = {row.province: row.score for row in result}
    assert scores == pytest.approx(exact_pagerank(list(scores), weights), rel=1e-7)
    out_degree, in_degree = map(Counter, zip(*weights))
    assert all(
        (row.n_in, row.n_out) == (in_degree[row.province], out_degree[row.province])
        for row in result
    )


@pytest.mark.parametrize("n_linked", [0, 30])
def test_pagerank_on_directed_cycle_with_tail(graph, n_linked):
    nodes = [f"n{i}" for i in range(33)]
    edges = {(nodes[i], nodes[i + 1 if i < 29 else 25]): 1.0 for i in range(n_linked)}
    assert dict(pagerank.pagerank(*graph(nodes, edges)).collect()) == pytest.approx(
        exact_pagerank(nodes, edges), rel=1e-7
    )


def test_effective_distance_matches_dijkstra(spark, data_dir, weights):
    totals = sum_outgoing_weights(weights)
    degrees = Counter(source for source, _ in weights)
    adjacency = defaultdict(list)
    for (source, target), weight in weights.items():
        adjacency[source].append((1 - math.log(weight / totals[source]), target))
    hub = min(degrees, key=lambda name: (-degrees[name], name))
    distances, queue = {}, [(0.0, hub)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost
            for length, target in adjacency[node]:
                heapq.heappush(queue, (cost + length, target))
    result = network.effective_distance(spark, data_dir).collect()
    assert {row.source for row in result} == {hub}
    assert {
        row.province: row.distance for row in result if row.distance is not None
    } == pytest.approx(distances)


def test_communities_are_connected_with_modularity_close_to_louvain(
    spark, data_dir, stated, weights
):
    result = network.mobility_communities(spark, data_dir).collect()
    membership = {row.province: row.community for row in result}
    basin = {row["province"]: row["basin"] for row in stated("travel_basins")}
    score = modularity(weights, membership)
    sizes = Counter(membership.values())
    assert membership.keys() == basin.keys()
    assert all(
        row.modularity == pytest.approx(score)
        and row.community_size == sizes[row.community]
        for row in result
    )
    assert score >= max(
        modularity(weights, basin) - 1e-12, modularity(weights, louvain(weights)) - 0.05
    )

    labels = {node: node for node in membership}
    internal_edges = [(a, b) for a, b in weights if membership[a] == membership[b]]
    while pending_edges := [
        (a, b) for a, b in internal_edges if labels[a] != labels[b]
    ]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    assert labels == membership


def test_uniform_path_graph_merges_in_few_levels(graph, monkeypatch):
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = dict.fromkeys(zip(nodes, nodes[1:]), 1.0)
    admissions_spy = Mock(wraps=communities._admissions)
    monkeypatch.setattr(communities, "_admissions", admissions_spy)
    membership = dict(communities.merge_communities(*graph(nodes, edges)).collect())
    assert admissions_spy.call_count <= 15
    assert modularity(edges, membership) >= modularity(edges, louvain(edges)) - 0.05


def test_handles_graph_without_edges(graph):
    edgeless_graph = graph(["b", "a"], {})
    assert sorted(communities.functional_areas(*edgeless_graph).collect()) == [
        ("a", "a", 1, 0),
        ("b", "b", 1, 0),
    ]
    assert sorted(paths.effective_distances(*edgeless_graph).collect()) == [
        ("a", "a", 0),
        ("b", "a", None),
    ]


def test_long_chains_are_fully_traversed(graph, frame):
    nodes = [f"n{i:03d}" for i in range(300)]
    random.Random(1).shuffle(nodes)
    chains = [nodes[:200], nodes[200:299], nodes[299:]]
    edges = {edge: 1.0 for chain in chains for edge in zip(chain[1:], chain)}
    labelled = components.connected_components(*graph(nodes, edges))
    assert dict(labelled.collect()) == {
        node: min(chain) for chain in chains for node in chain
    }

    parents = frame(
        "node string, parent string", *edges, *((chain[0], None) for chain in chains)
    )
    metrics = {
        row.node: tuple(row)[2:]
        for row in forest.compute_forest_metrics(parents).collect()
    }
    assert metrics == {
        node: (chain[0], i, len(chain) - i)
        for chain in chains
        for i, node in enumerate(chain)
    }
