"""Tests for graph algorithms, checked against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from footfall.operators import graphs
from footfall.queries import products
from footfall.queries.sql import EVENTS
from tests.support import assert_same_rows, broadcast_rows, collect_sorted_rows, run_sql


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(250, leaf) for leaf in range(200, 300)]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)] * 2
    components = graphs.connected_components(spark.createDataFrame(edges))
    assert collect_sorted_rows(components) == sorted(
        reference_connected_components(edges).items()
    )


def test_connected_components_does_not_broadcast_edges_or_nodes(
    spark, frames_of, stages_kept
):
    chain = spark.createDataFrame(list(pairwise(range(9))))
    dfs = frames_of(graphs.connected_components, chain)
    assert collect_sorted_rows(dfs[-1]) == [(node, 0) for node in range(9)]
    assert max(map(broadcast_rows, dfs)) == 0


@pytest.mark.parametrize("data", ["small", "odd"])
def test_pagerank_matches_twenty_power_iterations(spark, data_dirs, data):
    sql = f"""WITH {EVENTS} SELECT list(product_id ORDER BY event_timestamp, product_id)
              FROM session_events WHERE product_id <> '' GROUP BY session_id"""
    paths = [path for (path,) in run_sql(data_dirs[data], sql)[1]]
    adjacency = {product: [] for path in paths for product in path}
    for source, target in (edge for path in paths for edge in pairwise(path)):
        if source != target:
            adjacency[source].append(target)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        scores, previous_scores = (
            dict.fromkeys(adjacency, 0.15 / len(adjacency)),
            scores,
        )
        for source, score in previous_scores.items():
            targets = adjacency[source] or adjacency
            for target in targets:
                scores[target] += 0.85 * score / len(targets)
    assert_same_rows(
        products.product_pagerank(spark, data_dirs[data]).collect(), scores.items()
    )


def test_cliques_joined_by_low_weight_edges_form_separate_communities(spark):
    cliques = [list(range(start, start + 5)) for start in (0, 10, 20)] + [[30, 31]]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, 10, 1), (11, 20, 1)]
    communities = defaultdict(list)
    assignments = graphs.detect_communities(
        spark.createDataFrame(edges, ["a", "b", "weight"])
    )
    for node, label in collect_sorted_rows(assignments):
        communities[label].append(node)
    assert sorted(communities.values()) == cliques


@pytest.mark.parametrize("data, least_modularity", [("medium", 0.8), ("odd", -0.5)])
def test_product_communities_meet_min_modularity_and_stay_within_components(
    spark, data_dirs, data, least_modularity
):
    _, pairs = run_sql(data_dirs[data], products.PRODUCTS_VIEWED_TOGETHER_SQL)
    rows = collect_sorted_rows(products.product_communities(spark, data_dirs[data]))
    labels = {product: community for product, community, _ in rows}
    components = reference_connected_components([pair[:2] for pair in pairs])
    assert [product for product, _, _ in rows] == sorted(components)
    for product, community, size in rows:
        members = [other for other in labels if labels[other] == community]
        assert (community, size) == (min(members), len(members))
        assert components[product] == components[community]

    internal_weight, volumes = 0, Counter()
    for a, b, weight, *_ in pairs:
        internal_weight += 2 * weight * (labels[a] == labels[b])
        volumes[labels[a]] += weight
        volumes[labels[b]] += weight
    total = volumes.total()
    assert (
        internal_weight / total - sum((v / total) ** 2 for v in volumes.values())
        >= least_modularity
    )
