"""Tests for frequent pairs and itemsets, checked against brute-force subset counts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from footfall.operators import cooccurrence
from footfall.sinks.scratch import stage
from tests.support import assert_same_rows, collect_sorted_rows, shuffled_rows


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = [12, 12, 9, 8, 7, 7, 6, 5, 5, 4, 4, 4] + [3, 2, 1] * 10
    return [sorted(rng.sample("abcdefghijkl", size)) for size in sizes]


def members(spark, groups):
    rows = [
        (str(group_id), item) for group_id, items in enumerate(groups) for item in items
    ]
    return stage(spark.createDataFrame(rows, "group string, item string"))


def reference_frequent_itemsets(groups, sizes, min_groups):
    counts = Counter(
        s for items in groups for size in sizes for s in combinations(items, size)
    )
    return [
        (itemset, count) for itemset, count in counts.items() if count >= min_groups
    ]


@pytest.mark.parametrize("listed", [2, 100])
@pytest.mark.parametrize("min_groups, tile", [(1, 3), (3, 3), (3, 1), (6, 4), (3, 100)])
def test_pair_counts_are_exact_for_any_number_of_large_groups(
    spark, groups, min_groups, tile, listed
):
    pairs = cooccurrence.frequent_pairs(
        members(spark, groups), min_groups, tile, listed
    )
    expected = [
        (*pair, count)
        for pair, count in reference_frequent_itemsets(groups, [2], min_groups)
    ]
    assert collect_sorted_rows(pairs) == sorted(expected) != []


@pytest.mark.parametrize("tile, listed", [(3, 2), (3, 100), (100, 100)])
def test_finds_frequent_itemsets_of_every_size(spark, groups, tile, listed):
    itemsets = cooccurrence.find_frequent_itemsets(
        members(spark, groups), 5, tile, listed
    )
    expected = [
        (list(s), count)
        for s, count in reference_frequent_itemsets(groups, range(1, 13), 5)
    ]
    assert max(len(items) for items, _ in expected) >= 4
    assert_same_rows(itemsets.collect(), expected)


def test_full_catalogue_groups_are_not_expanded_into_pairs(spark):
    # Expanding the two large groups into item pairs would produce ten billion rows.
    large_groups = spark.range(100_000).selectExpr(
        "explode(array('x', 'y'))", "string(id)"
    )
    memberships = stage(members(spark, [["1", "2", "3"]]).union(large_groups))
    pairs = cooccurrence.frequent_pairs(memberships, 3)
    assert collect_sorted_rows(pairs) == [("1", "2", 3), ("1", "3", 3), ("2", "3", 3)]


def test_large_groups_shuffle_pair_counts_instead_of_occurrences(spark, frames_of):
    membership_matrix = np.random.default_rng(1).random((60, 4000)) < 0.1
    large_groups = [
        [f"{item:04}" for item in np.flatnonzero(group)] for group in membership_matrix
    ]
    pair_counts = np.triu(
        membership_matrix.T.astype(np.float32) @ membership_matrix, 1
    ).astype(int)
    expected = [
        (f"{a:04}", f"{b:04}", pair_counts[a, b])
        for a, b in np.argwhere(pair_counts >= 3)
    ]
    dfs = frames_of(cooccurrence.frequent_pairs, members(spark, large_groups), 3)
    assert sorted(zip(*dfs[-1].toArrow().to_pydict().values())) == expected
    assert sum(map(shuffled_rows, dfs)) < pair_counts.sum() / 10
