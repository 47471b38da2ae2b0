"""Tests for M-tree search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from footfall.llm.mtree import MTree, MTreeIndex
from tests.llm.support import (
    assert_matches_sql,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_top_k(rows, query_rows, k, skip_own_id=True):
    for query_id, query in set(query_rows):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in set(rows)
            if vec_id != query_id or not skip_own_id
        )
        yield from (
            (query_id, rank, neighbour_id, -neg_score)
            for rank, (neg_score, neighbour_id) in enumerate(scored[:k], 1)
        )


def expected_neighbours(data_dir):
    rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in read_stored_rows(
            data_dir, "embeddings", ("vec_id", "embedding")
        )
        if None not in (vec_id, vector)
        and all(x is not None and abs(x) < 1e30 for x in vector)
    ]
    return brute_force_top_k(rows, [row for row in rows if row[0] % 50 == 0], 5)


def test_nearest_vectors_returns_exact_top_five(spark, data_dirs):
    result = queries.nearest_vectors(spark, data_dirs["large"])
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result.collect(), expected_neighbours(data_dirs["large"]))
    assert_matches_sql(
        result, data_dirs["large"], "embeddings", queries.NEAREST_VECTORS_SQL
    )


EDGE_CASE_VECTORS = [
    *[
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (0, [0.0, 2.0]),
        (-50, [0.0, 0.0]),
        (1, []),
    ],
    *[
        (2, [0.5]),
        (100, [1.0, 1.0, 9.0]),
        (None, [5.0, 5.0]),
        (150, None),
        (3, [1.0, None]),
    ],
    *[(200, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [3e38, 0.0]), (6, [4e3, -4e3])],
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[:5], EDGE_CASE_VECTORS[:1], []]
)
def test_handles_edge_case_small_and_empty_inputs(spark, tmp_path, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_same_rows(
        queries.nearest_vectors(spark, tmp_path).collect(),
        expected_neighbours(tmp_path),
    )


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_ties_and_duplicates_across_deep_trees_shards_and_blocks(
    spark, skip_own_id
):
    vectors = np.random.default_rng(1).integers(-4, 5, (900, 3))
    vectors[::3] = 4
    rows = [(vec_id, tuple(vector)) for vec_id, vector in enumerate(vectors.tolist())]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    index = MTreeIndex.build(vectors_df, shard_rows=250, leaf_size=4, fanout=4)
    result = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 7, skip_own_id, block_rows=40
    )
    assert index.shards == 4
    assert_same_rows(
        result.collect(), brute_force_top_k(rows, rows[::10], 7, skip_own_id)
    )


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-1000, 1000, (50, 32)).repeat(100, axis=0)
    vectors += rng.integers(-20, 20, vectors.shape)
    tree = MTree.load(np.arange(len(vectors)), vectors, leaf_size=16, fanout=8)
    for query in vectors[::100]:
        scores = vectors @ query
        top_ids = np.argsort(-scores, kind="stable")[:3]
        assert tree.search(query, 3, None) == list(zip(top_ids, scores[top_ids]))
    assert tree.products < 0.3 * 50 * len(vectors)
