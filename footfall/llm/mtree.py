"""Exact top-k search by inner product in a forest of M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with an extra component that puts it
on a sphere around the origin; for queries that component is 0. Euclidean distance then decreases
as the inner product increases: d^2 = |query|^2 + sphere_radius^2 - 2 * product.

Rows are hash-partitioned into shards of bounded size, each with a tree stored as one row per page.
Each block of queries is run against every tree, and Spark merges the results. Inner products are
integers, so results are exact; distances are only used for pruning.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from footfall.llm.arrays import lengths_to_row_indices, concat_ranges
from footfall.operators.ranking import top_per_group
from footfall.sinks.scratch import release, stage, stage_with_metrics

_PAGES_SCHEMA = (
    "shard int, page int, sphere_squared long, is_leaf boolean, targets array<long>, "
    "vectors binary, radii array<double>, parent_distances array<double>"
)
_HITS_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
# Tolerance relative to the vector norms, well above any rounding error in the distances.
_TOLERANCE = 1e-6
# Smaller query blocks do not justify the cost of deserializing a tree.
_MIN_BLOCK_SIZE = 128


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Quantise each component x to floor(scale * x), or null if it is non-finite or too large."""

    def quantise_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantise_component)


class Page(NamedTuple):
    """A tree node, holding objects and their ids (leaf) or routing objects and their child pages.

    ``radii`` holds each entry's covering radius, and ``parent_distances`` its distance to this
    page's routing object. The root has no routing object, so its parent distances are all 0.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class MTree:
    """One shard's tree. The root is last in ``pages``; ``products`` counts inner products computed."""

    def __init__(self, pages: list[Page], sphere_squared: int):
        self.pages = pages
        self.sphere_squared = sphere_squared
        self.products = 0

    @classmethod
    def load(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int, fanout: int
    ) -> "MTree":
        """Bulk-load a tree top-down, bisecting each group between two distant pivots."""
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages = []

        def compute_distances(members: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.linalg.norm(points[members] - point, axis=1)

        def split(members: np.ndarray, num_parts: int) -> list[np.ndarray]:
            if num_parts < 2 or len(members) <= leaf_size:
                return [members]
            pivot_a = points[
                members[compute_distances(members, points[members[0]]).argmax()]
            ]
            pivot_b = points[members[compute_distances(members, pivot_a).argmax()]]
            ordered = members[
                np.argsort(points[members] @ (pivot_a - pivot_b), kind="stable")
            ]
            return [
                part
                for half in np.array_split(ordered, 2)
                for part in split(half, num_parts // 2)
            ]

        def add_page(members: np.ndarray, parent: int | None) -> int:
            is_leaf = len(members) <= leaf_size
            entries, targets, radii = members, ids[members], np.zeros(len(members))
            if not is_leaf:
                groups = split(members, fanout)
                entries = [
                    g[compute_distances(g, points[g].mean(axis=0)).argmin()]
                    for g in groups
                ]
                targets = np.array([add_page(*child) for child in zip(groups, entries)])
                radii = np.array(
                    [
                        compute_distances(g, points[e]).max()
                        for g, e in zip(groups, entries)
                    ]
                )
            parent_distances = (
                0 * radii
                if parent is None
                else compute_distances(entries, points[parent])
            )
            pages.append(
                Page(is_leaf, targets, vectors[entries], radii, parent_distances)
            )
            return len(pages) - 1

        add_page(np.arange(len(ids)), None)
        return cls(pages, int(squared_norms.max()))

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs, excluding ``exclude_id``.

        Pages are visited best-first, ordered by a lower bound on their distance to the query. An
        entry is pruned without scoring if the triangle inequality, applied to its stored distance
        to the page's routing object, shows it is farther than the current k-th result.
        """
        squared_norm_sum = float(query @ query) + self.sphere_squared
        tolerance = _TOLERANCE * math.sqrt(squared_norm_sum)

        def score_to_distance(score: np.ndarray | int) -> np.ndarray:
            return np.sqrt(np.maximum(squared_norm_sum - 2.0 * score, 0))

        top_k: list[tuple[int, int]] = []
        search_radius = math.inf
        queue = [(0.0, 0.0, len(self.pages) - 1)]
        while queue and queue[0][0] <= search_radius:
            _, routing_distance, page_id = heapq.heappop(queue)
            page = self.pages[page_id]
            candidates = np.flatnonzero(
                abs(page.parent_distances - routing_distance)
                <= page.radii + search_radius
            )
            scores = page.vectors.take(candidates, axis=0) @ query
            self.products += len(candidates)
            if not page.is_leaf:
                entry_distances = score_to_distance(scores)
                lower_bounds = entry_distances - page.radii[candidates]
                for entry in zip(
                    lower_bounds.tolist(),
                    entry_distances.tolist(),
                    page.targets[candidates].tolist(),
                ):
                    heapq.heappush(queue, entry)
                continue
            if len(top_k) == k:
                meets_threshold = scores >= -top_k[-1][0]
                candidates = candidates[meets_threshold]
                scores = scores[meets_threshold]
            if len(candidates):
                hits = zip((-scores).tolist(), page.targets[candidates].tolist())
                top_k = sorted(
                    [*top_k, *(hit for hit in hits if hit[1] != exclude_id)]
                )[:k]
                search_radius = (
                    score_to_distance(-top_k[-1][0]) + tolerance
                    if len(top_k) == k
                    else math.inf
                )
        return [(vec_id, -neg_score) for neg_score, vec_id in top_k]


@dataclass(frozen=True)
class MTreeIndex:
    """A sharded M-tree index. ``pages`` holds every shard's tree and can be saved as a table."""

    pages: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        shard_rows: int = 16_384,
        leaf_size: int = 256,
        fanout: int = 16,
    ) -> "MTreeIndex":
        """Build an index from the columns ``vec_id`` and ``vector``, an array of integers.

        A row is dropped if its id, its vector or any component is null, or if the norm is large
        enough for inner products to overflow. Rows are deduplicated on id and vector. Shorter
        vectors are zero-padded. Extra columns are ignored.
        """
        if leaf_size < 1 or fanout < 2:
            raise ValueError(
                "a leaf must hold an object, and an inner page two entries"
            )
        valid_df, row_count = _stage_valid_rows(df)
        num_shards = max(math.ceil(row_count / shard_rows), 1)

        def build_pages(key: tuple[pa.Scalar], shard_table: pa.Table) -> pa.Table:
            shard_table = shard_table.sort_by(
                [("vec_id", "ascending"), ("hash", "ascending")]
            )
            vectors = _to_matrix(shard_table["vector"])
            tree = MTree.load(
                shard_table["vec_id"].to_numpy(), vectors, leaf_size, fanout
            )
            columns = dict(zip(Page._fields, map(list, zip(*tree.pages))))
            columns["vectors"] = [vectors.tobytes() for vectors in columns["vectors"]]
            page_ids = np.arange(len(tree.pages), dtype=np.int32)
            key_columns = {
                "shard": np.full_like(page_ids, key[0].as_py()),
                "page": page_ids,
            }
            sphere_column = {
                "sphere_squared": np.full(len(page_ids), tree.sphere_squared)
            }
            return pa.table(key_columns | sphere_column | columns)

        by_shard = _repartition_and_group(
            valid_df.withColumn("shard", _hash_partition_id(num_shards)),
            num_shards,
            "shard",
        )
        index = cls(
            stage(by_shard.applyInArrow(build_pages, _PAGES_SCHEMA)), num_shards
        )
        release(valid_df)
        return index

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Find up to ``k`` vectors with the highest inner product for each query.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
        Queries use the same schema, validation and deduplication as indexed rows. Different
        vectors that share an id are ranked separately. An empty index returns no rows.

        The index is replicated and shuffled once per query block. Blocks therefore hold about
        ``block_rows`` queries, and are only made smaller when cores would otherwise be idle.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_df, query_count = _stage_valid_rows(queries)
        blocks_to_fill_cores = math.ceil(
            valid_df.sparkSession.sparkContext.defaultParallelism / self.shards
        )
        num_blocks = max(
            math.ceil(query_count / block_rows),
            min(blocks_to_fill_cores, query_count // _MIN_BLOCK_SIZE),
            1,
        )

        def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            hits = list(_search_block(pages, query_block, k, skip_own_id))
            columns = np.array(hits, np.int64).reshape(-1, 4).T.copy()
            return pa.table(
                dict(zip(("query_id", "query_hash", "vec_id", "score"), columns))
            )

        def explode_range(n: int) -> Column:
            return explode(sequence(lit(0), lit(n - 1)))

        trees = self.pages.withColumn("block", explode_range(num_blocks))
        query_blocks = valid_df.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", explode_range(self.shards))
        trees, query_blocks = (
            _repartition_and_group(df, self.shards * num_blocks, "shard", "block")
            for df in (trees, query_blocks)
        )
        hits_df = trees.cogroup(query_blocks).applyInArrow(search_shard, _HITS_SCHEMA)
        top_k_df = top_per_group(
            hits_df, ["query_id", "query_hash"], [desc("score"), "vec_id"], k
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def _stage_valid_rows(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage the valid, deduplicated rows with a ``hash`` column; return them and their count."""
    vector = col("vector").cast("array<long>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(isnotnull("vec_id") & (squared_norm < 2.0**62))
    valid_df = valid_df.select(col("vec_id").cast("long"), vector).distinct()
    hashed_df = valid_df.withColumn("hash", xxhash64("vec_id", "vector"))
    staged_df, metrics = stage_with_metrics(hashed_df, rows=count("*"))
    return staged_df, metrics["rows"]


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod("hash", lit(num_partitions)).cast("int")


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group with an explicit partition count, since the data size understates the compute cost."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(2 * num_groups, shuffle_partitions), *keys).groupBy(*keys)


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0 * lengths, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_block(
    pages: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> Iterator[tuple[int, ...]]:
    if not len(pages) or not len(query_block):
        return
    tree = MTree([], pages["sphere_squared"][0].as_py())
    for row in pages.sort_by("page").to_pylist():
        arrays = {
            name: np.array(row[name])
            for name in ("targets", "radii", "parent_distances")
        }
        vectors = np.frombuffer(row["vectors"], np.int64).reshape(
            len(row["targets"]), -1
        )
        tree.pages.append(Page(row["is_leaf"], vectors=vectors, **arrays))
    width = tree.pages[0].vectors.shape[1]
    queries = _to_matrix(query_block["vector"], width)[:, :width]
    for query_id, query_hash, query in zip(
        query_block["vec_id"].to_pylist(), query_block["hash"].to_pylist(), queries
    ):
        for hit in tree.search(query, k, query_id if skip_own_id else None):
            yield query_id, query_hash, *hit
