"""Near-duplicate detection with SimHash fingerprints, joined on Golay-code keys.

Texts are read once and all later steps work on distinct fingerprints, so exact duplicates add no
further cost. No step enumerates all pairs within a near-duplicate group.
"""

from collections.abc import Callable
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    isnull,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from footfall.llm import golay
from footfall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from footfall.llm.chunks import as_column, apply_chunked_udf
from footfall.llm.corpus import document_key, shuffles_freed, wrap_with_document_key
from footfall.operators.graphs import connected_components
from footfall.operators.spreading import join_lookup
from footfall.sinks.scratch import release, stage, stage_with_metrics

# Buckets with more fingerprints than this are split into tiles of about this size.
TILE_SIZE = 512
# Number of distinct fingerprints at which refined keys start to outweigh their overhead.
REFINEMENT_THRESHOLD = 100_000_000


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams, duplicates included. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has the fingerprint 0.
    """

    def hash_text(content: bytes | None) -> int:
        words = (content or b"").lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(bits)).view(
            np.int64
        )[0]

    def hash_chunk(chunk: pa.RecordBatch) -> pa.Array:
        return pa.array(map(hash_text, chunk["text"].to_pylist()), pa.int64())

    return apply_chunked_udf(hash_chunk, "long", text=as_column(text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Null and empty texts form one
    group. Duplicate rows are preserved. Rows with null ids are grouped like any other, but
    ``component_id`` is null only if every id in the component is null. Texts are never truncated.
    An empty corpus yields no rows, and extra columns are ignored.
    """
    return _with_cluster_representatives(documents, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept, with ties broken by the minimum text hash. Among rows with
    the same id and text, the choice is arbitrary.
    """
    grouped = _with_cluster_representatives(documents, shingle_words, max_distance)
    is_representative = col("leads")
    duplicates, metrics = stage_with_metrics(
        grouped.groupBy(
            "document", (col("document") == col("leader")).alias("leads")
        ).count(),
        keep=~is_representative,
        repeated=count_if(is_representative & (col("count") > 1)),
    )
    keyed_docs = wrap_with_document_key(documents)
    # dropDuplicates sorts all texts, so run it only if a representative occurs more than once.
    if metrics["repeated"]:
        keyed_docs = keyed_docs.dropDuplicates(["document"])
    return keyed_docs.join(duplicates, "document", "left_anti").select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    refined: bool = False,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_distance``.

    The distinct fingerprints are bucketed by key, each bucket is split into tiles, and each tile
    into connected clusters. A search key then yields one edge per cluster that contains a true
    neighbour, and each batch of edges is reduced to a spanning forest. Using ``refined`` keys does
    not change the components.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys cover distances from 0 to {golay.MAX_DISTANCE} bits"
        )
    bucketed = _with_bucket_keys(
        fingerprints, partial(golay.home_keys, refined=refined)
    )
    tile_counts = bucketed.groupBy("key").agg(ceil(count("*") / tile).alias("tiles"))
    clusters = (
        join_lookup(bucketed, tile_counts.filter(col("tiles") > 1), ["key"], "left")
        .groupBy("key", pmod(xxhash64("fingerprint"), "tiles"))
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .select(
            "key", explode(_cluster_tile(col("members"), max_distance)).alias("cluster")
        )
    )
    probe = col("fingerprint")
    cluster_min = col("cluster")[0]
    is_match = exists(
        "cluster", lambda member: bit_count(member.bitwiseXOR(probe)) <= max_distance
    )
    probes = _with_bucket_keys(
        fingerprints, partial(golay.search_keys, refined=refined)
    )
    # Force a sort-merge join: Spark's size estimates ignore that both sides have many keys per
    # fingerprint, so it would otherwise collect one side for a broadcast.
    candidates = join_lookup(probes, clusters.hint("merge"), ["key"])
    # Edges are undirected, so only the one from the larger fingerprint to the smaller is needed.
    edges = candidates.filter((probe > cluster_min) & is_match).select(
        probe, cluster_min.alias("linked")
    )
    return edges.mapInArrow(lambda batches: map(_to_star_edges, batches), edges.schema)


def _with_cluster_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and group representative (``leader``).

    All joins are sort-merge joins: both sides grow with the corpus, and broadcasting either takes
    several times the size that Spark estimates.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    sort_key = struct(isnull("document.doc_id"), "document")
    # This table's size is a poor proxy for its compute cost, so keep the full partition count.
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_freed(documents.sparkSession):
        doc_fingerprints = stage(documents.select(document_key(), fingerprint_col))
        distinct_fingerprints, metrics = stage_with_metrics(
            doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
            prints=count("*"),
        )
        repartitioned = distinct_fingerprints.select("fingerprint").repartition(
            n_partitions, "fingerprint"
        )
        edges = find_spanning_edges(
            repartitioned,
            max_distance,
            refined=metrics["prints"] >= REFINEMENT_THRESHOLD,
        )
        roots = connected_components(edges).toDF("fingerprint", "root")
        labelled = distinct_fingerprints.join(
            roots.hint("merge"), "fingerprint", "left"
        )
        labelled = labelled.withColumn("root", coalesce("root", "fingerprint"))
        leaders = labelled.groupBy("root").agg(
            F.min("rank")["document"].alias("leader")
        )
        leader_lookup = stage(
            join_lookup(labelled, leaders.hint("merge"), ["root"]).select(
                "fingerprint", "leader"
            )
        )
    release(distinct_fingerprints)
    return join_lookup(doc_fingerprints, leader_lookup.hint("merge"), ["fingerprint"])


def _with_bucket_keys(
    fingerprints: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_keys(values: pa.Array) -> pa.Array:
        padded_keys = key_fn(values.to_numpy())
        is_valid = padded_keys != golay.NO_KEY
        return to_list_array(padded_keys[is_valid], is_valid.sum(axis=1))

    return fingerprints.select(
        "fingerprint", explode(compute_keys("fingerprint")).alias("key")
    )


def _cluster_tile(members: Column, max_distance: int) -> Column:
    """Group a tile's sorted fingerprints into connected clusters."""

    @arrow_udf("array<array<long>>")
    def find_clusters(tiles: pa.Array) -> pa.Array:
        values = tiles.flatten().to_numpy()
        sizes = tiles.value_lengths().to_numpy()
        labels = np.arange(len(values))
        offsets = lengths_to_offsets(sizes)
        for start, end in zip(offsets[:-1][sizes > 1], offsets[1:][sizes > 1]):
            tile = values[start:end].view(np.uint64)
            edges = np.nonzero(np.bitwise_count(tile[:, None] ^ tile) <= max_distance)
            labels[start:end] = start + _label_connected_components(len(tile), *edges)
        roots, cluster_sizes = np.unique(labels, return_counts=True)
        clusters = to_list_array(
            values[np.argsort(labels, kind="stable")], cluster_sizes
        )
        return to_list_array(
            clusters,
            np.bincount(lengths_to_row_indices(sizes)[roots], minlength=len(tiles)),
        )

    return find_clusters(members)


def _to_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Link each fingerprint only to the minimum of its component, preserving connectivity."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    roots = nodes[_label_connected_components(len(nodes), *endpoints)]
    return pa.record_batch(
        [nodes[roots < nodes], roots[roots < nodes]], links.schema.names
    )


def _label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum index in its component, given edges ``(src, dst)``."""
    labels = np.arange(n_nodes)
    while (src != dst).any():
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_labels := labels[labels]) < labels).any():
            labels = next_labels
        src, dst = labels[src], labels[dst]
    return labels
