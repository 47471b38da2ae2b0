"""Test SimHash grouping against brute force, and the recall guarantee of the Golay keys."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash

from footfall.llm import golay, queries, simhash
from footfall.sinks.scratch import stage
from tests.llm.support import (
    make_corpus_df,
    lower_ascii,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, broadcast_rows, collect_sorted_rows


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def test_groups_match_all_pairs_comparison(spark, corpus_dir):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    fingerprints = [fingerprint for _, fingerprint in rows]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )

    def min_doc_id(fingerprint):
        return min(
            (
                n
                for n, other in rows
                if other in components[fingerprint] and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir).collect(), expected)


def test_golay_code_is_perfect():
    cell_sizes = np.bincount(golay.decode(np.arange(2**23, dtype=np.int32)))
    assert cell_sizes.tolist() == [2048] * 4096


@pytest.mark.parametrize("refined", [False, True])
@pytest.mark.parametrize("errors", range(5))
def test_search_keys_match_all_fingerprints_within_hamming_distance_four(
    errors, refined
):
    flip_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), errors)
    ]
    flip_masks = np.array(flip_masks, np.uint64).view(np.int64)
    for fingerprint in [
        0,
        -1,
        *np.random.default_rng(errors).integers(-(2**63), 2**63, 4),
    ]:
        search_keys = golay.search_keys(np.array([fingerprint]), refined)
        index_keys = golay.home_keys(flip_masks ^ fingerprint, refined)
        is_match = pc.is_in(
            index_keys.ravel(), pa.array(search_keys[search_keys != golay.NO_KEY])
        )
        assert np.reshape(is_match, index_keys.shape).any(axis=1).all()


def test_refined_keys_reduce_collisions_between_unrelated_fingerprints():
    left, right = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 20_000))
    base_collisions, refined_collisions = (
        np.isin(golay.search_keys(left, refined), golay.home_keys(right, refined)).sum()
        for refined in (False, True)
    )
    assert 30 * refined_collisions < base_collisions < 25e-6 * len(left) * len(right)


@pytest.mark.parametrize("refined", [False, True])
def test_dense_clusters_yield_exact_components_with_few_edges(spark, refined):
    rng = np.random.default_rng(5)
    clusters = [
        (0x1234_5678_9ABC_DEF0, 2, 1500),
        (-77, 5, 800),
        (2**62 + 12345, 3, 200),
    ]
    fingerprints = {
        int(centre ^ np.bitwise_or.reduce(1 << rng.integers(0, 64, flips)))
        for centre, flips, size in clusters
        for _ in range(size)
    }
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = simhash.find_spanning_edges(df, 4, refined, tile=128).collect()
    pairs = find_near_duplicate_pairs(fingerprints)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 20


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = prose(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text),
        (9, long_text.upper()),
    ]
    rows += [(7, prose(2)), (7, prose(3)), (None, prose(4)), (12, None), (11, "")]
    documents = with_conflicting_columns(make_corpus_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [rows[n] for n in (1, 5, 6, 7, 9)]
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "row"),
        [(*row, "row") for row in expected],
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        simhash.find_spanning_edges(spark.range(1).toDF("fingerprint"), max_distance=5)


@pytest.mark.parametrize("refined", [False, True])
def test_keys_of_small_fingerprint_table_are_not_broadcast(spark, refined):
    fingerprints = stage(spark.range(500).selectExpr("xxhash64(id) AS fingerprint"))
    assert (
        broadcast_rows(simhash.find_spanning_edges(fingerprints, refined=refined)) < 500
    )


def test_grouping_does_not_broadcast_documents_fingerprints_or_edges(
    spark, frames_of, stages_kept
):
    shared_text = prose("shared", 200)
    rows = [(n, f"{shared_text} {n}" if n % 2 else prose(n)) for n in range(200)]
    dfs = frames_of(simhash.near_duplicate_groups, stage(make_corpus_df(spark, rows)))
    fingerprints, components = zip(
        *collect_sorted_rows(dfs[-1], "fingerprint", "component_id")
    )
    assert len(set(components)) < len(set(fingerprints))
    assert max(map(broadcast_rows, dfs)) == 0
