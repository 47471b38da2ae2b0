"""Tests for the array helpers used by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, xxhash64

from footfall.llm import arrays
from footfall.llm.chunks import CHUNK_SIZE, iter_chunks
from footfall.llm.words import Words
from tests.llm.support import split_words


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\v\f\r\x08\x0e\xa0é😀"), min_size=2))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(pa.array(texts, pa.string())[1:])
    actual = arrays.to_list_array(words.strings(), words.counts).to_pylist()
    assert actual == [split_words(text) for text in texts[1:]]


def test_hash_longs_matches_spark_xxhash64(spark):
    left = np.array([0, -1, 2**63 - 1, 7])
    right = np.array([5, -(2**63), 1, 7])
    pairs_df = spark.createDataFrame(pa.table({"left": left, "right": right}))
    hashed_df = pairs_df.select(xxhash64("left", array("right", "left")))
    assert [row[0] for row in hashed_df.collect()] == arrays.hash_longs(
        left, right, left
    ).tolist()


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    tokens = np.random.default_rng(1).integers(0, 2**63, 40)
    expected = [
        sum(int(token) * arrays.FIRST_BASE**power for power, token in enumerate(window))
        % 2**64
        for window in np.lib.stride_tricks.sliding_window_view(tokens, 7)
    ]
    assert arrays.rolling_hashes(tokens, 7).view(np.uint64).tolist() == expected
    assert len(arrays.rolling_hashes(tokens[:6], 7)) == 0


def test_iter_chunks_bounds_size_without_splitting_texts():
    texts = ["a" * (CHUNK_SIZE // 4)] * 9 + [None, "b" * 3 * CHUNK_SIZE, "c"]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})]))
    assert [len(chunk) for chunk in chunks] == [4, 4, 3, 1]
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
