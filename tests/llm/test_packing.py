"""Round-trip tests for power-of-two sequence packing against the tokenizer's ids."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm import packing, queries, token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings


def encode_texts(tokenizer_name, texts, eos_id):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def test_pieces_match_binary_decomposition_of_token_count(spark, corpus_dir):
    rows, expected = read_stored_rows(corpus_dir), []
    for (doc_id, _), ids in zip(
        rows, encode_texts(queries.PACKING_TOKENIZER, [r[1] for r in rows], 2)
    ):
        start = 0
        while remaining := len(ids) - start:
            length = min(4096, 1 << remaining.bit_length() - 1)
            checksum = zlib.crc32(np.array(ids[start : start + length], "<u4"))
            expected.append((doc_id, start, length, checksum, len(ids), 0))
            start += length
    actual = queries.packed_pieces(spark, corpus_dir).collect()
    assert_same_rows([(*row[:5], row.offset) for row in actual], expected)
    assert sorted(row.sequence_id for row in actual) == list(range(len(expected)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_concatenate_to_original_token_ids(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(1), "a<|endoftext|>b <|startoftext|> 's it 'S"]
    packed_df = packing.pack(
        make_corpus_df(spark, texts), queries.tokenizer_path(name), 7, max_length=16
    )
    actual = [[] for _ in texts]
    for doc_id, _, ids in collect_sorted_rows(packed_df, "doc_id", "start", "ids"):
        actual[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert actual == encode_texts(name, texts, 7)


def test_token_ids_are_correct_across_cache_hits_and_evictions(spark, monkeypatch):
    monkeypatch.setattr(token_ids, "IDS_REMEMBERED", 400)
    encoder = token_ids.TokenEncoder(
        spark, queries.tokenizer_path(queries.PACKING_TOKENIZER)
    )
    texts = [*map(prose, range(8)), prose(7), "", "a ~ b~ ~~", "ka new"]
    for text, expected in zip(texts, encode_texts(queries.PACKING_TOKENIZER, texts, 2)):
        assert encoder.encode(pa.array([text]))[0].tolist() == expected[:-1]


def test_batches_are_full_and_uniform_length_regardless_of_partitioning(spark):
    rows = [(min(i, 300), 2 ** (i % 3) if i % 2 else 8) for i in range(500)]
    pieces = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, length long")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        single_partition_rows, multi_partition_rows = (
            packing.assign_batches(pieces.repartition(n), 32).collect() for n in (1, 7)
        )
    actual = sorted(single_partition_rows, key=lambda row: row.sequence_id)
    assert actual == sorted(multi_partition_rows, key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in actual] == list(range(500))
    assert [2**row.bucket for row in actual] == sorted(length for _, length in rows)
    batch_sizes = Counter((row.length, row.batch) for row in actual)
    for (length, batch), size in batch_sizes.items():
        assert length * size == 32 or (length, batch + 1) not in batch_sizes


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose_documents(
            make_corpus_df(spark, []), "unused", 2, max_length=100
        )
