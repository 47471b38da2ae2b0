"""Tests for SentencePiece encoding with BPE-dropout against the library and a naive reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from footfall.llm import queries
from footfall.llm.arrays import FIRST_BASE, mix_bits
from footfall.llm.piece_encoding import SHORT_RUN, PieceCodec
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

LONG_RUNS = [
    "a" * 700,
    " " * 130,
    prose(1, 60).replace(" ", "").replace(".", ""),
    "=" * SHORT_RUN,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, queries.tokenizer_path(queries.PIECE_MODEL))


def reference_encode(processor, text, key, dropout):
    """Encode ``text`` by repeatedly merging the highest-scoring adjacent pair not yet dropped."""
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    dropped_merges = set()
    while True:
        candidates = [
            (-processor.get_score(piece_id), offset, piece_id, index)
            for index, ((offset, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := processor.piece_to_id(left + right))
            and (offset, piece_id) not in dropped_merges
        ]
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, offset, piece_id, index = min(candidates)
        merge_hash = mix_bits(
            np.array([(key + offset * FIRST_BASE) % 2**64 ^ piece_id], np.uint64)
        )[0]
        if merge_hash / 2**64 < dropout:
            dropped_merges.add((offset, piece_id))
        else:
            symbols[index : index + 2] = [(offset, processor.id_to_piece(piece_id))]


def test_encode_without_dropout_matches_sentencepiece(spark, data_dirs, codec, library):
    texts = (
        [text for _, text in read_stored_rows(data_dirs["small"])]
        + LONG_RUNS
        + ["<s> <0x41>"]
    )
    texts += [text for text in EDGE_CASE_TEXTS if text is not None and "▁" not in text]
    encoded_df = make_corpus_df(spark, texts).select(
        "doc_id", codec.encode("text", "doc_id", dropout=0)
    )
    assert [ids for _, ids in collect_sorted_rows(encoded_df)] == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1.0])
def test_encode_with_dropout_matches_reference(spark, codec, library, dropout):
    texts = [prose(seed, 25) for seed in range(10)] + [text[:200] for text in LONG_RUNS]
    encoded_df = make_corpus_df(spark, texts).select(
        "text",
        xxhash64(lit(7), "doc_id"),
        codec.encode("text", "doc_id", dropout, seed=7),
    )
    for text, key, ids in encoded_df.collect():
        assert ids == reference_encode(library, text, key, dropout)
        assert library.decode(ids) == text


def test_ids_depend_on_seed_and_key_but_not_partitioning(spark, codec):
    def collect_ids(seed, partitions):
        df = with_conflicting_columns(make_corpus_df(spark, [prose(1)] * 6, partitions))
        encoded_rows = collect_sorted_rows(
            df.select("doc_id", codec.encode("text", "doc_id", seed=seed))
        )
        return [tuple(piece_ids) for _, piece_ids in encoded_rows]

    assert collect_ids(1, 1) == collect_ids(1, 5)
    assert len({*collect_ids(1, 1), *collect_ids(2, 1)}) == 12


def test_encode_decode_round_trip_is_lossless(spark, corpus_dir):
    result = queries.dropout_pieces(spark, corpus_dir)
    actual = result.select("doc_id", col("n_pieces") > 0, "lossless").collect()
    rows = read_stored_rows(corpus_dir)
    assert_same_rows(
        actual,
        [(doc_id, None if text is None else bool(text), True) for doc_id, text in rows],
    )


def test_invalid_ids_decode_to_replacement_characters(spark, codec, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = [[1, word_id, 2], [word_id, None, -4, 0, 10**6, lead_byte_id], [], None]
    df = spark.createDataFrame(list(enumerate(ids)), "number int, ids array<int>")
    decoded = [
        text
        for _, text in collect_sorted_rows(df.select("number", codec.decode("ids")))
    ]
    assert decoded == ["the", "the" + "\ufffd" * 5, "", None]
