"""Tests for the maximum-entropy model: exact counts, normalization and held-out accuracy."""

import math
import random
import zlib
from collections import Counter

import pytest

from footfall.llm import maxent, queries
from tests.llm.support import (
    make_corpus_df,
    lower_ascii,
    prose,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def test_counts_and_base_scores_match_reference(spark, corpus_dir):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1,
            tokenize(text),
        )
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for t in tokens
            ),
        )
        for doc_id, held_out, tokens in rows
    ]
    actual = queries.maxent_scores(spark, corpus_dir).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dirs):
    held_out = (
        queries.maxent_scores(spark, data_dirs["medium"]).filter("held_out").collect()
    )
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.1
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_skip_features_learn_non_adjacent_dependencies(spark):
    rng = random.Random(1)

    def generate_text(shift):
        pair_ids = [rng.randrange(8) for _ in range(100)]
        return " ".join(
            f"open{n} any{rng.randrange(500)} shut{(n + shift) % 8}" for n in pair_ids
        )

    model = maxent.train(make_corpus_df(spark, [generate_text(0) for _ in range(400)]))
    matched, mismatched = collect_sorted_rows(
        model.score(make_corpus_df(spark, [generate_text(0), generate_text(1)])),
        "doc_id",
        "score",
    )
    assert matched[1] > mismatched[1] + 100


def test_cell_probabilities_sum_to_one(spark):
    model = maxent.train(
        make_corpus_df(spark, [prose(seed) for seed in range(50)]), syncs=1
    )
    assert model.weights.any()
    for history in ("", prose(1, 3), "never seen before"):
        assert model.next_cells(history).sum() == pytest.approx(1, abs=1e-5)


def test_scores_are_independent_of_broadcast_limit(spark):
    train_df = make_corpus_df(spark, [prose(seed) for seed in range(40)], partitions=1)
    eval_df = make_corpus_df(spark, [prose(99), "new words only", None])
    broadcast_model, split_model = (
        maxent.train(train_df, 1, most_broadcast=limit) for limit in (10**6, 30)
    )
    assert (
        broadcast_model.vocabulary.rest is None
        and split_model.vocabulary.rest.count() > 500
    )
    assert len(split_model.vocabulary.arrays.columns.value["key"]) <= 30
    assert_same_rows(
        split_model.score(eval_df).collect(), broadcast_model.score(eval_df).collect()
    )
