"""Test repeated passage removal against a reference that indexes every sliding window."""

import hashlib
import random

from footfall.llm import queries
from footfall.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    assert_matches_sql,
    make_corpus_df,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_retained_words(rows, window_size):
    """Yield each row's document ID, original word count and retained words."""

    def hash_windows(words):
        return (
            hash(tuple(words[n : n + window_size]))
            for n in range(len(words) - window_size + 1)
        )

    rows, min_doc_ids = [(doc_id, split_words(text)) for doc_id, text in rows], {}
    for doc_id, words in sorted(row for row in rows if row[0] is not None):
        for window_hash in hash_windows(words):
            min_doc_ids.setdefault(window_hash, doc_id)
    for doc_id, words in rows:
        removed_positions = {
            position
            for start, window_hash in enumerate(hash_windows(words))
            if doc_id is not None and min_doc_ids[window_hash] < doc_id
            for position in range(start, start + window_size)
        }
        yield doc_id, len(words), [
            word for n, word in enumerate(words) if n not in removed_positions
        ]


def test_removed_words_match_reference(spark, corpus_dir):
    expected = [
        (
            doc_id,
            total,
            total - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, total, retained in reference_retained_words(
            read_stored_rows(corpus_dir), 50
        )
    ]
    result = queries.repeated_passages(spark, corpus_dir).drop("n_intervals")
    assert_same_rows(result.collect(), expected)


def test_query_matches_reference_sql(spark, data_dirs):
    result = queries.repeated_passages(spark, data_dirs["medium"])
    assert_matches_sql(
        result, data_dirs["medium"], "documents", queries.REPEATED_PASSAGES_SQL
    )


def test_dense_repeats_over_many_buckets_and_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(250), " ".join(rng.choices("abcde", k=rng.randrange(40))))
        for _ in range(300)
    ]
    result = remove_repeated_passages(
        make_corpus_df(spark, rows, 7), window_words=5, bucket_bytes=300
    )
    actual = [
        (row.doc_id, row.n_words, split_words(row.text)) for row in result.collect()
    ]
    assert sorted(actual) == sorted(reference_retained_words(rows, 5))


def test_intervals_are_maximal_and_other_whitespace_is_preserved(spark):
    texts = [
        "a b c x d e f",
        " keep\tthis a b c d e f\nand  this\n",
        "a b c\n\nrest d e f ",
        " d  e\nf ",
        "p q r p q r",
        None,
    ]
    documents = with_conflicting_columns(make_corpus_df(spark, texts)).selectExpr(
        "*", "'old' AS removed"
    )
    result = remove_repeated_passages(documents, window_words=3)
    assert result.columns == [*documents.columns, "n_words"]
    assert collect_sorted_rows(result, "doc_id", "text", "removed", "repeats") == [
        (0, texts[0], [], "repeats"),
        (1, " keep\tthis\nand  this\n", [(2, 8)], "repeats"),
        (2, "rest", [(0, 3), (4, 7)], "repeats"),
        (3, "", [(0, 3)], "repeats"),
        (4, texts[4], [], "repeats"),
        (5, None, [], "repeats"),
    ]
