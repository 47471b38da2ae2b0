"""Test that shuffles stay balanced when a row, duplicate group or passage is a third of a corpus."""

from functools import partial

import pytest

from footfall.llm import packing, quality, queries, simhash, substrings
from footfall.sinks.scratch import ManagedFolder, stage
from tests.llm.support import make_corpus_df, prose
from tests.support import settings, measure_shuffle_sizes

ROWS, PARTITIONS = 3000, 24

# A uniform distribution gives each partition 4%; a hot key would give one partition over 30%.
MAX_PARTITION_SHARE = 0.12

WORDS = prose("stock", 200 * ROWS).split()
HEAVY = prose("heavy", 200)
SKEW_SCENARIOS = {
    "copies": lambda doc_id, text: (doc_id, HEAVY),
    "near copies": lambda doc_id, text: (doc_id, f"{HEAVY} {doc_id}"),
    "one id": lambda doc_id, text: (ROWS, f"{text} {HEAVY}") if doc_id else (0, HEAVY),
}


def pack(documents):
    return packing.pack(documents, queries.tokenizer_path(queries.PACKING_TOKENIZER), 2)


@pytest.mark.parametrize(
    "operator, third",
    [
        (simhash.drop_near_duplicates, "copies"),
        (simhash.drop_near_duplicates, "near copies"),
        (substrings.remove_repeated_passages, "copies"),
        (partial(substrings.remove_repeated_passages, window_words=199), "one id"),
        (quality.keep_good, "copies"),
        (pack, "copies"),
    ],
)
def test_skewed_input_is_balanced_across_partitions(
    spark, frames_of, monkeypatch, operator, third
):
    unique_texts = [" ".join(WORDS[200 * n : 200 * n + 200]) for n in range(ROWS)]
    rows = [
        (n, text) if n % 3 else SKEW_SCENARIOS[third](n, text)
        for n, text in enumerate(unique_texts)
    ]
    # Each step is re-executed to measure its shuffles, so its inputs must not be deleted.
    monkeypatch.setattr(ManagedFolder, "remove", lambda folder: None)
    large_cluster_conf = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.autoBroadcastJoinThreshold": "4k",
    }
    with settings(spark, large_cluster_conf):
        dfs = frames_of(operator, stage(make_corpus_df(spark, rows, partitions=8)))
        shuffle_sizes = [sizes for df in dfs for sizes in measure_shuffle_sizes(df)]
    assert max(map(max, shuffle_sizes)) < MAX_PARTITION_SHARE * max(
        map(sum, shuffle_sizes)
    )
