"""Test the corpus pipeline on a synthetic corpus with a test case injected for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm import queries
from footfall.sinks.scratch import stage
from tests.llm.support import EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import assert_same_rows, broadcast_rows, collect_sorted_rows

VALID_DOCS = {number: prose(number, 200) for number in range(100)}
LONG = prose("long", 4000)
PASSAGE = " ".join(VALID_DOCS[1].split()[50:110])
INJECTED_DOCS = [
    (100, prose(100).replace(" ", "### ")),
    (101, LONG),
    (102, f"{LONG} ka"),
    (103, VALID_DOCS[0]),
    (5, VALID_DOCS[5]),
    (104, f"{prose(104)}\nstart {PASSAGE} end"),
    (105, PASSAGE),
    (106, f"{prose(106)} someone@example.org"),
    (None, prose("null id")),
    *((200 + number, text) for number, text in enumerate(EDGE_CASE_TEXTS)),
]
EXPECTED_DOCS = {
    **VALID_DOCS,
    101: LONG,
    104: f"{prose(104)}\nstart end",
    106: f"{prose(106)} [EMAIL]",
    None: prose("null id"),
}


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("planted"), [*VALID_DOCS.items(), *INJECTED_DOCS]
    )


def test_each_stage_takes_effect_and_preserves_schema(spark, planted):
    df = input_df = queries.read_table(spark, planted, "documents")
    counts = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        df = stage(transform(spark, df, planted))
        assert df.dtypes == input_df.dtypes
        counts.append(df.count())
    assert counts == [108, 105, 104, 104]
    expected = [
        (doc_id, text, len(text), "row") for doc_id, text in EXPECTED_DOCS.items()
    ]
    assert_same_rows(
        collect_sorted_rows(df, "doc_id", "text", "n_chars", "row"), expected
    )


def test_packed_sequences_match_retained_documents(spark, planted):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    actual = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, planted), "doc_id", "start", "ids"
    ):
        actual.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in EXPECTED_DOCS.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_drop_near_duplicates_does_not_broadcast_key_table(
    spark, frames_of, stages_kept
):
    docs = stage(
        spark.range(500).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    )
    dfs = frames_of(corpus_pipeline.drop_near_duplicates, spark, docs, "")
    assert max(map(broadcast_rows, dfs)) <= 500
