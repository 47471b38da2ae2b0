"""Corpus fixtures for checking document queries against their reference implementations."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    shared_text = prose("shared", 70)
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (100 + n, f"{prose(n, 30 + n)}\n{shared_text} {prose(-n - 1, n)}")
        for n in range(30)
    ]
    rows += [(200, prose(200)), (200, prose(200)), (200, prose(201)), (-5, prose(201))]
    rows += [(None, prose(200)), (None, prose(202)), (None, None), (2**62, prose(200))]
    rows += [(300, prose(300, 400_000))]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), rows)


@pytest.fixture(scope="session", params=["stored", "odd", "empty"])
def corpus_dir(request, data_dirs, odd_corpus, tmp_path_factory):
    if request.param == "empty":
        return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])
    return odd_corpus if request.param == "odd" else data_dirs["small"]
