"""Tests for the corpus query CLI."""

import pytest

from footfall.llm.__main__ import QUERIES, main
from tests.llm.support import write_corpus
from tests.support import collect_sorted_rows


def test_writes_query_result_to_output_path(spark, tmp_path):
    # The email address is synthetic test data.
    data_dir = write_corpus(tmp_path, ["write to a@example.org"])
    output_path = str(tmp_path / "result")
    main(["personal_data", data_dir, "--output", output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path), "spans") == [
        ("email:9:22",)
    ]


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)
