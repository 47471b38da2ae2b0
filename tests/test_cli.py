"""Tests for the CLI, from generating exports to maintaining a run."""

import re

import pytest

from footfall.cli import main
from footfall.plans.run_folder import AGGREGATES, DAILY, TOP_USERS, RunFolder
from footfall.queries.catalog import get_all_queries
from tests.support import (
    assert_same_rows,
    make_erasure_request,
    collect_sorted_rows,
    write_tables,
)


def test_run_lifecycle_end_to_end(spark, folder, data_dirs, capsys):
    exports_dir = (folder / "exports").path
    runs_root = folder / "runs"
    data_dir = data_dirs["small"]
    assert (
        main(
            ["generate", exports_dir, "--rows", "500", "--until", "2026-03-29 12:00:00"]
        )
        == 0
    )
    assert main(["run", exports_dir, runs_root.path]) == 0
    run = RunFolder(runs_root / runs_root.names()[0])
    stdout = capsys.readouterr().out
    assert all(
        part in stdout for part in ("Profile", "Busiest regions", run.folder.path)
    )

    initial_count = run.cleaned.read().count()
    assert main(["merge", run.folder.path, data_dir]) == 0
    (daily_events,) = run.read_aggregate(DAILY).groupBy().sum("daily_events").first()
    assert daily_events == run.cleaned.read().count() > initial_count
    top_user = run.read_aggregate(TOP_USERS).filter("rank = 1").first()
    assert top_user.total_sessions > 1

    (folder / "users.txt").write_text(top_user.user_id)
    assert main(["erase", run.folder.path, (folder / "users.txt").path]) == 0
    for df in (run.cleaned.read(), run.read_aggregate(TOP_USERS)):
        assert df.filter(df.user_id == top_user.user_id).isEmpty()

    requester_id = (
        run.read_aggregate(TOP_USERS).filter("user_id RLIKE '[0-9]'").first().user_id
    )
    requests_dir = write_tables(
        folder.path, requests=[make_erasure_request(1, 0, f" {requester_id.upper()}")]
    )
    forget_args = ["forget", run.folder.path, requests_dir, (folder / "receipts").path]
    assert (main(forget_args), main(forget_args)) == (0, 1)
    assert collect_sorted_rows(
        spark.read.parquet(forget_args[-1]), "outcome", "events_left"
    ) == [("erased", 0)]
    for df in (run.cleaned.read(), run.read_aggregate(TOP_USERS)):
        assert df.filter(df.user_id == requester_id).isEmpty()

    table_path = run.cleaned.folder.path
    assert main(["backfill", table_path, data_dir, "2026-03-28", "2026-03-29"]) == 0
    for aggregate in AGGREGATES:
        expected = aggregate.compute(run.cleaned.read()).collect()
        assert_same_rows(run.read_aggregate(aggregate).collect(), expected)
    assert main(["compact", table_path]) == 0
    assert main(["compare", run.folder.path, run.folder.path]) == 0
    assert main(["resume", run.folder.path]) == 0
    assert main(["verify", run.folder.path]) == 0


def test_failures_exit_with_status_1(folder):
    assert main(["run", (folder / "nothing.csv").path, folder.path]) == 1
    assert main(["verify", folder.path]) == 1
    assert main(["stream", "new-users", folder.path, folder.path]) == 1


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        re.search(rf"^  {name} +\w.*\.$", stdout, re.MULTILINE)
        for name in get_all_queries()
    )


def test_query_writes_result_to_output_path(spark, folder, data_dirs):
    output_path = (folder / "result").path
    assert (
        main(["query", "column_summary", data_dirs["small"], "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 9


def test_stream_completes_on_empty_input(folder, capsys):
    assert (
        main(["stream", "quality", (folder / "inbox").path, (folder / "job").path]) == 0
    )
    assert "window_start" in capsys.readouterr().out
