"""Test writing, resuming and verifying the output of a batch run."""

import csv
import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from footfall.plans import batch_run
from footfall.plans.run_folder import (
    AGGREGATES,
    CLEANED_TABLE,
    DAILY,
    DEVICES,
    HOURLY,
    RunFolder,
)
from footfall.plans.verification import verify_run
from footfall.queries.sessions import session_summary
from footfall.sources.csv_exports import HEADER
from tests.support import assert_same_rows, get_file_mtimes, collect_sorted_rows

# Synthetic test data, including the malformed line.
MALFORMED_LINE = ' "broken", line '
LINES = [
    HEADER,
    "u1,s1,view,2026-03-03 10:00:00,юг; центр,mobile,10,p1,1.5",
    "u1,s1,view,2026-03-03 10:00:00,юг; центр,mobile,10,p1,1.5",
    "u1,s1,click,2026-03-02 09:00:00, north,mobile,20,p1,2.5",
    ",s2,view,2026-03-02 11:00:00,,mobile,400,p2,600",
    "u2,s3,view,2026-03-02 11:00:00,,desktop,100,p2,100",
    "u3,s4,view,2026-13-45 25:61:61,north,mobile,10,p1,1.5",
    MALFORMED_LINE,
]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    path = tmp_path_factory.mktemp("input") / "clicks.csv"
    path.write_text("\n".join(LINES), "utf-8")
    return str(path)


@pytest.fixture(scope="module")
def finished(spark, export, tmp_path_factory):
    return batch_run.run_batch(spark, export, str(tmp_path_factory.mktemp("output")))


def read_report_rows(run, aggregate):
    (file,) = Path(run.folder.path, aggregate.report).glob("*.csv")
    return list(csv.reader(file.read_text("utf-8").splitlines(), delimiter=";"))


def test_run_output_has_documented_layout(finished):
    assert re.fullmatch(r"run_\d{8}_\d{6}", Path(finished.folder.path).name)
    assert finished.folder.is_committed() and len(finished.datasets()) == 10
    partitions = finished.cleaned.folder.names("event_date=")
    assert partitions == ["event_date=2026-03-02", "event_date=2026-03-03"]
    assert collect_sorted_rows(finished.read_quarantine()) == [(MALFORMED_LINE,)]


def test_reports_are_single_ordered_files(finished):
    assert read_report_rows(finished, DAILY) == [
        ["event_date", "daily_events", "daily_users", "daily_revenue"],
        ["2026-03-02", "3", "3", "702.5"],
        ["2026-03-03", "1", "1", "1.5"],
    ]
    assert [row[:3] for row in read_report_rows(finished, DEVICES)[1:]] == [
        ["desktop", "medium", "1"],
        ["mobile", "short", "2"],
        ["mobile", "long", "1"],
    ]
    regions = [row[0] for row in read_report_rows(finished, HOURLY)]
    assert regions == ["region", " north", "Неизвестно", "юг; центр"]


def test_execution_report_includes_metadata_statistics_paths_and_samples(
    spark, finished
):
    text = (finished.folder / "execution_report.txt").read_text()
    for pattern in (
        r"Run time: +\d{4}-",
        rf"Application: +{spark.sparkContext.appName}",
        rf"Spark {spark.version}",
        r"Rows: +4\nColumns: +15\nFirst date: +2026-03-02\nLast date: +2026-03-03",
        r"Users: +3\nRegions: +3",
        r"unknown_user \| s2 \| view .* Неизвестно",
        r"2026-03-02 \| 3 \| 3 \| 702.5",
    ):
        assert re.search(pattern, text)
    assert all(dataset.path in text for dataset in finished.datasets())


def test_queries_can_read_events_from_run_output(spark, finished):
    summary = session_summary(spark, finished.folder.path)
    assert collect_sorted_rows(summary, "session_id", "event_count") == [
        ("s1", 2),
        ("s2", 1),
        ("s3", 1),
    ]


def test_simultaneous_runs_get_unique_folders(spark, export, folder):
    paths = {
        batch_run.begin_run(spark, export, folder.path).folder.path for _ in range(3)
    }
    assert len(paths) == 3


def test_run_with_missing_input_fails_without_committing(spark, folder):
    with pytest.raises(AnalysisException):
        batch_run.run_batch(spark, (folder / "nothing.csv").path, folder.path)
    (name,) = folder.names("run_")
    assert not (folder / name).is_committed()


def test_resume_keeps_committed_datasets_and_rewrites_incomplete_ones(
    spark, export, finished, folder, monkeypatch
):
    write_aggregate = RunFolder.write_aggregate

    def fail_on_daily_activity(run, aggregate, df):
        if aggregate is not DAILY:
            return write_aggregate(run, aggregate, df)
        for partial_file in ("part-0.parquet", "_temporary/0/part-1.parquet"):
            (run.folder / DAILY.table / partial_file).write_text(
                "made-up remains of a dead writer"
            )
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(RunFolder, "write_aggregate", fail_on_daily_activity)
        batch_run.run_batch(spark, export, folder.path)
    run_folder = folder / folder.names("run_")[0]
    preserved_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(run_folder).items()
        if DAILY.name not in name
    }
    assert not run_folder.is_committed()

    run = batch_run.resume_run(spark, run_folder.path)
    mtimes = get_file_mtimes(run_folder)
    assert run_folder.is_committed() and preserved_mtimes.items() <= mtimes.items()
    assert not [
        name for name in mtimes if "_temporary" in name or "part-0.parquet" in name
    ]
    for aggregate in AGGREGATES:
        assert read_report_rows(run, aggregate) == read_report_rows(finished, aggregate)
        assert_same_rows(
            *(output.read_aggregate(aggregate).collect() for output in (run, finished))
        )

    batch_run.resume_run(spark, run_folder.path)
    assert get_file_mtimes(run_folder) == mtimes


def test_verification_reports_invalid_artefacts_and_is_read_only(
    spark, finished, tmp_path, capsys
):
    run_copy = tmp_path / "run"
    shutil.copytree(
        finished.folder.path,
        run_copy,
        ignore=shutil.ignore_patterns("top_users", "*.txt"),
    )
    (run_copy / DEVICES.report / "_SUCCESS").unlink()
    next((run_copy / DAILY.table).glob("*.parquet")).write_text(
        "deliberately corrupted for the test"
    )
    mtimes_before = get_file_mtimes(run_copy)

    results = {
        artefact: rest for artefact, *rest in verify_run(spark, str(run_copy)).collect()
    }
    expected_invalid = {
        "aggregated/top_users",
        "execution_report.txt",
        DEVICES.report,
        DAILY.table,
    }
    assert len(results) == 10
    assert {
        name for name, result in results.items() if result == [False, None, None]
    } == expected_invalid
    assert (results[CLEANED_TABLE], results[DAILY.report]) == (
        [True, 4, 15],
        [True, 2, 4],
    )
    assert re.search(r"user_id *\|action *\|event_date", capsys.readouterr().out)
    assert get_file_mtimes(run_copy) == mtimes_before


@pytest.mark.parametrize("artefact", [CLEANED_TABLE, DAILY.table])
def test_verification_detects_corrupt_page_with_valid_footer(
    spark, finished, tmp_path, artefact
):
    run_copy = tmp_path / "run"
    shutil.copytree(
        finished.folder.path, run_copy, ignore=shutil.ignore_patterns("*.crc")
    )
    file = next((run_copy / artefact).rglob("*.parquet"))
    # Deliberately corrupt the first Parquet page.
    file.write_bytes(b"PAR1" + b"\xff" * 30 + file.read_bytes()[34:])
    assert spark.read.parquet(str(file)).count() > 0
    assert collect_sorted_rows(
        verify_run(spark, str(run_copy)).filter("NOT found"), "artefact"
    ) == [(artefact,)]


def test_verification_of_missing_run_finds_no_artefacts(spark, folder):
    assert (
        collect_sorted_rows(verify_run(spark, (folder / "nothing").path), "found")
        == [(False,)] * 10
    )
