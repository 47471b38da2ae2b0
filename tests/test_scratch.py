"""Tests for staging intermediate tables in the scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count

from footfall.sinks import scratch
from footfall.sinks.files import Location
from tests.support import collect_sorted_rows


def test_staged_rows_are_written_under_scratch_root(spark):
    staged_df, metrics = scratch.stage_with_metrics(
        spark.range(5), keep=col("id") > 2, rows=count("*")
    )
    assert (collect_sorted_rows(staged_df), metrics) == ([(3,), (4,)], {"rows": 5})
    root = scratch.get_scratch_root(spark).absolute().removeprefix("file:")
    assert all(root in file for file in staged_df.inputFiles())


def test_release_deletes_only_staged_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    staged_df = scratch.stage(spark.range(3))
    files = [Location(spark, df.inputFiles()[0]) for df in (source_df, staged_df)]
    scratch.release(source_df, staged_df, staged_df)
    assert [file.exists() for file in files] == [True, False]


def test_stage_result_keeps_output_and_deletes_intermediate_tables(spark):
    files = []

    def duplicate_rows(df):
        intermediate_df = scratch.stage(df)
        files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    result_df = scratch.stage_result(duplicate_rows, spark.range(2))
    assert collect_sorted_rows(result_df) == [(0,), (0,), (1,), (1,)]
    assert files and not any(Location(spark, file).exists() for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
