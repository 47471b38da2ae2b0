"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.sinks.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folder for each application's intermediate tables, keyed by (application ID, scratch root).
_application_folders: dict[tuple[str, str], str] = {}
_staged_folders: "WeakKeyDictionary[DataFrame, OwnFolder]" = WeakKeyDictionary()
_staged_intermediates: ContextVar[list[DataFrame]] = ContextVar("staged_on_the_way")


class ManagedFolder(Location):
    """A new, uniquely named folder. This is the only kind of path the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        """Recursively delete this folder."""
        self._fs.delete(self._path, True)

    def remove_part(self, name: str) -> None:
        """Delete a file or folder that is a direct child of this folder."""
        if name not in self.names():
            raise FileNotFoundError(f"{self} has no {name}")
        self._fs.delete((self / name)._path, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.deleteOnExit(self.create()._path)


def get_scratch_root(spark: SparkSession) -> Location:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it is then given a temporary folder, which
    is removed when the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = ManagedFolder(Location(spark, tempfile.gettempdir()), "footfall")
        folder.remove_on_exit()
        sc.setCheckpointDir(folder.path)
        root = sc.getCheckpointDir()
    return Location(spark, root)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new scratch location that is deleted when the application exits."""
    root = get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root.path)
    if key not in _application_folders:
        folder = ManagedFolder(root, "footfall-scratch")
        folder.remove_on_exit()
        _application_folders[key] = folder.path
    return ManagedFolder(Location(spark, _application_folders[key]), "stage")


def resolve_output_location(spark: SparkSession, path: str | None = None) -> Location:
    """Return a query's output location: ``path``, or a new persistent folder in scratch storage."""
    return (
        Location(spark, path)
        if path
        else ManagedFolder(get_scratch_root(spark), "footfall-output")
    )


def write_measured(
    rows: DataFrame, write: Callable[[DataFrame], None], /, **measures: Column
) -> dict[str, Any]:
    """Call ``write(rows)`` and return the aggregate metrics observed during the write."""
    if not measures:
        write(rows)
        return {}
    observation = Observation()
    write(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return observation.get


def stage_with_metrics(
    rows: DataFrame, /, keep: Column | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also return aggregate metrics computed in the same pass.

    Metrics cover all input rows. If ``keep`` is given, only rows that match it are staged.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)

    def write(df: DataFrame) -> None:
        (df if keep is None else df.filter(keep)).write.parquet(folder.path)

    metrics = write_measured(rows, write, **measures)
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    _staged_folders[staged_df] = folder
    _staged_intermediates.get([]).append(staged_df)
    return staged_df, metrics


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics for broadcast decisions. The table is deleted by :func:`release`,
    or otherwise when the application exits.
    """
    return stage_with_metrics(rows)[0]


def stage_result(compute: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Stage the result of ``compute`` and release any intermediate tables it staged."""
    intermediates: list[DataFrame] = []
    token = _staged_intermediates.set(intermediates)
    try:
        result_df = compute(*args)
    finally:
        _staged_intermediates.reset(token)
    staged_df = stage(result_df)
    release(*intermediates)
    return staged_df


def release(*tables: DataFrame) -> None:
    """Delete staged tables that will not be read again. Unstaged DataFrames are ignored."""
    for table in tables:
        if folder := _staged_folders.pop(table, None):
            folder.remove()
