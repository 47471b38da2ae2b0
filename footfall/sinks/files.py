"""File operations built on the Hadoop FileSystem API, so any path Spark supports will work."""

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.removesuffix('/')}/{child}")

    def __str__(self) -> str:
        return self.path

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def create(self) -> "Location":
        """Create this folder if it does not exist."""
        self._fs.mkdirs(self._path)
        return self

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_committed(self) -> bool:
        """Return whether this folder contains the ``_SUCCESS`` marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of this folder's direct children that start with ``prefix``."""
        if not self.exists():
            return []
        child_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in child_names if name.startswith(prefix))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def files(self) -> Iterator[str]:
        """Recursively yield the paths of all files under this folder, including hidden files."""
        statuses = self._fs.listFiles(self._path, True)
        while statuses.hasNext():
            yield statuses.next().getPath().toString()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, text: str, overwrite: bool = True) -> None:
        """Write a small UTF-8 file. Fails if the file exists and ``overwrite`` is false."""
        with closing(self._fs.create(self._path, overwrite)) as stream:
            stream.write(text.encode("utf-8"))

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target``, which must not exist, with a single rename."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
