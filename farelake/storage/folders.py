"""File system operations that PySpark does not expose, built on the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a random id for use in folder names, namespaces and partition values."""
    return uuid4().hex[:12]


class Folder:
    """A folder or file path on any file system accessible to the cluster."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.uri = f"{self.uri}/{name}".rstrip("/")
        child._path = self._new_path(child.uri)
        return child

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def __iter__(self) -> Iterator[str]:
        """Lazily yield the folder's entry names, or nothing if the folder does not exist."""
        if self.exists():
            entries = self._fs.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def names(self) -> list[str]:
        """Return all entry names in ascending order."""
        return sorted(self)

    def make(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")
        return self

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        with Folder(self.spark, self.uri.rpartition("/")[0]).staging() as temp_file:
            with closing(self._fs.create(temp_file._path)) as output_stream:
                output_stream.write(text.encode())
            temp_file.rename(self)

    def rename(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def move_to(self, target: Folder) -> None:
        """Move the folder to `target`, creating parent folders as needed."""
        self._fs.mkdirs(target._path.getParent())
        self.rename(target)

    @contextmanager
    def staging(
        self, prefix: str = "_staging", keep_if: Callable[[], bool] = lambda: False
    ) -> Iterator[Folder]:
        """Yield a unique staging subfolder that is deleted on exit unless it was moved.

        With the default prefix, Spark readers ignore it. If the block raises and `keep_if` returns
        true, it is retained as a marker of an incomplete operation.
        """
        staging_dir = self / f"{prefix}-{unique_name()}"
        failed = True
        try:
            yield staging_dir
            failed = False
        finally:
            if not (failed and keep_if()):
                self._fs.delete(staging_dir._path, True)

    def temporary(self, prefix: str) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{unique_name()}").make()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir
