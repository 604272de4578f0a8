"""Directory operations on any file system that Spark supports."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory path with the file operations needed by tables and scratch space.

    PySpark has no file API of its own, so these use the session's Hadoop ``FileSystem``, which
    supports the same URI schemes and credentials as Spark's readers and writers.

    Only a directory returned by :meth:`fresh`, or one nested in it, can be removed. A path supplied
    by a caller or written by an earlier run is therefore never deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here = False
        self.path = self._fs.makeQualified(jvm_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def fresh(self, prefix: str) -> Folder:
        """Return a uniquely named subdirectory."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._made_here = True
        return child

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._at(name))

    def make(self) -> None:
        self._fs.mkdirs(self._at())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._at()))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_path = self._at(f"_{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")
        if not self._fs.rename(temp_path, self._at(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def remove(self) -> None:
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._fs.delete(self._at(), True)

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")
