"""File operations missing from the DataFrame API, for any Hadoop file system available to the session."""

import hashlib
import re
from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count files recursively, excluding ``_SUCCESS`` markers in this directory and its immediate subdirectories."""
        patterns = (
            self._jvm.org.apache.hadoop.fs.Path(self._path, name)
            for name in ("_SUCCESS", "*/_SUCCESS")
        )
        marker_count = sum(
            len(self._system.globStatus(pattern) or ()) for pattern in patterns
        )
        return self._system.getContentSummary(self._path).getFileCount() - marker_count

    def version(self) -> str:
        """Return a digest that changes with the total size, or with any entry's name, size or modification time."""
        entries = sorted(
            self._joined(self._system.listStatus(self._path), "\n").splitlines()
        )
        state = [
            self.size(),
            *(re.sub(r"access_time=\d+", "", entry) for entry in entries),
        ]
        return hashlib.sha256(repr(state).encode()).hexdigest()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it in file listings."""
        return self._system.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        return sorted(
            path.rpartition("/")[2]
            for path in self._joined(paths, "/\n").split("/\n")
            if path
        )

    def matches_anything(self) -> bool:
        """Check whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._system.globStatus(self._path))

    def create_empty(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def read_text(self) -> str:
        """Read a small UTF-8 file, such as a script."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def remove(self) -> None:
        """Delete this directory recursively. Use only for scratch tables written by the current job."""
        self._system.delete(self._path, True)

    def _joined(self, java_array: object, separator: str) -> str:
        """Join a Java array into a string in the JVM, avoiding several Py4J round trips per element."""
        return self._jvm.scala.Predef.genericWrapArray(java_array).mkString(separator)
