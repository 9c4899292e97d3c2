"""Small-file access on any file system that Spark can read."""

import re
import uuid

from pyspark.sql import SparkSession

from starloom.errors import ConcurrentWriteError


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on local disk, HDFS or an object store, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path `name`."""
        return self._files.exists(self._path(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        if not self.contains(name):
            return []
        entries = self._files.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.contains(name) and self._files.rename(
            temp_path, self._path(name)
        )

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or directory to a relative path that must not already exist."""
        source = self._path(name)
        target = self._path(new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise ConcurrentWriteError(
                f"cannot move {name} to {new_name} in {self.uri}"
            )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on uniquely named ones this run created."""
        self._files.delete(self._new_path(self.uri), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        path = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return path.toString()
