"""File access from executor tasks, where the Hadoop FileSystem API is unavailable."""

import io
import re
import sys
from urllib.parse import quote

import pyarrow.fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve an unescaped Spark path to a PyArrow file system and a path within it."""
    scheme, host, file_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.S
    ).groups("")
    scheme = {"": "file", "s3a": "s3"}.get(scheme, scheme)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}://{host}{quote(file_path)}")


class RandomAccessFile(io.RawIOBase):
    """A read-only file with random access.

    A failed read raises `ConnectionError`, so it is retried rather than treated as corrupt data.
    """

    def __init__(self, path: str):
        filesystem, file_path = resolve_path(path)
        self._file = filesystem.open_input_file(file_path)

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise ConnectionError(str(error)) from error

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def between(self, start: int, stop: int) -> bytes:
        """Read the byte range [start, stop), stopping early at end of file."""
        self.seek(start)
        return self.read(stop - start)
