"""Small-file I/O and directory listings on any file system that Spark can access.

The library only ever deletes the randomly named subfolders that this module creates.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._make_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._location = self._path.toString()

    def locate(self, name: str) -> str:
        """Return an entry's fully qualified path. An already qualified name is returned unchanged."""
        return name if ":/" in name else f"{self._location}/{name}"

    def last_entry(self, pattern: str) -> str | None:
        """Return the last entry name, in sorted order, that matches a glob pattern, or None if there is no match."""
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._location)
        matches = self._files.globStatus(self._make_path(f"{escaped_folder}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a fully written temporary file. Never overwrites an existing file."""
        target_path = self._entry(name)
        with self.temporary_subfolder("_draft") as temp_folder:
            temp_path = self._make_path(f"{temp_folder}/text")
            stream = self._files.create(temp_path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self._files.mkdirs(target_path.getParent())
            if self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(self.locate(name))

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new, randomly named subfolder that is deleted when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield self.locate(name)
        finally:
            self._files.delete(self._entry(name), True)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a randomly named subfolder that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self.locate(name)

    def _entry(self, name: str):
        return self._make_path(self._path, name)
