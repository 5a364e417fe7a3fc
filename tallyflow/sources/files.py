"""File operations used by sinks, for any file system that Spark can write to."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# A local rename overwrites its target, so serialize the existence check and rename across this process's threads.
_RENAME_LOCK = threading.Lock()
# Matches names that Spark's readers do not treat as hidden.
_VISIBLE_FILES_GLOB = "{[!_.]*,_*=*}"


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a path. Intended for staging or scratch data that the caller created and owns."""
        self._fs.delete(self._path(path), True)

    def names(self, directory: str) -> list[str]:
        entries = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a directory that matches a glob pattern, or None."""
        matches = self._fs.globStatus(self._path(f"{directory}/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def fingerprint(self, path: str) -> tuple[tuple[int, int], ...]:
        """Return the count and hash of visible paths at each depth from `path`. Listings stay in the JVM."""
        wrap_array = getattr(self._jvm, "scala.Predef").genericWrapArray
        levels = []
        while entries := self._fs.globStatus(self._path(path)):
            levels.append((len(entries), wrap_array(entries).hashCode()))
            path = f"{path}/{_VISIBLE_FILES_GLOB}"
        return tuple(levels)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        """Write a text file. Fail if it already exists, unless `overwrite` is set."""
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write_text(staging_path, text)
        if self.claim(staging_path, path):
            return True
        self.remove(staging_path)
        return False

    def claim(self, staging_path: str, target_path: str) -> bool:
        """Rename a staged file or directory to its final path. Return False if the target already exists."""
        with _RENAME_LOCK:
            if self.exists(target_path):
                return False
            if self._fs.rename(self._path(staging_path), self._path(target_path)):
                return True
        if self.exists(target_path):
            return False
        raise OSError(f"could not rename {staging_path} to {target_path}")
