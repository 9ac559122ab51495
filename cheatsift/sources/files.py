"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> Any:
        return self._path_class(self._root, name)

    def _matches(self, pattern: str) -> Any:
        return self._fs.globStatus(self._child(pattern)) or []

    def has(self, pattern: str) -> bool:
        """Return whether any path in the directory matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def is_empty(self) -> bool:
        """Return whether the directory is missing or empty. A file at this path is non-empty."""
        return not (
            self._fs.exists(self._root) and len(self._fs.listStatus(self._root))
        )

    def is_finished(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.has("_SUCCESS")

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern, relative to the directory."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def create_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name, which must not already exist."""
        target = self._child(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(target.toString())
