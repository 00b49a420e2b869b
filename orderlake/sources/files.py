"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        self._fs.mkdirs(self._resolve(""))

    def add_work_folder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"orderlake-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    @contextmanager
    def passing_work_folder(self) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self.add_work_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._hadoop_path(temp_dir), True)

    def discard(self) -> None:
        """Recursively delete this directory. Use only for temporary data written by the current run."""
        self._fs.delete(self._resolve(""), True)

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a Hadoop glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def count(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._resolve(pattern)) or [])

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        if self.contains(target):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
