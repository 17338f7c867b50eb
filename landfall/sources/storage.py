"""File and directory operations for Hadoop-compatible file systems."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path segments with single slashes, skipping empty segments."""
    return "/".join([str(root).rstrip("/"), *filter(None, parts)])


def list_files(spark: SparkSession, paths: list[str], **options: str) -> DataFrame:
    """List files as rows of ``file_path``, ``length`` and ``content``. Content is read only if used."""
    return spark.read.load(paths, "binaryFile", **options).withColumnRenamed(
        "path", "file_path"
    )


class Storage:
    """A client for the file system of ``root``, using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return ``path`` as an absolute path with its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def find(self, root: str, pattern: str) -> list[str]:
        """Return the paths under ``root`` that match a glob pattern, relative to ``root``."""
        root = self.qualify(root)
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", root)
        matches = (
            self._fs.globStatus(self._path(join_path(escaped_root, pattern))) or []
        )
        return [match.getPath().toString()[len(root) + 1 :] for match in matches]

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on application exit. Fail if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        directory = self._path(path)
        self._fs.mkdirs(directory)
        self._fs.deleteOnExit(directory)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Fail if ``target`` already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created."""
        self._fs.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Fail if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
