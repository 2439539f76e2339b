"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class Folder:
    """A folder accessed through the session's Hadoop configuration. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(self / "") for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder without overwriting an existing destination."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(self / new_name)

    def remove(self, name: str) -> None:
        """Recursively delete a folder. Use only on uniquely named folders that the caller has just written."""
        self._fs.delete(self._path(name), True)

    def _path(self, name: str):
        return self._new_path(self / name)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the files under ``paths`` without reading their content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}-{(digest or 0) % 2**64:016x}"
