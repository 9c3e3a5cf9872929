"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_pattern(path: str) -> str:
    """Escape glob metacharacters in a path. Spark treats write paths as literals but read paths as globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or `None` if there is no match."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises `FileExistsError` if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.partial")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class TemporaryFolder:
    """A uniquely named directory under `parent`, deleted on request or when Spark exits. `parent` is left intact."""

    def __init__(
        self, spark: SparkSession, parent: str, remove_on_exit: bool = True
    ) -> None:
        self._system, self._location = _resolve(
            spark, f"{parent}/tallyhouse-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        if remove_on_exit:
            self._system.deleteOnExit(self._location)
        self.path = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
