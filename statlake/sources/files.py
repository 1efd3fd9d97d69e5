"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob matches a file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists, or raise ``FileNotFoundError`` naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")
    return path


def to_literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters, so that readers match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def matches(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` instead of overwriting an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


class TemporaryFolder:
    """A new subdirectory of ``parent``, deleted by :meth:`remove` or at application exit. ``parent`` is left intact."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/statlake-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
