"""Hadoop FileSystem helpers that work with local, HDFS and object store paths."""

import re
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that executors can open with Arrow."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def get_arrow_dir_uris(spark: SparkSession, files: Iterable[str]) -> list[str]:
    """Return the qualified directory URIs of a table's ``inputFiles``, or ``[]`` if Arrow can't open the file system."""
    dir_uris = [
        qualify_path(spark, unquote(parent))
        for parent in sorted({file.rpartition("/")[0] for file in files})
    ]
    try:
        for uri in dir_uris:
            FileSystem.from_uri(uri)
    except (ArrowException, OSError):
        return []
    return dir_uris


def make_dir_cleanup(spark: SparkSession, path: str) -> Callable[[], object]:
    """Return a callback that deletes the directory the caller is about to create. Raise if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    return lambda: fs.delete(hadoop_path, True)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} is missing: {path}")
    return path


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
