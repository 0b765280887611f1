"""File and directory operations using the Hadoop FileSystem API, so they work on any location Spark can read."""

from __future__ import annotations

import threading
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession

_publish_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex[:16]}"


def staging_path(directory: str) -> str:
    """Return a unique path under ``directory``, ignored by readers, for staging output before ``publish``."""
    return f"{directory}/_pending/{uuid4().hex}"


def path_of(uri: str) -> str:
    """Convert a URL-encoded file URI, as reported by Spark, to the format returned by ``qualify_path``."""
    parts = urlsplit(uri)
    authority = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{authority}{unquote(parts.path)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer partition columns from the Hive-style ``<column>=<value>`` directories under ``path``, outermost first."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/*=*")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    dir_name = statuses[0].getPath().getName()
    return [dir_name.partition("=")[0], *partition_columns(spark, f"{path}/{dir_name}")]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def data_bytes(spark: SparkSession, path: str) -> int:
    """Return ``total_bytes`` excluding files that Spark does not read as data, such as marker files."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{{_,.}}*")
    return total_bytes(spark, path) - sum(
        status.getLen() for status in fs.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent}/{unique_name(prefix)}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Rename a staged file or directory to its final path, never overwriting an existing target.

    Across applications, this guarantee requires a file system whose rename does not overwrite, such as HDFS.
    """
    fs, hadoop_path = _get_fs_and_path(spark, target)
    with _publish_lock:
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path.getParent())
            if fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
                return
        raise (
            FileExistsError(target)
            if fs.exists(hadoop_path)
            else OSError(f"could not rename {source} to {target}")
        )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    temp_path = staging_path(path.rpartition("/")[0])
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, temp_path, path)
