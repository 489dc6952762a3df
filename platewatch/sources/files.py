"""File operations on any Hadoop-compatible filesystem available to the Spark session."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of ``path`` in epoch milliseconds, or 0 if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def names_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the direct children of ``folder``, or nothing if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, path)
    _, target_path = _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {new_path}")


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder that the caller created during this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
