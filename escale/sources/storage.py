"""File utilities for any Hadoop-compatible file system available to Spark."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, resolving a relative path against the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        path
        if hadoop_path.isAbsolute()
        else fs.makeQualified(hadoop_path).toUri().getPath()
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that other libraries resolve the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names non-recursively; return an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written directory to `target`, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed.

    The content goes to a hidden temporary file that is then renamed, so an interrupted write leaves
    the previous content readable.
    """
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, posixpath.join(posixpath.dirname(path), f".{uuid.uuid4()}.open")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.isDirectory(target_path):
        raise IsADirectoryError(path)
    if not fs.rename(temp_path, target_path):
        # Distributed file systems need an explicit OVERWRITE option to replace an existing file.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
        file_context.rename(temp_path, target_path, options)
