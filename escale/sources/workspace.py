"""Shared storage for intermediate results and outputs, so that both survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from escale.sources import storage

_FOLDER_LOCK = threading.Lock()


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return this process's temporary folder, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="escale-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_process_temp_folder().name)
        return configured_dir or sc.getCheckpointDir()


def generate_run_name() -> str:
    """Generate a unique run folder name that sorts chronologically."""
    return f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def output_folder(spark: SparkSession, job_name: str, output_dir: str | None) -> str:
    """Resolve `output_dir`, defaulting to a new run folder for the job in the shared folder."""
    return (
        storage.absolute_path(spark, output_dir)
        if output_dir
        else run_folder(spark, job_name)
    )


def run_folder(spark: SparkSession, job_name: str, parent: str | None = None) -> str:
    """Return a unique folder path for a job run, so that reruns never overwrite earlier output."""
    folder = (
        storage.absolute_path(spark, parent)
        if parent
        else f"{shared_folder(spark)}/{job_name}"
    )
    return f"{folder}/{generate_run_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows to a new Parquet table, by default in the shared folder, and read it back.

    Use this for join inputs. A checkpoint only inherits Spark's size estimate, whereas a table's
    size is measured, so Spark chooses between a broadcast and a shuffle based on the actual size.
    """
    path = path or run_folder(rows.sparkSession, "tables")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
