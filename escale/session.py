"""Spark session configuration and concurrent job submission."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Replays are deduplicated however late they arrive, so streaming state must be stored on disk.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Results do not depend on these settings, so any other session works too.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
} | ROCKSDB_STATE_SETTINGS


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Return a session with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName("escale").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = 8
) -> list:
    """Run independent steps in a thread pool and return their results in submission order."""
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [pool.submit(inherit_job_properties(step)) for step in steps]
        return [future.result() for future in futures]


class ConcurrentRowLimiter:
    """Limit the total rows held by concurrent steps. A step that exceeds the limit runs alone."""

    def __init__(self, max_rows: int):
        self._max_rows, self._held = max_rows, 0
        self._changed = threading.Condition()

    @contextmanager
    def holding(self, n_rows: int) -> Iterator[None]:
        """Block until there is capacity for `n_rows`, then reserve it until the context exits."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._held or self._held + n_rows <= self._max_rows
            )
            self._held += n_rows
        try:
            yield
        finally:
            with self._changed:
                self._held -= n_rows
                self._changed.notify_all()
