"""Idempotent table sinks for exactly-once writes from `foreachBatch`.

On restart, Spark replays the last micro-batch with the same id. Each batch is therefore written to
a hidden staging folder and renamed when complete. A batch whose folder exists is not rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from escale.operators.frames import latest_per_key, with_columns
from escale.sources import storage
from escale.sources.json_lines import WRITE_OPTIONS
from escale.sources.workspace import generate_run_name


def _commit(
    df: DataFrame, table_path: str, folder_name: str, file_format: str = "parquet"
) -> None:
    staging_path = f"{table_path}/_{generate_run_name()}"
    df.write.format(file_format).options(**WRITE_OPTIONS).save(staging_path)
    storage.rename(df.sparkSession, staging_path, f"{table_path}/{folder_name}")


def _drain_batch(batch_df: DataFrame) -> None:
    """Consume a replayed batch without writing it. Spark only commits state as a batch is read."""
    batch_df.write.format("noop").mode("append").save()


class AppendTable:
    """An append-only table, partitioned by `batch_id` and readable by any Spark reader."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed."""
        if storage.exists(self._spark, f"{self._path}/batch_id={batch_id}"):
            _drain_batch(batch_df)
        else:
            _commit(batch_df, self._path, f"batch_id={batch_id}", self._format)

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_id` partition column."""
        paths = [self._path] if storage.exists(self._spark, self._path) else []
        return self._spark.read.load(
            paths, self._format, f"{self._schema}, batch_id bigint"
        )


class KeyedTable:
    """A merge-on-read table with one row per key, chosen by highest `version`, then latest batch.

    Each batch writes only its changes, except that a full snapshot is written every
    `snapshot_every` batches, so readers never merge more than that many folders. Folders older than
    the latest snapshot are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        snapshot_every: int = 1,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._version = [*version, "batch_id"]
        self._snapshot_every = snapshot_every

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must have one row per key."""
        folders = self._live_folders()
        batch_prefix = f"{batch_id:012d}"
        versioned_df = with_columns(changes_df, batch_id=f"{batch_id}L")
        if folders and folders[-1] > batch_prefix:
            _drain_batch(changes_df)
        elif not folders:
            _commit(versioned_df, self._path, f"{batch_prefix}-snapshot")
        elif len(folders) < self._snapshot_every:
            _commit(versioned_df, self._path, f"{batch_prefix}-changes")
        else:
            merged_df = self._current(self._load(folders).unionByName(versioned_df))
            _commit(merged_df, self._path, f"{batch_prefix}-snapshot")

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        folders = self._live_folders()
        stored_df = self._load(folders)
        return (self._current(stored_df) if len(folders) > 1 else stored_df).drop(
            "batch_id"
        )

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by `batch_id`, which must be the latest batch."""
        latest_df = self._load(self._live_folders()[-1:])
        return latest_df.filter(f"batch_id = {batch_id}").drop("batch_id")

    def _live_folders(self) -> list[str]:
        """List the latest snapshot folder and the change folders written after it."""
        names = sorted(
            name
            for name in storage.list_names(self._spark, self._path)
            if name[0].isdigit()
        )
        snapshot_indices = [
            index for index, name in enumerate(names) if name.endswith("snapshot")
        ]
        return names[snapshot_indices[-1] :] if snapshot_indices else []

    def _load(self, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self._path}/{name}" for name in folders]
        return self._spark.read.load(
            paths, "parquet", f"{self._schema}, batch_id bigint"
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, self._version)
