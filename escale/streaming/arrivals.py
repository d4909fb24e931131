"""Helpers to read tables as file streams, deduplicate them and run streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from escale.operators.frames import aggregate, with_columns
from escale.schema import TABLE_SCHEMAS, to_ddl
from escale.session import ROCKSDB_STATE_SETTINGS
from escale.sources.json_lines import READ_OPTIONS
from escale.sources.tables import read_table, table_path

# Session settings for the maximum micro-batch input size and the trigger interval. Without an
# interval, a query processes the available data and stops.
MAX_BYTES_SETTING = "spark.escale.stream.maxBytesPerBatch"
INTERVAL_SETTING = "spark.escale.stream.interval"
_DEFAULT_MAX_BYTES = 64 << 30


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream the Parquet or JSON-lines files of a table, with its declared schema."""
    file_name = table_path(spark, data_dir, table_name).rpartition("/")[2]
    if file_name.endswith(".csv"):
        raise ValueError(f"{file_name} cannot be streamed; use Parquet or JSON lines")
    # Open the table in batch mode first to fail fast on missing columns.
    read_table(spark, data_dir, table_name)
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).options(
        maxBytesPerTrigger=spark.conf.get(MAX_BYTES_SETTING, str(_DEFAULT_MAX_BYTES)),
        recursiveFileLookup=True,
        # By default, Spark skips files more than a week older than the newest one seen.
        maxFileAge="36500d",
    )
    # A glob pattern allows the path to be either a single file or a folder.
    path_glob = f"{data_dir}/{{{file_name}}}"
    if file_name.endswith(".jsonl"):
        return reader.options(**READ_OPTIONS).json(path_glob)
    return reader.parquet(path_glob)


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key over its entire history. Requires the `update` output mode.

    Spark's streaming deduplication sends all duplicates of a key to one task. Partial aggregation
    merges them before the shuffle, at the cost of keeping each key's row in the state store. A key
    is new if all its rows arrived in one micro-batch, identified by the batch's start time.
    """
    aggregated_df = aggregate(
        with_columns(stream_df, _batch="current_timestamp()"),
        key,
        **{name: f"first({name})" for name in stream_df.columns if name not in key},
        _is_new="min(_batch) = max(_batch)",
    )
    return aggregated_df.filter("_is_new").select(stream_df.columns)


def run(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    """Run a streaming query until it terminates, resuming from the folder's `checkpoint`.

    State is kept on disk in RocksDB unless the session configures another state store.
    """
    for setting, value in ROCKSDB_STATE_SETTINGS.items():
        spark.conf.set(setting, spark.conf.get(setting, value))
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start(
        checkpointLocation=f"{folder}/checkpoint"
    ).awaitTermination()
