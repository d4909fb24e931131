"""Read tables from a data directory using their declared schemas."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from escale.schema import TABLE_SCHEMAS, to_ddl
from escale.sources import storage
from escale.sources.columns import require_columns
from escale.sources.csv_files import read_csv
from escale.sources.json_lines import read_json_lines


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read Parquet with a declared schema; missing columns raise instead of being null-filled."""
    require_columns(spark.read.parquet(path).columns, columns, path)
    return spark.read.schema(to_ddl(columns)).parquet(path)


_READERS = {"parquet": read_parquet, "csv": read_csv, "jsonl": read_json_lines}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's file or directory: `<name>.parquet`, `<name>.csv` or `<name>.jsonl`."""
    for extension in _READERS:
        path = f"{data_dir}/{name}.{extension}"
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"no table {name} in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    path = table_path(spark, data_dir, name)
    return _READERS[path.rpartition(".")[2]](spark, path, TABLE_SCHEMAS[name])


def read_table_or_empty(
    spark: SparkSession,
    data_dir: str,
    name: str,
    reader: Callable[..., DataFrame] = read_table,
) -> DataFrame:
    """Read a table, or return no rows if it is missing (e.g. the log before any prediction)."""
    try:
        return reader(spark, data_dir, name)
    except FileNotFoundError:
        return literal_table(spark, [], to_ddl(TABLE_SCHEMAS[name]))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose values are much more expensive to parse than to shuffle.

    If the input has fewer partitions than there are cores, repartition it to one per core.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    if table_path(spark, data_dir, name).endswith(".parquet"):
        # Hash partitioning by row index avoids Spark's sort before a round-robin repartition.
        return df.repartition(parallelism, "_metadata.row_index")
    return df.repartition(parallelism)


def literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from records; extra keys are ignored and missing ones are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
