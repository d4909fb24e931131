"""Reader and I/O options for JSON Lines logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from escale.schema import to_ddl

# Spark's default format would truncate timestamps to milliseconds.
WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
READ_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST"}


def read_json_lines(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a log with a declared schema, skipping blank lines and failing on malformed records."""
    return spark.read.options(**READ_OPTIONS).schema(to_ddl(columns)).json(path)
