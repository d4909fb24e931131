"""Read raw log files and uploaded files as DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from escale.sources import storage


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file or directory, returning no rows if the path is missing.

    `line_id` is unique, and consecutive from 1 within the first partition; later ones leave gaps.
    """
    lines_df = spark.read.text([path] if storage.exists(spark, path) else [])
    return lines_df.selectExpr(
        "monotonically_increasing_id() + 1 AS line_id", "value AS line_text"
    )


def read_uploaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as one upload row per file, keyed by a hash of the file path."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no uploads at {path}")
    return spark.read.load(path, format="binaryFile").selectExpr(
        "xxhash64(path) AS upload_id",
        "path AS file_name",
        "string(content) AS csv_text",
    )
