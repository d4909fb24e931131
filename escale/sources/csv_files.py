"""Read and write RFC 4180 CSV files, preserving field values exactly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from escale.schema import to_ddl
from escale.sources.columns import require_columns

# By default, Spark escapes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each must be small enough for one task.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files to a new directory, each with a header."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the declared columns from a file, or from a directory of files with the same header.

    Header names match in any order, after stripping and lower-casing. A byte-order mark is skipped
    and empty fields are null. A mismatched header fails the job instead of misaligning columns.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, timeZone="UTC"
    )
    header = reader.csv(path).columns
    names = [name.lstrip("\N{BYTE ORDER MARK}").strip().lower() for name in header]
    require_columns(names, columns, path)
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(to_ddl(columns))
    }
    file_schema = StructType(
        [
            StructField(raw_name, declared_types.get(name, StringType()))
            for raw_name, name in zip(header, names)
        ]
    )
    return reader.schema(file_schema).csv(path).toDF(*names).select(*columns)
