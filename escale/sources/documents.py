"""JSON documents: reports, manifests, model metadata and configuration."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from escale.sources import storage
from escale.sources.workspace import store

PREVIEW_ROWS = 200


def now_utc() -> str:
    """Return the current UTC time as an ISO-8601 string."""
    return datetime.now(UTC).isoformat()


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a document as indented UTF-8 JSON, serialising dates and times as ISO-8601."""
    text = json.dumps(
        document, ensure_ascii=False, indent=2, default=lambda value: value.isoformat()
    )
    storage.write_bytes(spark, path, text.encode())


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON document."""
    return json.loads(storage.read_bytes(spark, path))


def write_table_section(df: DataFrame, path: str) -> dict:
    """Write a table of any size to Parquet; return a document section with its path and preview."""
    return {
        "path": path,
        "first_rows": store(df, path).limit(PREVIEW_ROWS).toArrow().to_pylist(),
    }


def read_table_section(
    spark: SparkSession, section: dict | None, schema: str
) -> DataFrame:
    """Read a table written by `write_table_section`; it is empty if the section is missing."""
    return spark.read.load([section["path"]] if section else [], "parquet", schema)
