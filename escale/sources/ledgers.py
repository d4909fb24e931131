"""Idempotent writes to append-only tables."""

from pyspark.sql import DataFrame

from escale.functions.times import utc_month
from escale.sources import storage
from escale.sources.json_lines import WRITE_OPTIONS


def append_new(
    rows: DataFrame,
    path: str,
    key: str,
    file_format: str = "parquet",
    dated_by: str | None = None,
) -> DataFrame:
    """Append the rows whose key is not already in the table, and return the full table.

    `dated_by` names a timestamp column that must be identical for all rows with the same key. If
    set, the table is partitioned by UTC month, and the lookup of existing keys is pruned to the
    months present in `rows`.
    """
    spark = rows.sparkSession

    def load(paths: list[str]) -> DataFrame:
        return spark.read.load(
            paths, file_format, rows.schema, recursiveFileLookup=True
        )

    partition_exprs = (
        [f"coalesce(string({utc_month(dated_by)}), 'unknown') AS month"]
        if dated_by
        else []
    )
    existing_entries = [
        name for name in storage.list_names(spark, path) if name[0] not in "._"
    ]
    if existing_entries and dated_by:
        affected_partitions = {
            f"month={row.month}"
            for row in rows.selectExpr(*partition_exprs).distinct().collect()
        }
        existing_entries = [
            name
            for name in existing_entries
            if name in affected_partitions or not name.startswith("month=")
        ]
    existing_df = load([f"{path}/{name}" for name in existing_entries])
    new_df = (
        rows.join(existing_df, key, "left_anti") if existing_entries else rows
    ).selectExpr("*", *partition_exprs)
    new_df.write.save(
        path, file_format, "append", "month" if dated_by else None, **WRITE_OPTIONS
    )
    return load([path])
