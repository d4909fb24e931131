"""Helpers for materializing intermediate tables and joining on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from escale.functions.literals import is_in
from escale.operators.frames import shuffle_partitions, with_columns
from escale.sources.workspace import run_folder

MAX_BROADCAST_BYTES = 32 << 20
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
HOT_KEY_ROWS = 10_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_LEGACY_FORMAT_CONF = "spark.sql.parquet.writeLegacyFormat"
_TABLE_OPTIONS = {
    # Large enough to dictionary-encode word hashes without falling back to plain encoding.
    "parquet.dictionary.page.size": str(8 << 20),
    # Intermediate tables are unsorted, so statistics would not enable any data skipping.
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def materialize(
    rows: DataFrame, flat_arrays: bool = False, dictionaries: bool = True
) -> DataFrame:
    """Checkpoint `rows` as Parquet in the shared folder so Spark can clean up its shuffle files.

    `flat_arrays` uses the legacy Parquet format, which stores an array of non-null elements as one
    repeated field instead of a group per element and is faster for array-heavy tables. Setting
    `dictionaries` to False disables dictionary encoding, which is faster for high-cardinality data.
    """
    spark = rows.sparkSession
    path = run_folder(rows.sparkSession, "corpus")
    conf_keys = (
        [_SHUFFLE_CLEANUP_CONF, _PARQUET_LEGACY_FORMAT_CONF]
        if flat_arrays
        else [_SHUFFLE_CLEANUP_CONF]
    )
    original_conf = {name: spark.conf.get(name) for name in conf_keys}
    try:
        for name in conf_keys:
            spark.conf.set(name, "true")
        writer = rows.write.options(**_TABLE_OPTIONS)
        writer.option("parquet.enable.dictionary", dictionaries).parquet(path)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path)


def _estimated_bytes_sql(expr: str, kind: DataType) -> str:
    """Build SQL that estimates the in-memory size of `expr` in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            ["8", *(_estimated_bytes_sql(f"{expr}.{f.name}", f.dataType) for f in kind)]
        )
    if isinstance(kind, ArrayType):
        total = f"aggregate({expr}, 0L, (n, item) -> n + {_estimated_bytes_sql('item', kind.elementType)})"
        return f"16 + coalesce({total}, 0)"
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    return "8"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within `MAX_BROADCAST_BYTES`."""
    row_bytes = " + ".join(
        ["8", *(_estimated_bytes_sql(f.name, f.dataType) for f in df.schema)]
    )
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= MAX_BROADCAST_BYTES


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    df = materialize(rows)
    return broadcast(df) if fits_broadcast(df) else df


def is_hot_key(counts: DataFrame, key: str) -> str:
    """Build a SQL predicate matching the hot values of the expression `key`, based on `n_rows`."""
    hot_keys = counts.filter(f"n_rows >= {HOT_KEY_ROWS}").selectExpr(
        f"xxhash64({key}) AS h", "n_rows"
    )
    hashes = [
        row.h
        for row in hot_keys.orderBy(desc("n_rows"), "h").limit(MAX_HOT_KEYS).collect()
    ]
    return is_in(f"xxhash64({key})", hashes) if hashes else "false"


def skew_join(
    rows: DataFrame, agg_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialized aggregate with one row per key and its count in `n_rows`.

    A small aggregate is broadcast. Otherwise hot keys are salted: their rows are spread across the
    shuffle partitions by the expression `salt_by`, and their aggregate row is replicated per salt.
    """
    if fits_broadcast(agg_df):
        return rows.join(broadcast(agg_df), key, how)
    is_hot = is_hot_key(agg_df, key)
    n_salts = shuffle_partitions(rows)
    salted = with_columns(
        rows, _salt=f"if({is_hot}, pmod(hash({salt_by}), {n_salts}), 0)"
    )
    replicated = with_columns(
        agg_df, _salt=f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))"
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
