"""Row fingerprints and file digests for detecting changes to a dataset."""

import hashlib
from collections.abc import Mapping
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, udf

from escale.functions.literals import literal
from escale.operators.frames import aggregate, union_all

# Spark loads a binary file into a single cell, so files above this size are hashed as a stream.
MAX_CELL_BYTES = 256 << 20


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and a `fingerprint` independent of row order and file layout.

    Two independent 64-bit row hashes are summed exactly, so duplicates do not cancel out as they
    would with XOR. This detects accidental changes; use `folder_digests` to detect tampering.
    """
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    sums = (
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(28, 0)))"
        for seed in (1, 2)
    )
    return aggregate(
        df,
        n_rows="count(*)",
        fingerprint=f"sha2(concat_ws(':', count(*), {', '.join(sums)}), 256)",
    )


def compare_copies(
    original_df: DataFrame, copies: Mapping[str, DataFrame]
) -> DataFrame:
    """Fingerprint a table and each named copy, flagging those that match as `unchanged`."""
    fingerprints_df = union_all(
        fingerprint(df).selectExpr(f"{literal(name)} AS variant", "*")
        for name, df in {"original": original_df, **copies}.items()
    )
    # The unpartitioned window is safe because there is only one row per copy.
    expected = "max(if(variant = 'original', fingerprint, NULL)) OVER ()"
    return fingerprints_df.selectExpr("*", f"fingerprint = {expected} AS unchanged")


def _file_digests(files_df: DataFrame) -> DataFrame:
    """Return the `name`, `sha256` and `size_bytes` of each binary file, using bounded memory."""

    @udf(returnType="string", useArrow=True)
    def streamed_sha256(path: str) -> str:
        file_system, file_path = FileSystem.from_uri(quote(path, safe=":/@"))
        with file_system.open_input_stream(file_path, compression=None) as file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    small_df = files_df.filter(f"length <= {MAX_CELL_BYTES}")
    large_df = files_df.filter(f"length > {MAX_CELL_BYTES}")
    digests_df = small_df.select("name", sha2("content", 256), "length")
    if large_df.count():
        digests_df = digests_df.union(
            large_df.select("name", streamed_sha256("path"), "length")
        )
    return digests_df.toDF("name", "sha256", "size_bytes")


def folder_digests(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return the combined `sha256` and `size_bytes` of the data files in each named folder.

    Files are hashed on the executors. The sorted digests are then combined in two stages so that no
    single task holds them all. File names do not affect the result.
    """
    files_df = union_all(
        spark.read.load(path, format="binaryFile").selectExpr(
            f"{literal(name)} AS name", "*"
        )
        for name, path in folders.items()
    )
    agg_exprs = {
        "sha256": "sha2(concat_ws('', sort_array(collect_list(sha256))), 256)",
        "size_bytes": "sum(size_bytes)",
    }
    bucket_digests_df = aggregate(
        _file_digests(files_df), ["name", "left(sha256, 2) AS first_byte"], **agg_exprs
    )
    return aggregate(bucket_digests_df, ["name"], **agg_exprs)
