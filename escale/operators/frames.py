"""Generic DataFrame transformations shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escale.functions.literals import literal
from escale.sources.workspace import checkpoint, store

COPIES_PER_CHUNK = 50_000


def with_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(rows: DataFrame, by: Iterable[str] = (), /, **measures: str) -> DataFrame:
    """Group by the expressions in `by` and compute the named SQL aggregates."""
    grouped = rows.groupBy(*map(F.expr, by))
    return grouped.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    )


def unpivot(
    rows: DataFrame,
    value_exprs: Mapping[str, str],
    output_columns: Sequence[str],
    keep: Iterable[str] = (),
) -> DataFrame:
    """Unpivot named expressions into (name, value) rows, so one aggregation covers them all."""
    pairs = ", ".join(f"{literal(name)}, {expr}" for name, expr in value_exprs.items())
    return rows.selectExpr(
        *keep, f"stack({len(value_exprs)}, {pairs}) AS ({', '.join(output_columns)})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Add an optimisation barrier so the columns are evaluated once and not inlined downstream.

    The optimiser inlines a projected expression into every filter that references it, and code
    generation fuses consecutive projections into one Java method that can grow too long for the JIT
    compiler. A generator (`explode`) prevents both without adding a shuffle.
    """
    if not columns:
        return rows
    exploded_df = rows.selectExpr(
        "*", f"explode(array(struct({', '.join(columns)}))) AS _once"
    )
    return exploded_df.selectExpr(
        *(f"_once.{name}" if name in columns else f"`{name}`" for name in rows.columns)
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rang`.

    Spark applies the limit inside every input partition before the shuffle, so even a huge group
    sends only a few rows per partition to the task that ranks it.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order})"
    )
    return with_columns(rows, rang=row_number_expr).filter(f"rang <= {limit}")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version."""
    descending_order = ", ".join(f"{name} DESC" for name in version)
    return top_n_per_group(rows, key, descending_order, limit=1).drop("rang")


def join_key_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate that has one row per key.

    The aggregate is materialised first. If it is small it is broadcast; otherwise both sides come
    directly from a shuffle, which adaptive query execution needs to split a skewed partition.
    """
    return rows.join(store(aggregate_df), key, how)


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small result as an Arrow table, raising `ValueError` if it exceeds `max_rows`."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return table


def repeat_rows(rows: DataFrame, times: str, number: str) -> DataFrame:
    """Repeat each row by the count in column `times`, with a zero-based index in column `number`.

    Large repeat counts are split into chunks that are exploded by different tasks. The input is
    materialised as a table, so each later scan reads only the columns it needs.
    """
    stored_df = store(rows).filter(f"{times} > 0")
    chunks_df = with_columns(
        stored_df.filter(f"{times} <= {COPIES_PER_CHUNK}"), _from="0L"
    )
    oversized_df = stored_df.filter(f"{times} > {COPIES_PER_CHUNK}")
    if oversized_df.count():
        offsets_expr = (
            f"explode(sequence(0L, {times} - 1, {COPIES_PER_CHUNK})) AS _from"
        )
        repartitioned_df = oversized_df.selectExpr("*", offsets_expr).repartition(
            shuffle_partitions(rows)
        )
        chunks_df = chunks_df.unionByName(checkpoint(repartitioned_df))
    copy_index_expr = (
        f"explode(sequence(_from, least(_from + {COPIES_PER_CHUNK}, {times}) - 1))"
    )
    return chunks_df.selectExpr("* EXCEPT (_from)", f"{copy_index_expr} AS {number}")


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured shuffle partition count, for repartitioning small, compute-heavy data."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
