"""Corpus table schemas, SQL helpers, and utilities for joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, struct

from escale.sources.tables import read_parquet

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Join and sort key for documents. Struct equality is null-safe for individual fields.
DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"

# Word separators: all non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Java regexes match an explicit character list several times faster than the equivalent ranges.
_ESCAPED_SEPARATORS = "".join(rf"\x{code:02x}" for code in SEPARATORS)
_SEPARATOR_RUN = f"[{_ESCAPED_SEPARATORS}]+"
_WORD = f"[^{_ESCAPED_SEPARATORS}]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def words_sql(text_expr: str) -> str:
    """Return SQL that splits a text into lowercase words, preserving their order."""
    return f"array_remove(split(lower({text_expr}), r'{_SEPARATOR_RUN}'), '')"


def word_hashes_sql(text_expr: str) -> str:
    """Return SQL that computes the distinct 64-bit hashes of a text's lowercase words."""
    # Unlike `split`, `regexp_extract_all` compiles its pattern once rather than per row.
    words_expr = f"regexp_extract_all(lower({text_expr}), r'{_WORD}', 0)"
    return f"array_distinct(transform({words_expr}, word -> xxhash64(word)))"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Using a generator prevents the optimiser from re-evaluating the struct in downstream filters.
    """
    temp_col = unique_column_name(df, "_record")
    packed = df.withColumn(temp_col, struct_col)
    pruned = packed.drop(*packed.schema[temp_col].dataType.names)
    return pruned.select("*", inline(array(temp_col))).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, key: str = DOCUMENT_KEY, /, **columns: str
) -> DataFrame:
    """Left join `docs` to `results` on `key = results.doc` and add the given derived columns.

    The SQL expressions refer to the matched row as `{result}`, which is null for unmatched documents.
    """
    temp_col = unique_column_name(docs, "_result")
    packed = results.select(struct("*").alias(temp_col))
    joined = docs.join(packed, expr(f"{key} = {temp_col}.doc"), "left")
    exprs = {
        column: expr(sql.replace("{result}", temp_col))
        for column, sql in columns.items()
    }
    return joined.withColumns(exprs).drop(temp_col)


def remove_lines_sql(line_numbers: str) -> str:
    """Return SQL that removes the given zero-based lines from `text`. A null array is a no-op."""
    remaining = f"transform(array_except(sequence(0, size(ls) - 1), {line_numbers}), n -> ls[n])"
    filtered_text = let("ls", r"split(text, '\n')", rf"array_join({remaining}, '\n')")
    return f"if({line_numbers} IS NULL, text, {filtered_text})"
