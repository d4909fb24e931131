"""Parse raw prediction log lines into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StructType,
    TimestampType,
)

from escale.functions.json_text import parsed_object
from escale.functions.literals import record
from escale.functions.numbers import parse_number
from escale.functions.text import strip_whitespace
from escale.functions.times import parsed_instant
from escale.operators.frames import with_columns_evaluated_once, with_columns
from escale.schema import LOG_RECORD_SCHEMA, to_ddl


class MalformedLogError(ValueError):
    """Raised in strict mode when a log line is not a single JSON object."""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into typed log columns, keeping the raw text of `malformed` lines.

    A type mismatch sets only the affected field to null.
    """
    non_blank_df = lines_df.filter(f"{strip_whitespace('line_text')} != ''")
    schema = StructType.fromDDL(to_ddl(LOG_RECORD_SCHEMA))
    parsed_df = with_columns(
        non_blank_df, texts=parsed_object("line_text", _with_string_leaves(schema))
    )
    return with_columns_evaluated_once(parsed_df, "texts").selectExpr(
        "line_id",
        "if(texts IS NULL, line_text, NULL) AS line_text",
        "texts IS NULL AS malformed",
        *(
            f"{_cast_leaves(f'texts.{field.name}', field.dataType)} AS {field.name}"
            for field in schema
        ),
    )


def _with_string_leaves(dtype: DataType) -> str:
    """Return the DDL for `dtype` with the same nesting and every leaf type replaced by string."""
    if isinstance(dtype, StructType):
        return f"struct<{to_ddl({field.name: _with_string_leaves(field.dataType) for field in dtype})}>"
    if isinstance(dtype, ArrayType):
        return f"array<{_with_string_leaves(dtype.elementType)}>"
    return "string"


def _cast_leaves(expr: str, dtype: DataType) -> str:
    """Build an expression that casts the string leaves of `expr` to their types in `dtype`."""
    if isinstance(dtype, StructType):
        fields = {
            field.name: _cast_leaves(f"{expr}.{field.name}", field.dataType)
            for field in dtype
        }
        return f"if({expr} IS NULL, NULL, {record(**fields)})"
    if isinstance(dtype, ArrayType):
        return f"transform({expr}, item -> {_cast_leaves('item', dtype.elementType)})"
    if isinstance(dtype, TimestampType):
        return parsed_instant(expr)
    if isinstance(dtype, NumericType):
        expr = parse_number(expr)
    return f"try_cast({expr} AS {dtype.simpleString()})"
