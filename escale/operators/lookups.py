"""Lookup tables that are inlined as literals when small and joined otherwise."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from escale.functions.literals import literal, map_lookup
from escale.operators.frames import with_columns

MAX_INLINED_ROWS = 5_000


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows if the table is small enough to inline; otherwise return None."""
    first_rows = df.limit(MAX_INLINED_ROWS + 1).collect()
    return first_rows if len(first_rows) <= MAX_INLINED_ROWS else None


class CategoryLookup:
    """A lookup table with one `value` per string `feature` and `category`."""

    def __init__(self, lookup_df: DataFrame):
        self._table = lookup_df
        self._few = collect_if_small(lookup_df)

    def attach(self, rows: DataFrame, output_columns: Mapping[str, str]) -> DataFrame:
        """Add each feature's lookup value as its output column; unmatched categories get null."""
        if self._few is None:
            for feature, column in output_columns.items():
                feature_df = self._table.filter(f"feature = {literal(feature)}")
                lookup_df = feature_df.selectExpr(
                    "category AS _category", f"value AS {column}"
                )
                rows = rows.join(
                    lookup_df, expr(f"{feature} = _category"), "left"
                ).drop("_category")
            return rows
        dtype = self._table.schema["value"].dataType.simpleString()
        lookup_exprs = {
            column: map_lookup(
                feature,
                {r.category: r.value for r in self._few if r.feature == feature},
                dtype,
            )
            for feature, column in output_columns.items()
        }
        return with_columns(rows, **lookup_exprs)
