"""Exact row numbers and running totals without shuffling a table or group into one partition.

Rows are range-partitioned into consecutive slices of the sort order. Each slice is numbered or
summed independently, then offset by the totals of the preceding slices. The group-level window only
sees those per-slice totals, so this scales to groups of any size.

Rows with equal sort keys go to the same task: aggregate ties first, or add a unique tiebreaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from escale.operators.frames import aggregate, join_key_aggregate, with_columns
from escale.sources.workspace import checkpoint

ROWS_PER_SLICE = 2**17


class Ordered:
    """Rows sorted by `order` within each group. The grouping columns `within` must be non-null."""

    def __init__(
        self, rows: DataFrame, order: Sequence[str | Column], within: Sequence[str] = ()
    ):
        sort_keys = [*within, *order]
        sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        # Range boundaries are sampled, so checkpoint the row IDs before use to keep them stable.
        indexed_df = checkpoint(
            with_columns(sorted_df, _place="monotonically_increasing_id()")
        )
        # `_place` holds the partition ID in its upper bits and a row counter in its lower bits.
        self._sliced = with_columns(indexed_df, _slice=f"_place DIV {ROWS_PER_SLICE}")
        self.rows = indexed_df.drop("_place")
        self._within = list(within)
        self._group = f"PARTITION BY {', '.join(within)}" if within else ""

    def with_position(self, name: str = "rang") -> DataFrame:
        """Add a one-based row number within each group."""
        slices_df = aggregate(
            self._sliced, self._slice_key, _size="count(*)", _start="min(_place)"
        )
        offsets_df = slices_df.selectExpr(
            *self._slice_key, f"{self._earlier('_size')} - _start AS _shift"
        )
        joined_df = join_key_aggregate(self._sliced, offsets_df, self._slice_key)
        return joined_df.selectExpr(
            *self.rows.columns, f"_place + _shift + 1 AS {name}"
        )

    def with_running_totals(self, *counts: str) -> DataFrame:
        """Add `<count>_before`, the sum over the group's preceding rows, and `<count>_total`."""
        slices_df = aggregate(
            self._sliced, self._slice_key, **{c: f"sum({c})" for c in counts}
        )
        offsets_df = slices_df.selectExpr(
            *self._slice_key,
            *(f"{self._earlier(c)} AS {c}_before" for c in counts),
            *(f"sum({c}) OVER ({self._group}) AS {c}_total" for c in counts),
        )
        running_window = (
            Window.partitionBy(*self._slice_key)
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_totals = {
            f"{c}_before": F.sum(c).over(running_window) + expr(f"{c}_before - {c}")
            for c in counts
        }
        # The join and the window share one shuffle.
        joined_df = self._sliced.join(
            offsets_df.hint("shuffle_hash"), self._slice_key, "left"
        )
        return joined_df.withColumns(running_totals).drop("_slice", "_place")

    @property
    def _slice_key(self) -> list[str]:
        return [*self._within, "_slice"]

    def _earlier(self, column: str) -> str:
        return f"sum({column}) OVER ({self._group} ORDER BY _slice) - {column}"
