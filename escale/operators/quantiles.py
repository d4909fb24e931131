"""Exact, linearly interpolated quantiles for columns of any cardinality.

Spark's `percentile` collects every distinct value in one task, and a sort would shuffle them all.
Instead, a histogram locates the bin containing a target position, and the next pass refines only
that bin. Only per-bin aggregates are shuffled, and a trillion rows take about four passes.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from escale.functions.literals import literal
from escale.operators.frames import aggregate, unpivot

# Bins with at most this many rows are split by distinct value; larger ones are split into sub-bins.
MAX_LISTED_ROWS = 30_000
_REFINEMENT_BINS = 4096
_BINS_PER_DOUBLING = 32


class _Bin(NamedTuple):
    """A histogram bin of `n` values in [`least`, `greatest`], preceded by `n_before` values."""

    column: str
    least: float
    greatest: float
    n_before: int
    n: int

    def finer(self) -> str:
        """Build the `CASE` branch that maps each value in this bin to its sub-bin's lower bound."""
        column = self.column
        lower = literal(self.least)
        upper = literal(self.greatest)
        width = f"({upper} - {lower})"
        fraction = f"floor(({column} - {lower}) / {width} * {_REFINEMENT_BINS}) / {_REFINEMENT_BINS}"
        quantized = f"least({lower} + {fraction} * {width}, {upper})"
        bin_start = column if self.n <= MAX_LISTED_ROWS else quantized
        return f"WHEN {column} >= {lower} AND {column} <= {upper} THEN {bin_start}"


def interpolate_quantile(
    value_at: Callable[[int], float], size: int, share: float
) -> float:
    """Interpolate a quantile of `size` sorted values; `value_at` takes a zero-based position."""
    position = share * (size - 1)
    low = value_at(math.floor(position))
    high = value_at(math.ceil(position))
    return low + (high - low) * (position % 1)


def quantile_positions(size: int, probabilities: Iterable[float]) -> set[int]:
    """Return the positions that `interpolate_quantile` needs for the given probabilities."""
    return {
        round_fn(p * (size - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }


class SortedColumns:
    """Order statistics of numeric columns, ignoring nulls. The input is scanned several times."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows = rows
        # Log-scale bins cover all doubles, so the value range need not be known in advance.
        log_bin = "sign({0}) * floor({1} * (log2(abs({0})) + 1100))"
        # Nulls go in the zero bin, where they count towards `n_rows` but not the value count `n`.
        self._coarse = self._histograms(
            {
                name: f"coalesce({log_bin.format(name, _BINS_PER_DOUBLING)}, 0)"
                for name in columns
            }
        )
        self.n_rows = int(self._coarse[columns[0]].n_rows.sum())
        self.sizes = {
            name: int(bins.n.sum())
            for name, bins in self._coarse.items()
            if bins.n.any()
        }

    def values_at(
        self, targets: Iterable[tuple[str, int]]
    ) -> dict[str, dict[int, float]]:
        """Return the value at each (column, sorted position), as `{column: {position: value}}`."""
        bins = {
            (name, pos): _find_bin(name, self._coarse[name], 0, pos)
            for name, pos in targets
        }
        while unresolved := sorted(
            {bin_ for bin_ in bins.values() if bin_.least < bin_.greatest}
        ):
            by_column = groupby(unresolved, key=lambda bin_: bin_.column)
            refined = self._histograms(
                {
                    name: f"CASE {' '.join(map(_Bin.finer, group))} END"
                    for name, group in by_column
                }
            )
            for (name, pos), bin_ in bins.items():
                if bin_ in unresolved:
                    sub_bins = refined[name][refined[name].least >= bin_.least]
                    bins[name, pos] = _find_bin(name, sub_bins, bin_.n_before, pos)
        values: dict[str, dict[int, float]] = {name: {} for name in self.sizes}
        for (name, pos), bin_ in bins.items():
            values[name][pos] = bin_.least
        return values

    def quantiles(self, probabilities: Sequence[float]) -> dict[str, list[float]]:
        """Compute the quantiles of each column that is not all null."""
        sizes = self.sizes
        values = self.values_at(
            (name, pos)
            for name in sizes
            for pos in quantile_positions(sizes[name], probabilities)
        )
        return {
            name: [
                interpolate_quantile(values[name].get, sizes[name], p)
                for p in probabilities
            ]
            for name in sizes
        }

    def _histograms(self, bin_exprs: Mapping[str, str]) -> dict[str, pd.DataFrame]:
        """Compute a sorted histogram per column, with the count, min and max of every bin."""
        value_exprs = {
            name: f"double({name}), double({expr})" for name, expr in bin_exprs.items()
        }
        binned_df = unpivot(self._rows, value_exprs, ("name", "value", "bin")).where(
            "bin IS NOT NULL"
        )
        agg_exprs = {
            "n": "count(value)",
            "least": "min(value)",
            "greatest": "max(value)",
        }
        bins_df = aggregate(binned_df, ["name", "bin"], n_rows="count(*)", **agg_exprs)
        bins_pdf = bins_df.toArrow().to_pandas().sort_values("least")
        return {name: bins_pdf[bins_pdf["name"] == name] for name in bin_exprs}


def _find_bin(
    column: str, histogram: pd.DataFrame, n_before: int, position: int
) -> _Bin:
    cumulative_counts = n_before + np.cumsum(histogram.n.to_numpy())
    index = np.searchsorted(cumulative_counts, position, side="right")
    lower, upper, n = (
        histogram[name].iloc[index].item() for name in ("least", "greatest", "n")
    )
    return _Bin(column, lower, upper, int(cumulative_counts[index]) - n, n)


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute the quantiles of a column's non-null values; each is None if there are no values."""
    return (
        SortedColumns(rows, [column])
        .quantiles(probabilities)
        .get(column, [None] * len(probabilities))
    )
