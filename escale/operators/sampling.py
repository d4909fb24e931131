"""Reproducible stratified splits, folds and oversampling with exact class quotas.

Every row gets a random key (`draw`), a uniform 64-bit hash of the seed and the row's content, so
assignments are independent of row order and file layout. Each class is divided into splits of exact
sizes by finding the keys at the split boundaries; the rows themselves are never sorted.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from escale.functions.literals import array, literal, record
from escale.operators.frames import (
    aggregate,
    collect_bounded,
    repeat_rows,
    with_columns,
)
from escale.schema import SEED

MAX_CLASSES = 100
_LEAST_DRAW, _DRAW_RANGE = -(2**63), 2**64 - 1


def with_random_keys(
    df: DataFrame,
    seed: int = SEED,
    keep: Sequence[str] | None = None,
    derived: Sequence[str] = (),
) -> DataFrame:
    """Add a deterministic random key, `draw`; duplicates are numbered so each gets its own key.

    All columns except `derived` are hashed, but only those in `keep` are shuffled and returned.
    Rows that differ only in derived columns get the same set of keys as that many exact duplicates.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in df.columns if name not in derived
    )
    hashed_df = df.selectExpr(
        *(keep or df.columns), f"xxhash64({seed}L, {hash_inputs}) AS _content"
    )
    offset = f"sum(_n) OVER (PARTITION BY _content ORDER BY {', '.join(derived)}) - _n"
    counts_df = with_columns(
        aggregate(hashed_df, hashed_df.columns, _n="count(*)"),
        _earlier=offset if derived else "0L",
    )
    return repeat_rows(counts_df, "_n", number="_copy").selectExpr(
        "* EXCEPT (_content, _n, _earlier, _copy)",
        "xxhash64(_content, _earlier + _copy) AS draw",
    )


def class_sizes(df: DataFrame, label_col: str = "classe") -> dict[int, int]:
    """Return the row count of each observed class, sorted by class."""
    counts_df = aggregate(df, [f"{label_col} AS label"], n="count(*)")
    count_rows = collect_bounded(counts_df, MAX_CLASSES, "classes").to_pylist()
    return dict(sorted((row["label"], row["n"]) for row in count_rows))


def balanced_class_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Compute row weights that give every class the same total weight and sum to the row count."""
    return {k: sum(sizes.values()) / (len(sizes) * size) for k, size in sizes.items()}


def class_lookup_expr(values: Mapping[int, float], label_col: str = "classe") -> str:
    """Build an expression that maps each row's class to its entry in `values`."""
    branches = " ".join(
        f"WHEN {k} THEN {literal(value)}" for k, value in values.items()
    )
    return f"CASE {label_col} {branches} END" if values else "NULL"


def allocate_test_counts(
    sizes: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate `ceil(test_fraction * n)` test rows to classes by the largest remainder method."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    total = sum(sizes.values())
    n_test = math.ceil(total * Fraction(str(test_fraction)))
    quotas = {k: size * n_test // total for k, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda k: (-(sizes[k] * n_test % total), k))
    for k in by_remainder[: n_test - sum(quotas.values())]:
        quotas[k] += 1
    return quotas


def with_stratified_split(keyed_df: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Mark each row 'train' or 'test' in `jeu`, stratified with exact class quotas."""
    sizes = class_sizes(keyed_df)
    split_sizes = {
        k: [quota, sizes[k] - quota]
        for k, quota in allocate_test_counts(sizes, test_fraction).items()
    }
    return with_columns(
        keyed_df,
        jeu=f"if({_split_index_expr(keyed_df, 'split', split_sizes)} = 0, 'test', 'train')",
    )


def with_stratified_folds(keyed_df: DataFrame, n_folds: int = 3) -> DataFrame:
    """Assign each row a `fold`; fold sizes differ by at most one, within each class and overall."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    fold_sizes, offset = {}, 0
    for k, size in class_sizes(keyed_df).items():
        # Continue the round-robin allocation from the fold where the previous class stopped.
        fold_sizes[k] = [
            len(range((fold - offset) % n_folds, size, n_folds))
            for fold in range(n_folds)
        ]
        offset += size
    return with_columns(keyed_df, fold=_split_index_expr(keyed_df, "fold", fold_sizes))


def with_rebalancing(keyed_df: DataFrame) -> DataFrame:
    """Add each row's `class_weight` and the `copies` needed to match the majority class size."""
    sizes = class_sizes(keyed_df)
    max_size = max(sizes.values(), default=0)
    split_sizes = {
        k: [size - max_size % size, max_size % size] for k, size in sizes.items()
    }
    base_copies = class_lookup_expr({k: max_size // size for k, size in sizes.items()})
    return with_columns(
        keyed_df,
        class_weight=f"double({class_lookup_expr(balanced_class_weights(sizes))})",
        copies=f"int({base_copies} + {_split_index_expr(keyed_df, 'copies', split_sizes)})",
    )


def oversample(rebalanced_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    return repeat_rows(rebalanced_df, "copies", number="copy").drop(
        "class_weight", "copies", "draw"
    )


def _split_index_expr(
    keyed_df: DataFrame, salt: str, split_sizes: Mapping[int, Sequence[int]]
) -> str:
    """Build an expression for each row's zero-based split index from exact per-class sizes."""
    # Rehash with a different salt per use so training folds are independent of the train/test split.
    key_expr = f"xxhash64(draw, {literal(salt)})"
    cuts = [
        (k, rows_before, sum(sizes))
        for k, sizes in split_sizes.items()
        for rows_before in accumulate(sizes[:-1])
        if rows_before < sum(sizes)
    ]
    if not cuts:
        return "0"
    indicators = (
        f"int(classe = {cuts[boundary.cut][0]} AND {key_expr} >= {boundary.draw}L)"
        for boundary in _find_split_boundaries(keyed_df, key_expr, cuts).collect()
    )
    return f"({' + '.join(indicators)})"


def _find_split_boundaries(
    keyed_df: DataFrame, key_expr: str, cuts: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Find the key of the first row after each cut point (class, preceding rows, class size).

    Among m uniform keys, the key of a given rank lies within 5 / sqrt(m) of its expected quantile,
    except with probability at most 2 exp(-50) (Dvoretzky-Kiefer-Wolfowitz inequality). Keys outside
    that band are clamped to its bounds and only counted, leaving about 10 sqrt(m) keys to sort.
    """

    def quantile_to_key(quantile: float) -> str:
        return f"{_LEAST_DRAW + int(_DRAW_RANGE * Fraction(min(max(quantile, 0), 1)))}L"

    bands = array(
        record(
            cut=str(cut_index),
            cut_class=str(k),
            rows_before=f"{rows_before}L",
            low=quantile_to_key(rows_before / size - 5 / math.sqrt(size)),
            high=quantile_to_key((rows_before + 1) / size + 5 / math.sqrt(size)),
        )
        for cut_index, (k, rows_before, size) in enumerate(cuts)
    )
    counts_df = aggregate(
        keyed_df.selectExpr("classe", "draw", f"inline({bands})").filter(
            "classe = cut_class"
        ),
        ["cut", "rows_before", f"greatest(low, least(high, {key_expr})) AS draw"],
        n="count(*)",
    )
    cumulative_df = with_columns(
        counts_df, rows_up_to="sum(n) OVER (PARTITION BY cut ORDER BY draw)"
    )
    return aggregate(
        cumulative_df.filter("rows_up_to > rows_before"), ["cut"], draw="min(draw)"
    )
