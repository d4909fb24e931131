"""Exact Spearman correlations, ranking each pair over the rows where both values are non-null.

Ranks are computed from value counts rather than individual rows, and are centred on zero. The
correlation then reduces to sums of products, which are exactly zero for a constant variable.
"""

import math
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame

from escale.functions.literals import array
from escale.operators.frames import aggregate, unpivot, with_columns
from escale.operators.ordering import Ordered
from escale.schema import CLASSES
from escale.session import run_concurrently
from escale.sources.tables import literal_table
from escale.sources.workspace import checkpoint, store

# Maximum number of values per variable that are treated as frequent and broadcast.
_MAX_FREQUENT_VALUES = 2_000


def _centred_rank(n_before: str, n_tied: str, n_total: str) -> str:
    """Build SQL for the average rank of `n_tied` equal values, minus the mean of all ranks."""
    return f"({n_before} + ({n_tied} - ({n_total})) / 2)"


def spearman_with_class(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Correlate each feature with `classe` and rank by descending absolute correlation.

    There are only three classes, so per-class counts for each feature value are sufficient.
    """
    unpivoted_df = unpivot(
        df, {f: f"double({f})" for f in features}, ("feature", "value"), ["classe"]
    )
    count_columns = [f"n_{k}" for k in CLASSES]
    counts_df = aggregate(
        unpivoted_df,
        ["feature", "value"],
        n="count(value)",
        **{
            n: f"count_if(value IS NOT NULL AND classe = {k})"
            for k, n in enumerate(count_columns)
        },
    )
    totals_df = Ordered(counts_df, ["value"], within=["feature"]).with_running_totals(
        "n", *count_columns
    )

    value_rank = _centred_rank("n_before", "n", "n_total")
    class_ranks = {
        n: _centred_rank(
            " + ".join(["0", *(f"{lower}_total" for lower in count_columns[:k])]),
            f"{n}_total",
            "n_total",
        )
        for k, n in enumerate(count_columns)
    }
    class_sum = " + ".join(f"{n} * {rank}" for n, rank in class_ranks.items())
    class_squares = " + ".join(
        f"{n} * pow({rank}, 2)" for n, rank in class_ranks.items()
    )
    product_sum = f"sum({value_rank} * ({class_sum}))"
    value_squares = f"sum(n * pow({value_rank}, 2))"
    correlations_df = aggregate(
        totals_df,
        ["feature"],
        n_pairs="sum(n)",
        rho=f"try_divide({product_sum}, sqrt({value_squares} * sum({class_squares})))",
    )
    feature_names_df = literal_table(
        df.sparkSession, ({"feature": name} for name in features), "feature string"
    )
    result_df = feature_names_df.join(correlations_df, "feature", "left").fillna(
        {"n_pairs": 0}
    )
    # The unpartitioned window is safe because there is only one row per feature.
    return with_columns(
        result_df, rang="row_number() OVER (ORDER BY abs(rho) DESC NULLS LAST, feature)"
    )


def spearman_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation for every ordered pair of the given columns."""
    indices = range(len(variables))
    numeric_df = df.selectExpr(
        *(f"double({variables[i]}) AS value_{i}" for i in indices)
    )
    values_df = checkpoint(
        with_columns(numeric_df, row_id="monotonically_increasing_id()")
    )
    # For each variable and value, `n_<j>` counts the rows where variable j is also non-null.
    unpivoted_df = values_df.selectExpr(
        "*", f"posexplode({array(numeric_df.columns)}) AS (variable, value)"
    )
    counts = {f"n_{j}": f"count(value_{j})" for j in indices}
    value_counts_df = aggregate(
        unpivoted_df.filter("value IS NOT NULL"), ["variable", "value"], **counts
    )
    ordered_counts = Ordered(value_counts_df, ["value"], within=["variable"])

    # The sum of squared ranks depends only on the sizes of the tie groups.
    stats_df = aggregate(
        ordered_counts.rows,
        ["variable"],
        n_pairs=array(f"sum({n})" for n in counts),
        squares=array(f"(pow(sum({n}), 3) - sum(pow({n}, 3))) / 12" for n in counts),
    )
    ranks_df = ordered_counts.with_running_totals(*counts).selectExpr(
        "variable",
        "value",
        f"{array(f'{n} * {_MAX_FREQUENT_VALUES} >= {n}_total' for n in counts)}[variable] AS frequent",
        f"{array(_centred_rank(f'{n}_before', n, f'{n}_total') for n in counts)} AS ranks",
    )
    stats_rows, product_sums = run_concurrently(
        df.sparkSession,
        stats_df.collect,
        lambda: _sum_rank_products(values_df, ranks_df),
    )
    stats = {row.variable: row for row in stats_rows}

    def correlate_pair(a: int, b: int) -> dict:
        if a not in stats or b not in stats:
            return {"n_pairs": 0}
        denominator = math.sqrt(stats[a].squares[b] * stats[b].squares[a])
        numerator = denominator if a == b else product_sums[min(a, b), max(a, b)]
        return {
            "n_pairs": stats[a].n_pairs[b],
            "rho": numerator / denominator if denominator else None,
        }

    matrix = (
        {"feature_a": variables[a], "feature_b": variables[b], **correlate_pair(a, b)}
        for a, b in product(indices, indices)
    )
    schema = "feature_a string, feature_b string, n_pairs bigint, rho double"
    return literal_table(df.sparkSession, matrix, schema)


def _sum_rank_products(
    values_df: DataFrame, ranks_df: DataFrame
) -> dict[tuple[int, int], float]:
    """Join non-null values to their ranks, regroup by row, and sum the rank products per pair."""
    indices = range(len(values_df.columns) - 1)
    join_keys = ["variable", "value"]
    unpivoted_df = values_df.selectExpr(
        "row_id",
        f"posexplode({array(f'value_{i}' for i in indices)}) AS (variable, value)",
    ).filter("value IS NOT NULL")
    # Broadcast the few frequent values of each variable to keep hot keys out of the shuffle join.
    ranks_df = store(ranks_df)
    frequent_df, rare_df = (
        ranks_df.filter(f"frequent = {is_frequent}").drop("frequent")
        for is_frequent in (True, False)
    )
    joined_df = unpivoted_df.join(frequent_df.hint("broadcast"), join_keys, "left")
    rare_matches_df = (
        joined_df.filter("ranks IS NULL").drop("ranks").join(rare_df, join_keys)
    )
    row_ranks_df = aggregate(
        joined_df.filter("ranks IS NOT NULL").unionByName(rare_matches_df),
        ["row_id"],
        **{
            f"ranks_{i}": f"first(ranks) FILTER (WHERE variable = {i})" for i in indices
        },
    )
    # Null values have no ranks, so their products are null and are excluded from the sums.
    pairs = list(combinations(indices, 2))
    sums_df = aggregate(
        row_ranks_df,
        sums=array(f"sum(ranks_{i}[{j}] * ranks_{j}[{i}])" for i, j in pairs),
    )
    return dict(zip(pairs, sums_df.first().sums))
