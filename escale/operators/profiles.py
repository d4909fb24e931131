"""Statistical profiles of a training set, used as a baseline for later inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from escale.functions.literals import array, literal, nested_literal, record
from escale.operators.frames import aggregate, unpivot, with_columns
from escale.operators.quantiles import SortedColumns
from escale.sources.workspace import checkpoint

_QUARTILES = ("quartiles[0] AS p25", "quartiles[1] AS median", "quartiles[2] AS p75")


def stddev_pop_expr(column: str) -> str:
    """Build a population standard deviation aggregate that is exactly 0 for a constant column."""
    return f"if(min({column}) = max({column}), 0D, stddev_pop({column}))"


def moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, stddev, min and max of each numeric feature that is not all null."""
    stats_expr = array(
        record(
            feature=literal(name),
            n_values=f"count({name})",
            mean=f"avg({name})",
            std=stddev_pop_expr(name),
            min_value=f"double(min({name}))",
            max_value=f"double(max({name}))",
        )
        for name in features
    )
    return (
        aggregate(df, described=stats_expr)
        .selectExpr("inline(described)")
        .filter("n_values > 0")
    )


def numeric_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the moments and exact quartiles of each numeric feature that is not all null."""
    numeric_df = checkpoint(df.selectExpr(*features))
    quartiles = SortedColumns(numeric_df, features).quantiles((0.25, 0.5, 0.75))
    quartiles_expr = (
        f"{nested_literal(quartiles, 'map<string, array<double>>')}[feature]"
    )
    return with_columns(
        moments(numeric_df, features), quartiles=quartiles_expr
    ).selectExpr(
        "feature", "n_values", "mean", "std", "min_value", *_QUARTILES, "max_value"
    )


def approximate_numeric_profile(
    df: DataFrame, features: Sequence[str], by: str
) -> DataFrame:
    """Estimate quartiles overall and per `by` value using mergeable sketches (0.1% rank error)."""
    exploded_df = df.selectExpr(
        f"explode(array('global', '{by}=' || {by})) AS groupe", *features
    )
    stats_expr = array(
        record(
            feature=literal(name),
            n_values=f"count({name})",
            min_value=f"min({name})",
            quartiles=f"approx_percentile({name}, array(0.25D, 0.5D, 0.75D), 1000)",
            max_value=f"max({name})",
        )
        for name in features
    )
    return (
        aggregate(
            exploded_df.filter("groupe IS NOT NULL"), ["groupe"], sketched=stats_expr
        )
        .selectExpr("groupe", "inline(sketched)")
        .filter("n_values > 0")
        .selectExpr(
            "groupe", "feature", "n_values", "min_value", *_QUARTILES, "max_value"
        )
    )


def unpivot_categories(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string features into (`feature`, `category`) rows, dropping null categories."""
    unpivoted_df = unpivot(
        df, {name: name for name in features}, ("feature", "category"), keep
    )
    return unpivoted_df.filter("category IS NOT NULL")


def category_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n_rows`) per feature and category within each `by` group."""
    unpivoted_df = unpivot_categories(df, features, keep=by)
    return aggregate(unpivoted_df, [*by, "feature", "category"], n_rows="count(*)")


def with_shares(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each feature's total count (`n_values`) and each category's `share` of that total.

    The totals are joined back because a window would put all categories of a feature in one task.
    """
    join_keys = [*by, "feature"]
    # Spark infers this filter on only one side of the join; applying it to both enables scan reuse.
    non_null_df = counts_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    )
    totals_df = aggregate(non_null_df, join_keys, n_values="sum(n_rows)")
    # Ungrouped totals have one row per feature, so broadcast them. Otherwise Spark decides by size.
    joined_df = non_null_df.join(
        totals_df if by else totals_df.hint("broadcast"), join_keys, "left"
    )
    return with_columns(joined_df, share="n_rows / n_values")


def categorical_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count and relative frequency of every category of each feature."""
    return with_shares(category_counts(df, features))
