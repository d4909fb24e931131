"""Measure feature drift between logged prediction inputs and a model's training profile.

The log is first aggregated to counts and sums. These are additive, so a stream can store them per
micro-batch. The `by` columns define the period at each step; if empty, the whole log is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from escale.functions.literals import array, literal, is_in, record
from escale.functions.numbers import level
from escale.operators.features import PRE_TRIP, with_pre_trip_features
from escale.operators.frames import aggregate, top_n_per_group, union_all, with_columns
from escale.operators.profiles import (
    categorical_profile,
    unpivot_categories,
    category_counts,
    moments,
    with_shares,
)
from escale.session import run_concurrently
from escale.sources.workspace import checkpoint

# Lower bounds of the warning and critical levels: mean shift in standard deviations for numeric
# features, and total variation distance for categorical features.
NUMERIC_THRESHOLDS = {"warning": 1.0, "critical": 2.0}
CATEGORICAL_THRESHOLDS = {"warning": 0.20, "critical": 0.35}


@dataclass(frozen=True)
class Profile:
    """Reference statistics of the training data.

    `moments` has one row per `feature`, with its `mean` and `std`. `shares` has one row per
    `feature` and `category`, with its `reference_share`, and may be of any size.
    """

    moments: DataFrame
    shares: DataFrame

    @property
    def features(self) -> DataFrame:
        """The moments of the pre-trip features, broadcast because there are at most 15 rows."""
        return self.moments.filter(is_in("feature", PRE_TRIP.names)).hint("broadcast")

    @classmethod
    def from_table(cls, profile_df: DataFrame) -> "Profile":
        """Load the `served_profile` schema: one row per feature, with a nested distribution."""
        return cls(
            profile_df.selectExpr(
                "feature", "coalesce(mean, 0D) AS mean", "coalesce(std, 0D) AS std"
            ),
            profile_df.selectExpr(
                "feature", "inline(distribution) AS (category, reference_share)"
            ),
        )

    @classmethod
    def from_parts(cls, numeric_df: DataFrame, categorical_df: DataFrame) -> "Profile":
        """Combine the results of `numeric_profile` and `categorical_profile`."""
        categorical_features_df = categorical_df.select("feature").distinct()
        return cls(
            union_all(
                [numeric_df.select("feature", "mean", "std"), categorical_features_df]
            ),
            categorical_df.selectExpr(
                "feature", "category", "share AS reference_share"
            ),
        )

    @classmethod
    def from_rows(cls, training_df: DataFrame) -> "Profile":
        """Compute a profile from a training set, skipping quartiles as drift does not use them."""
        features_df = checkpoint(training_df.select(*PRE_TRIP.names))
        numeric_df, categorical_df = run_concurrently(
            features_df.sparkSession,
            lambda: checkpoint(moments(features_df, PRE_TRIP.numeric)),
            lambda: checkpoint(categorical_profile(features_df, PRE_TRIP.text)),
        )
        return cls.from_parts(numeric_df, categorical_df)


def logged_features(log_df: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Return the pre-trip features of each logged input, along with `passthrough_exprs`."""
    return with_pre_trip_features(log_df.selectExpr(*passthrough_exprs, "input.*"))


def aggregate_numeric_features(
    features_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null count (`n_rows`) and sum (`total`) of each numeric feature."""
    stats_expr = array(
        record(
            feature=literal(name), n_rows=f"count({name})", total=f"sum(double({name}))"
        )
        for name in PRE_TRIP.numeric
    )
    period_stats_df = aggregate(features_df, by, tallies=stats_expr)
    return period_stats_df.selectExpr(*by, "inline(tallies)").filter("n_rows > 0")


def aggregate_categorical_features(
    features_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows (`n_rows`) per category of each categorical feature."""
    return category_counts(features_df, PRE_TRIP.text, by)


def score_numeric_drift(
    stats_df: DataFrame, profile: Profile, by: Sequence[str] = ()
) -> DataFrame:
    """Score each numeric feature by its absolute mean shift, in training standard deviations."""
    shifts_df = stats_df.join(profile.features, "feature").selectExpr(
        *by,
        "feature",
        "n_rows AS n_values",
        "mean AS reference_mean",
        "total / n_rows AS current_mean",
        "std AS reference_std",
        "if(std > 0, try_divide(abs(total / n_rows - mean), std), 0D) AS score",
    )
    return with_columns(shifts_df, level=level("score", **NUMERIC_THRESHOLDS))


def score_categorical_drift(
    counts_df: DataFrame, profile: Profile, by: Sequence[str] = ()
) -> DataFrame:
    """Score each categorical feature by total variation distance from its reference distribution."""
    joined_df = with_shares(counts_df, by).join(
        profile.shares, ["feature", "category"], "left"
    )
    current_df = aggregate(
        joined_df,
        [*by, "feature"],
        n_values="max(n_values)",
        difference="sum(abs(share - coalesce(reference_share, 0D)))",
        n_met="count(reference_share)",
        share_met="sum(coalesce(reference_share, 0D))",
    )
    # One row per profiled feature, including those with no reference categories.
    reference_df = aggregate(
        union_all([profile.moments.select("feature"), profile.shares]),
        ["feature"],
        n_listed="count(reference_share)",
        share_listed="sum(reference_share)",
    ).filter(is_in("feature", PRE_TRIP.text))
    # Categories missing from the log contribute their full reference share to the difference.
    missing_share = "if(n_met = n_listed, 0D, share_listed - share_met)"
    distances_df = current_df.join(
        reference_df.hint("broadcast"), "feature"
    ).selectExpr(
        *by, "feature", "n_values", f"(difference + {missing_share}) / 2 AS score"
    )
    return with_columns(distances_df, level=level("score", **CATEGORICAL_THRESHOLDS))


def scores_from_aggregates(
    numeric_df: DataFrame,
    categorical_df: DataFrame,
    profile: Profile,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_values`, `score` and `level` for every feature in both the profile and the log."""
    scores_df = union_all(
        [
            score_numeric_drift(numeric_df, profile, by),
            score_categorical_drift(categorical_df, profile, by),
        ]
    )
    return scores_df.select(*by, "feature", "n_values", "score", "level")


def scores_by_period(
    log_df: DataFrame, profile: Profile, period_column: str, period_expr: str
) -> DataFrame:
    """Compute drift scores for each value of `period_expr`, aliased as `period_column`."""
    features_df = logged_features(log_df, f"{period_expr} AS {period_column}")
    by = [period_column]
    return scores_from_aggregates(
        aggregate_numeric_features(features_df, by),
        aggregate_categorical_features(features_df, by),
        profile,
        by,
    )


def numeric_drift(log_df: DataFrame, profile: Profile) -> DataFrame:
    """Report the mean shifts over the whole log, rounded for display."""
    return score_numeric_drift(
        aggregate_numeric_features(logged_features(log_df)), profile
    ).selectExpr(
        "feature",
        *(
            f"bround({name}, 4) AS {name}"
            for name in ("reference_mean", "current_mean", "reference_std")
        ),
        "bround(score, 4) AS normalized_mean_shift",
        "level",
    )


def categorical_drift(
    counts_df: DataFrame, profile: Profile, max_categories: int = 5
) -> DataFrame:
    """Report rounded total variation distances, with the shares of the first categories by name."""
    examples_df = aggregate(
        top_n_per_group(counts_df, ["feature"], "category", max_categories),
        ["feature"],
        shown="sort_array(collect_list(struct(category, n_rows)))",
    )
    share_expr = record(
        category="seen.category", share="bround(seen.n_rows / n_values, 4)"
    )
    return (
        score_categorical_drift(counts_df, profile)
        .join(examples_df.hint("broadcast"), "feature")
        .selectExpr(
            "feature",
            "bround(score, 4) AS total_variation_distance",
            "level",
            f"transform(shown, seen -> {share_expr}) AS current_top_values",
        )
    )


def unknown_categories(counts_df: DataFrame, profile: Profile) -> DataFrame:
    """Return the logged categories that are missing from the profile, with their counts."""
    profiled_df = counts_df.join(profile.features, "feature", "left_semi")
    return profiled_df.join(profile.shares, ["feature", "category"], "left_anti")


def category_shifts(log_df: DataFrame, profile: Profile) -> DataFrame:
    """Return the share change and first-seen timestamp of every logged or profiled category."""
    unpivoted_df = unpivot_categories(
        logged_features(log_df, "timestamp_utc"), PRE_TRIP.text, ["timestamp_utc"]
    )
    counts_df = aggregate(
        unpivoted_df,
        ["feature", "category"],
        n_rows="count(*)",
        first_seen_utc="min(timestamp_utc)",
    )
    current_df = checkpoint(counts_df.join(profile.features, "feature", "left_semi"))
    reference_df = profile.shares.join(
        current_df.select("feature").distinct(), "feature", "left_semi"
    )
    current_share = "coalesce(share, 0D)"
    reference_share = "coalesce(reference_share, 0D)"
    return (
        with_shares(current_df)
        .join(reference_df, ["feature", "category"], "full")
        .selectExpr(
            "feature",
            "category",
            "coalesce(n_rows, 0L) AS n_current",
            f"{current_share} AS current_share",
            f"{reference_share} AS reference_share",
            f"{current_share} - {reference_share} AS share_change",
            "CASE WHEN n_rows IS NULL THEN 'gone' WHEN reference_share IS NULL THEN 'new' "
            "ELSE 'both' END AS presence",
            "first_seen_utc",
        )
    )
