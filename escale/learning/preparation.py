"""Imputation, outlier replacement, scaling and category encoding, fitted on training data only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from escale.functions.literals import literal, literals, record
from escale.learning.points import FeatureLayout
from escale.operators.features import FeatureSet
from escale.operators.frames import aggregate, with_columns_evaluated_once, with_columns
from escale.operators.lookups import CategoryLookup, collect_if_small
from escale.operators.ordering import Ordered
from escale.operators.profiles import category_counts, stddev_pop_expr
from escale.operators.quantiles import (
    SortedColumns,
    interpolate_quantile,
    quantile_positions,
)
from escale.operators.scoring import standardize_expr
from escale.session import run_concurrently
from escale.sources.documents import read_document, write_document
from escale.sources.tables import literal_table
from escale.sources.workspace import checkpoint

IQR_MULTIPLIER = 1.5
_SLOTS_SCHEMA = "feature string, category string, slot int"


def _outlier_bounds(
    df: DataFrame, features: Sequence[str], fence: float | None
) -> dict[str, dict]:
    """Compute each feature's median, then its quartiles and outlier bounds after imputation."""
    sorted_columns = SortedColumns(df, features)
    n_rows = sorted_columns.n_rows

    def to_original_position(n_non_null: int, position: int) -> int | None:
        # Median-imputed values form a contiguous block in the middle of the sorted column.
        if position < n_non_null // 2:
            return position
        return (
            position - (n_rows - n_non_null)
            if position - (n_rows - n_non_null) >= n_non_null // 2
            else None
        )

    def get_required_positions(n_non_null: int) -> set[int]:
        quartile_positions = {
            to_original_position(n_non_null, pos)
            for pos in quantile_positions(n_rows, (0.25, 0.75))
        }
        return quantile_positions(n_non_null, [0.5]) | (quartile_positions - {None})

    def compute_bounds(n_non_null: int, values: Mapping[int, float]) -> dict:
        median = interpolate_quantile(values.get, n_non_null, 0.5)
        q1, q3 = (
            interpolate_quantile(
                lambda pos: values.get(to_original_position(n_non_null, pos), median),
                n_rows,
                quantile,
            )
            for quantile in (0.25, 0.75)
        )
        margin = math.inf if fence is None else fence * (q3 - q1)
        return dict(
            fill_value=median,
            q1=q1,
            q3=q3,
            lower_bound=q1 - margin,
            upper_bound=q3 + margin,
        )

    order_stats = sorted_columns.values_at(
        (name, pos)
        for name, n_non_null in sorted_columns.sizes.items()
        for pos in get_required_positions(n_non_null)
    )
    return {
        name: compute_bounds(n_non_null, order_stats[name])
        for name, n_non_null in sorted_columns.sizes.items()
    }


def fit_scalers(
    df: DataFrame, features: Sequence[str], fence: float | None = IQR_MULTIPLIER
) -> dict[str, dict]:
    """Fit imputation, outlier replacement and scaling for each continuous feature with values.

    Nulls are imputed with the median. Values more than `fence` interquartile ranges outside the
    quartiles of the imputed column are also replaced with the median, unless `fence` is None. The
    mean and standard deviation are computed on the result.
    """
    bounds = _outlier_bounds(df, features, fence)
    agg_exprs = {}
    for name, feature_bounds in bounds.items():
        lower = literal(feature_bounds["lower_bound"])
        upper = literal(feature_bounds["upper_bound"])
        in_bounds = f"{name} >= {lower} AND {name} <= {upper}"
        cleaned_expr = (
            f"if({in_bounds}, {name}, {literal(feature_bounds['fill_value'])})"
        )
        agg_exprs[name] = record(
            n_filled=f"count_if({name} IS NULL)",
            n_replaced=f"count_if(NOT ({in_bounds}))",
            center=f"avg({cleaned_expr})",
            spread=stddev_pop_expr(cleaned_expr),
        )
    stats = (
        aggregate(df, **agg_exprs).first().asDict(recursive=True) if agg_exprs else {}
    )
    return {
        name: bounds[name] | feature_stats | {"spread": feature_stats["spread"] or 1.0}
        for name, feature_stats in stats.items()
    }


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing that converts trips to feature vectors.

    Features that were all null in training are excluded from the layout. `slots` assigns an index
    to each (feature, category) pair; it is a DataFrame, so cardinality is not limited.
    """

    features: FeatureSet
    scalers: Mapping[str, Mapping[str, float]]
    commonest: Mapping[str, float | str]
    n_categories: Mapping[str, int]
    slots: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, features: FeatureSet, fence: float | None = IQR_MULTIPLIER
    ) -> "Preparation":
        """Fit the preprocessing on `df` only. The input is scanned several times."""
        scalers, flag_modes, (text_stats, slots_df) = run_concurrently(
            df.sparkSession,
            lambda: fit_scalers(df, features.continuous, fence),
            lambda: _flag_modes(df, features.flags),
            lambda: _fit_categories(df, features.text),
        )
        modes = flag_modes | {row.feature: row.commonest for row in text_stats}
        return cls(
            features,
            scalers,
            modes,
            {row.feature: row.size for row in text_stats},
            slots_df,
        )

    def restricted_to(self, features: FeatureSet) -> "Preparation":
        """Return a copy for a feature subset; text features must be a prefix for slots to match."""
        text_prefix = self.features.text[: len(features.text)]
        if features.text != text_prefix or not set(features.names) <= set(
            self.features.names
        ):
            raise ValueError("these features were not prepared in this order")
        return replace(self, features=features)

    @property
    def layout(self) -> FeatureLayout:
        """The layout of the feature vectors produced by `apply`."""
        return FeatureLayout(
            tuple(name for name in self.features.continuous if name in self.scalers),
            tuple(name for name in self.features.flags if name in self.commonest),
            {f"{name}_slot": self.n_categories[name] for name in self._known_text},
        )

    @property
    def _known_text(self) -> list[str]:
        return [name for name in self.features.text if name in self.commonest]

    @cached_property
    def _slot_lookup(self) -> CategoryLookup:
        return CategoryLookup(self.slots.withColumnRenamed("slot", "value"))

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute and scale the feature columns and add `<feature>_slot` for each text feature.

        Missing features are treated as null, unseen categories get no slot, other columns are kept.
        """
        feature_exprs = {}
        for name in self.features.names:
            sql_type = "string" if name in self.features.text else "double"
            value_expr = f"{sql_type}({name if name in df.columns else 'NULL'})"
            if name in self.scalers:
                scaler_params = {
                    key: literal(value) for key, value in self.scalers[name].items()
                }
                feature_exprs[name] = standardize_expr(value_expr, scaler_params)
            elif name in self.features.continuous:
                feature_exprs[name] = "double(NULL)"
            else:
                feature_exprs[name] = (
                    f"coalesce({value_expr}, {literal(self.commonest.get(name))})"
                )
        slot_cols = {name: f"{name}_slot" for name in self._known_text}
        scaled_df = with_columns_evaluated_once(
            with_columns(df, **feature_exprs), *self.layout.continuous
        )
        return with_columns_evaluated_once(
            self._slot_lookup.attach(scaled_df, slot_cols), *slot_cols.values()
        )

    def save(self, folder: str) -> None:
        """Save all the state required by `load` to a new folder."""
        self.slots.write.parquet(f"{folder}/slots")
        document = {
            "features": asdict(self.features),
            "scalers": self.scalers,
            "commonest": self.commonest,
            "n_categories": self.n_categories,
        }
        write_document(self.slots.sparkSession, f"{folder}/preparation.json", document)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        """Load saved preprocessing state; the training data is not needed."""
        document = read_document(spark, f"{folder}/preparation.json")
        features = FeatureSet(
            **{
                feature_type: tuple(names)
                for feature_type, names in document.pop("features").items()
            }
        )
        return cls(
            features,
            **document,
            slots=spark.read.schema(_SLOTS_SCHEMA).parquet(f"{folder}/slots"),
        )


def _flag_modes(df: DataFrame, flags: Sequence[str]) -> dict[str, float]:
    """Return the mode of each 0/1 flag, skipping all-null flags. Ties resolve to 0."""
    if not flags:
        return {}
    count_diffs_df = aggregate(
        df, **{name: f"sum(int({name} = 1) - int({name} = 0))" for name in flags}
    )
    return {
        name: float(diff > 0)
        for name, diff in count_diffs_df.first().asDict().items()
        if diff is not None
    }


def _fit_categories(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[Row], DataFrame]:
    """Return each text feature's mode and cardinality, and the category-to-slot lookup table."""
    spark = df.sparkSession
    if not features:
        return [], literal_table(spark, [], _SLOTS_SCHEMA)
    counts_df = checkpoint(category_counts(df, features))
    stats_df = aggregate(
        counts_df,
        ["feature"],
        commonest="min(struct(-n_rows, category)).category",
        size="count(*)",
    )
    feature_index_expr = (
        f"array_position(array({literals(features)}), feature) AS place"
    )
    terms_df = counts_df.selectExpr(feature_index_expr, "feature", "category")
    collected_terms = collect_if_small(terms_df)
    if collected_terms is None:
        ranked_df = Ordered(terms_df, ["place", "category"]).with_position()
        slots_df = checkpoint(
            ranked_df.selectExpr("feature", "category", "int(rang - 1) AS slot")
        )
    else:
        slot_rows = (
            term.asDict() | {"slot": slot}
            for slot, term in enumerate(sorted(collected_terms))
        )
        slots_df = literal_table(spark, slot_rows, _SLOTS_SCHEMA)
    return stats_df.collect(), slots_df
