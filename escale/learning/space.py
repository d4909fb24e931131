"""Feature space for trip segmentation: standardised numerics, outliers kept, one-hot categories."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from escale.learning.points import FeatureLayout
from escale.learning.preparation import Preparation
from escale.operators.features import PRE_TRIP, FeatureSet
from escale.operators.frames import aggregate, collect_bounded, with_columns
from escale.sources.workspace import checkpoint

# Unlike for classification, flags are standardised like any other numeric feature.
_COORDINATE_FEATURES = FeatureSet(
    continuous=PRE_TRIP.numeric, flags=(), text=PRE_TRIP.text
)


class FeatureSpace:
    """Trips represented as vectors of their pre-trip features."""

    def __init__(self, trips: DataFrame):
        self._trips = checkpoint(trips)
        self.n_trips = self._trips.count()
        if not self.n_trips:
            raise ValueError("there are no rows to learn from")
        self.preparation = Preparation.fit(
            self._trips, _COORDINATE_FEATURES, fence=None
        )
        self.layout = self.preparation.layout

    @cached_property
    def prepared(self) -> DataFrame:
        """The preprocessed features of every trip, with its raw columns in the `trip` struct."""
        return self.preparation.apply(
            self._trips.selectExpr("struct(*) AS trip", *PRE_TRIP.names)
        )

    @cached_property
    def points(self) -> DataFrame:
        """Deduplicated points with a trip count (`weight`) and a stable sampling key (`draw`)."""
        raw_feature_cols = ", ".join(f"trip.{name}" for name in PRE_TRIP.names)
        return checkpoint(
            aggregate(
                self.prepared,
                self.layout.columns,
                weight="count(*)",
                draw=f"min(xxhash64({raw_feature_cols}))",
            )
        )


def squared_norm(layout: FeatureLayout) -> str:
    """Build the SQL expression for the squared L2 norm of a point's numeric features."""
    return f"({' + '.join(['0D', *(f'{name} * {name}' for name in layout.numeric)])})"


def sample_points(
    points_df: DataFrame, probability_expr: str, salt: str, expected_size: int
) -> pa.Table:
    """Collect a sample using per-point probabilities; its rows and order are deterministic."""
    uniform_expr = f"shiftrightunsigned(xxhash64(draw, {salt}), 11) / pow(2, 53)"
    sampled_df = with_columns(
        points_df, chance=f"least({probability_expr}, 1D)"
    ).filter(f"{uniform_expr} < chance")
    return collect_bounded(sampled_df, 2 * expected_size, "sampled points").sort_by(
        "draw"
    )
