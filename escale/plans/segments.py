"""Customer segmentation: clustering, evaluation and profiling."""

from pyspark.sql import DataFrame, SparkSession

from escale.functions.literals import literal
from escale.functions.text import group_name
from escale.learning.components import principal_axes
from escale.learning.kmeans import fit_segmentations, with_segments
from escale.learning.silhouette import segment_silhouettes
from escale.learning.space import FeatureSpace
from escale.operators.features import PRE_TRIP
from escale.operators.frames import aggregate, with_columns
from escale.operators.segments import cheapest_trips, describe_segments
from escale.plans.history import trip_features
from escale.schema import INPUTS, NUMERIC_OUTCOMES
from escale.session import run_concurrently
from escale.sources.documents import write_document
from escale.sources.tables import literal_table
from escale.sources.workspace import checkpoint, run_folder

__all__ = [
    "segment_trips",
    "segment_map",
    "segment_profiles",
    "segment_examples",
    "segment_silhouette_approx",
    "trip_principal_components",
]

SEGMENT_COUNTS = range(2, 7)


def _build_feature_space(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> FeatureSpace:
    return FeatureSpace(
        trip_features(spark, data_dir).select(*passthrough_columns, *PRE_TRIP.names)
    )


def _segment_by_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return with_columns(
        trip_features(spark, data_dir), segment_client=group_name(column)
    )


def _select_best_segmentation(
    space: FeatureSpace,
) -> tuple[DataFrame, dict[int, float]]:
    """Return the trips with `segments` assigned for the best k, and the silhouette score per k."""
    models = fit_segmentations(space, SEGMENT_COUNTS)
    if not models:
        raise ValueError("segmenting needs at least two different trips")
    clustered_df = checkpoint(
        with_segments(space.points, space.layout, list(models.values()))
    )
    weighted_mean_expr = "round(sum(n_trips * silhouette) / sum(n_trips), 6)"
    model_scores_df = aggregate(
        segment_silhouettes(clustered_df, space.layout),
        ["way"],
        silhouette=weighted_mean_expr,
    )
    silhouettes = {
        k: row.silhouette for k, row in zip(models, sorted(model_scores_df.collect()))
    }
    best_model = models[max(silhouettes, key=silhouettes.get)]
    return with_segments(space.prepared, space.layout, [best_model]), silhouettes


def segment_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster trips on their pre-trip features, choosing the k with the best silhouette score.

    `segments.json` contains the silhouette score for each k, plus a named profile and the three
    cheapest trips for each segment.
    """
    space = _build_feature_space(spark, data_dir, "trip_id", *NUMERIC_OUTCOMES)
    clustered_df, silhouettes = _select_best_segmentation(space)
    best_k = max(silhouettes, key=silhouettes.get)
    segmented_df = checkpoint(
        clustered_df.selectExpr("trip.*", "segments[0] AS segment_client")
    )
    profiles, examples = run_concurrently(
        spark,
        lambda: describe_segments(segmented_df).toArrow(),
        cheapest_trips(segmented_df).toArrow,
    )
    report = {
        "k_retenu": best_k,
        "silhouettes": [
            {"k": k, "silhouette": score} for k, score in silhouettes.items()
        ],
        "profiles": profiles.to_pylist(),
        "examples": examples.to_pylist(),
    }
    write_document(
        spark, f"{run_folder(spark, 'segments', output_dir)}/segments.json", report
    )
    return segmented_df.selectExpr(
        "trip_id",
        "segment_client",
        f"{best_k} AS k_retenu",
        f"{literal(silhouettes[best_k])} AS silhouette",
    )


def segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its cluster and first two principal components, for plotting."""
    space = _build_feature_space(spark, data_dir, "trip_id")
    clustered_df, silhouettes = _select_best_segmentation(space)
    pc1_expr, pc2_expr = principal_axes(space, 2)
    return clustered_df.selectExpr(
        *(f"trip.{name}" for name in ("trip_id", *INPUTS)),
        "segments[0] AS segment_client",
        f"{max(silhouettes, key=silhouettes.get)} AS k_retenu",
        f"{pc1_expr} AS axe_1",
        f"{pc2_expr} AS axe_2",
    )


def segment_profiles(
    spark: SparkSession, data_dir: str, by: str = "destination"
) -> DataFrame:
    """Profile and name the segments defined by a categorical column."""
    return describe_segments(_segment_by_column(spark, data_dir, by))


def segment_examples(
    spark: SparkSession, data_dir: str, by: str = "destination"
) -> DataFrame:
    """Return the three cheapest trips in each segment defined by a categorical column."""
    return cheapest_trips(_segment_by_column(spark, data_dir, by))


def segment_silhouette_approx(
    spark: SparkSession, data_dir: str, by: str = "client_type"
) -> DataFrame:
    """Approximate the silhouette score of each segment defined by a categorical input."""
    space = _build_feature_space(spark, data_dir)
    slot_column = f"{by}_slot"
    if slot_column not in space.layout.slots:
        raise ValueError(f"{by} is not a text input that has values")
    silhouettes_df = segment_silhouettes(
        with_columns(space.points, segments=f"array({slot_column})"), space.layout
    )
    labelled_df = silhouettes_df.join(
        space.preparation.slots.withColumnRenamed("slot", "segment"), "segment"
    )
    return labelled_df.selectExpr(
        "category AS segment_client", "n_trips AS nb_sejours", "silhouette"
    )


def trip_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each trip onto the first two principal components of the segmentation features."""
    space = _build_feature_space(spark, data_dir, "trip_id")
    pc1_expr, pc2_expr = principal_axes(space, 2)
    return space.prepared.selectExpr(
        "trip.trip_id", f"{pc1_expr} AS axe_1", f"{pc2_expr} AS axe_2"
    )
