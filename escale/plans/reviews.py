"""Text and sentiment analysis of customer trip reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from escale.functions.literals import literal
from escale.operators import cleaning, entities, pretrained, reviews, sentiment
from escale.operators.features import with_class
from escale.operators.frames import with_columns
from escale.operators.sentiment import SENTIMENT_COLUMNS
from escale.plans.history import clean_trips
from escale.sources.tables import read_for_parsing, read_table

__all__ = [
    "annotate_reviews",
    "distinct_review_sentiments",
    "review_keywords",
    "top_review_words_by_class",
    "harmonize_sentiment_labels",
    "sentiment_versus_satisfaction",
    "review_capitalised_names",
    "review_named_entities",
    "pretrained_review_sentiment",
]


def _read_reviews_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return with_class(clean_trips(spark, data_dir)), read_table(
        spark, data_dir, "review_lexicon"
    )


def annotate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens, content words, lemmas, keywords and sentiment for each clean trip's review."""
    return reviews.annotate(*_read_reviews_and_lexicon(spark, data_dir)).select(
        "trip_id",
        "tokens",
        "mots_utiles",
        "mots_propres",
        "mots_cles",
        *SENTIMENT_COLUMNS,
    )


def distinct_review_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reviews with their sentiment and keywords, sorted for display."""
    return reviews.label_distinct_reviews(*_read_reviews_and_lexicon(spark, data_dir))


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most distinctive keywords from each trip's review."""
    return reviews.extract_keywords(*_read_reviews_and_lexicon(spark, data_dir))


def top_review_words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent lemmas for each satisfaction class."""
    return reviews.top_lemmas(*_read_reviews_and_lexicon(spark, data_dir))


def harmonize_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise external sentiment analyser outputs to a signed score and three classes."""
    return sentiment.harmonize_sentiment(
        read_table(spark, data_dir, "sentiment_outputs")
    ).drop("score")


def sentiment_versus_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each external analyser and customer ratings."""
    labelled_df = with_class(clean_trips(spark, data_dir))
    return sentiment.compute_sentiment_agreement(
        labelled_df, harmonize_sentiment_labels(spark, data_dir)
    )


def _read_original_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean trips, with the original-case review text in a `review` column."""
    raw_df = with_columns(
        read_for_parsing(spark, data_dir, "trips"), review="retour_client"
    )
    clean_df = cleaning.clean(cleaning.normalize(raw_df))
    return with_columns(clean_df, review="if(retour_client = '', '', review)")


def review_capitalised_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mid-sentence capitalised names from each clean trip's review, without a model."""
    entities_col = entities.extract_capitalised_names("review", "destination")
    return _read_original_reviews(spark, data_dir).select(
        "trip_id", entities_col.alias("entites")
    )


def review_named_entities(
    spark: SparkSession, data_dir: str, spacy_model: str = "fr_core_news_sm"
) -> DataFrame:
    """Extract places, organisations and people from each review with an installed spaCy model."""
    entities_col = entities.extract_model_entities(
        "review", partial(entities.spacy_recogniser, spacy_model)
    )
    return _read_original_reviews(spark, data_dir).select(
        "trip_id", entities_col.alias("entites")
    )


def pretrained_review_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each clean trip's review sentiment with the pretrained ONNX classifier in `model_dir`.

    Without a model, every review is labelled neutral and `analysis_error` records the reason.
    """
    clean_df = clean_trips(spark, data_dir)
    if model_dir:
        scored_df = pretrained.with_model_sentiment(
            clean_df, pretrained.ship_onnx_model(spark, model_dir)
        )
    else:
        null_exprs = {"raw_label": "string(NULL)", "score": "double(NULL)"}
        scored_df = sentiment.harmonize_sentiment(
            with_columns(clean_df, **null_exprs, analysis_error="'no model given'")
        )
    return scored_df.selectExpr(
        "trip_id",
        *SENTIMENT_COLUMNS,
        f"string({literal(model_dir)}) AS analyser",
        "analysis_error",
    )
