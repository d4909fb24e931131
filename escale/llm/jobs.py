"""Jobs that run each operator on the corpus tables and return a report with one row per input."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from escale.llm import (
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    pseudonyms,
    quality_classifier,
    quality_rules,
    toxicity,
    warc,
)
from escale.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBpe
from escale.llm.corpus import read_table
from escale.llm.joins import materialize
from escale.sources.workspace import run_folder

__all__ = [
    "score_quality",
    "archive_pages",
    "scan_licenses",
    "check_quality_rules",
    "score_toxicity",
    "pseudonymize_documents",
    "link_near_duplicates",
    "find_contamination",
    "tokenize_documents",
    "deduplicate_lines",
]

SECRET_CONF = "spark.escale.pseudonyms.secret"

# Deterministic 25% holdout split, excluded from training so that models can be evaluated.
_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 4 <=> 2"


def score_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score each document's quality with a discriminant model trained on the labels.

    `predicted` is 1 when the score is at least `min_score`. Training excludes `held_out` documents.
    """
    docs = read_table(spark, data_dir, "documents")
    features = materialize(
        quality_classifier.with_statistics(docs).select("doc_id", "statistics")
    )
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_CONDITION}")
    model = quality_classifier.fit(features.join(labels, "doc_id"), "quality")
    return model.with_score(features).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {min_score}D) AS predicted",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as compressed WARC files and return the records read back from them.

    Each run creates a new folder. Each payload is stored once; duplicates become revisit records.
    """
    pages = read_table(spark, data_dir, "pages")
    manifest = warc.write_archives(
        pages, run_folder(spark, "archive_pages", output_dir)
    )
    return warc.read_archives(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def scan_licenses(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Label each document with the licences detected by name or by notice text."""
    return licenses.scan(read_table(spark, data_dir, "documents"), threshold=threshold)


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes after per-source boilerplate removal."""
    return quality_rules.apply_rules(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *quality_rules.MEASURES,
        "base_failed",
        "kept",
        "rejection",
        "bigint(size(removed_lines)) AS n_removed_lines",
    )


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.5,
    max_examples: int = 30_000,
) -> DataFrame:
    """Predict insult, contempt and overall toxicity (`score`) probabilities for each document.

    The classifier chain is trained on at most `max_examples` labelled documents that are not
    `held_out`. Labels are binary, so keywords assign the toxic examples to the two categories.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(
        f"toxic IN (0, 1) AND NOT {_HOLDOUT_CONDITION}"
    )
    examples = toxicity.sample_training_examples(
        docs, labels.select("doc_id", "toxic"), max_examples
    )
    model = toxicity.fit(
        toxicity.with_weak_categories(examples), [*toxicity.CATEGORY_KEYWORDS, "toxic"]
    )
    return model.with_probabilities(docs).selectExpr(
        "doc_id",
        f"p_toxic >= {min_score}D AS toxic",
        "p_toxic AS score",
        *(f"p_{category}" for category in toxicity.CATEGORY_KEYWORDS),
        f"{_HOLDOUT_CONDITION} AS held_out",
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with format-preserving pseudonyms.

    The key comes from the session's `spark.escale.pseudonyms.secret`. If unset, the job warns and
    falls back to a publicly known key. Use that only for testing: anyone can reverse its pseudonyms.
    """
    key = spark.conf.get(SECRET_CONF, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONF} is unset: anyone can reverse the pseudonyms", stacklevel=2
        )
    docs = read_table(spark, data_dir, "documents")
    pseudonymized = pseudonyms.pseudonymize(docs, key or "public trial key")
    return pseudonymized.select("doc_id", "text", "n_replaced", "kinds")


def link_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard_join.similarity_classes(
        read_table(spark, data_dir, "documents"), threshold
    )


def find_contamination(
    spark: SparkSession, data_dir: str, min_length: int = 10
) -> DataFrame:
    """Report each document's overlap with benchmark items, including word counts and spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark, min_length).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
        "spans",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, vocabulary: str = DEFAULT_VOCABULARY
) -> DataFrame:
    """Encode and decode each text, reporting the token count and SHA-256 digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    return (
        ByteBpe(vocabulary)
        .encode(docs, offsets=False, round_trip=True)
        .selectExpr(
            "doc_id",
            "bigint(size(ids)) AS n_tokens",
            "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
            "sha2(decoded_bytes, 256) AS decoded_sha256",
        )
    )


def deduplicate_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus from each document."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.remove_near_duplicate_lines(docs, threshold).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
    )
