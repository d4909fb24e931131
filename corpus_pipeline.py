"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All but the last return the `documents` schema, with `n_chars` recomputed from the remaining text.
Other columns are dropped, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from escale.llm import decontamination, jaccard_join, line_dedup, quality_rules
from escale.llm.byte_bpe import ByteBpe
from escale.llm.corpus import read_table
from escale.sources.workspace import run_folder, store


def _to_documents(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "doc_id", "text", "lang", "source", "bigint(length(text)) AS n_chars"
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and heavily stripped documents."""
    return _to_documents(quality_rules.apply_rules(docs).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left blank as a result."""
    deduped_df = line_dedup.remove_near_duplicate_lines(docs)
    return _to_documents(
        deduped_df.filter(r"size(removed_lines) = 0 OR text RLIKE r'\S'")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, plus all documents with no words."""
    return _to_documents(jaccard_join.drop_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that overlap the benchmark and drop mostly contaminated documents."""
    overlaps_df = decontamination.find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _to_documents(decontamination.remove_overlaps(overlaps_df).filter("kept"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text, treating null as empty; `lossless` flags a byte-exact round trip."""
    encoded_df = ByteBpe().encode(docs, offsets=False, round_trip=True)
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded_bytes = binary(coalesce(text, '')) AS lossless",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet for the next stage to read."""
    run_dir = run_folder(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
