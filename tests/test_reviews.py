"""Tests for review annotation with a large lexicon, named entities and pretrained sentiment.

All reviews and models in these tests are synthetic.
"""

import json
from pathlib import Path

import numpy as np
import pytest

from escale.operators import lookups, reviews
from escale.operators.entities import extract_model_entities
from escale.operators.pretrained import with_model_sentiment
from escale.plans.history import clean_trips
from escale.plans.reviews import (
    annotate_reviews,
    pretrained_review_sentiment,
    review_capitalised_names,
)
from escale.sources.tables import literal_table
from tests.support import add_files, assert_same_rows, run_reference_sql, trip


def write_reviewed_trips(folder: Path, *texts: str | None) -> str:
    return add_files(
        folder, trips=[trip(n, retour_client=text) for n, text in enumerate(texts)]
    )


def test_lexicon_too_large_to_inline_matches_reference_annotations(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_INLINED_ROWS", 3)
    assert_same_rows(
        annotate_reviews(spark, awkward_dir),
        run_reference_sql(awkward_dir, "annotate_reviews"),
    )


def test_entity_types_of_capitalised_names_are_inferred_from_context(spark, tmp_path):
    data_dir = write_reviewed_trips(
        tmp_path,
        "Retour de L'Île Brennarande. Dîner chez Norlonfli avec Anne-Lise Vuk, on aime Valmirande.",
        f"TRÈS BON SÉJOUR À REFAIRE. Merci à M. Zel, et vive Flipré{' bla' * 20_000} près d’Orvé",
        "N/A",
    )
    entities = [
        row.entites
        for row in sorted(review_capitalised_names(spark, data_dir).collect())
    ]
    assert entities == [
        [
            ("L'Île Brennarande", "LOC"),
            ("Norlonfli", "ORG"),
            ("Anne-Lise Vuk", "PER"),
            ("Valmirande", "LOC"),
        ],
        [("Zel", "PER"), ("Flipré", "MISC"), ("Orvé", "LOC")],
        [],
    ]


def test_extracts_entities_with_language_model(spark):
    def load_model():
        return lambda texts: (
            [{"texte": w, "type": "LOC"} for w in t.split() if w.istitle()]
            for t in texts
        )

    texts_df = literal_table(
        spark, ({"text": text} for text in ("vu Orvé", "", "vu Orvé")), "text string"
    )
    rows = (
        texts_df.coalesce(1)
        .select(extract_model_entities("text", load_model))
        .collect()
    )
    assert [entities for [entities] in rows] == [
        [("Orvé", "LOC")],
        [],
        [("Orvé", "LOC")],
    ]


def test_empty_reviews_and_model_errors_default_to_neutral(spark, tmp_path):
    def load_model():
        return {"super": ("5 stars", 0.876), "nul": ("NEGATIVE", 0.5)}.__getitem__

    clean_df = clean_trips(
        spark, write_reviewed_trips(tmp_path, "Super", "nul", None, "inconnu", "super")
    )
    scored = sorted(
        with_model_sentiment(clean_df, load_model).collect(),
        key=lambda row: row.trip_id,
    )
    assert [(row.score_avis, row.sentiment_avis) for row in scored] == [
        (0.88, 2),
        (-0.5, 0),
        (0, 1),
        (0, 1),
        (0.88, 2),
    ]
    assert [row.trip_id for row in scored if row.analysis_error] == [3]


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a Protocol Buffers message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_logit_sum_model(logits_by_token: np.ndarray) -> bytes:
    """Build a serialised ONNX model that sums the per-token logits."""
    float32, int64 = 1, 7

    def encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
        return encode_protobuf(
            *((1, size) for size in values.shape),
            (2, data_type),
            (8, name),
            (9, values.tobytes()),
        )

    def encode_value_info(name: str, data_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, data_type)))))
        )

    keepdims_attr = encode_protobuf((1, "keepdims"), (3, 0), (20, 2))
    graph = encode_protobuf(
        (
            1,
            encode_protobuf((1, "table"), (1, "input_ids"), (2, "rows"), (4, "Gather")),
        ),
        (
            1,
            encode_protobuf(
                (1, "rows"),
                (1, "axis"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "sum"),
        (5, encode_tensor("table", float32, logits_by_token.astype(np.float32))),
        (5, encode_tensor("axis", int64, np.array([1], np.int64))),
        (11, encode_value_info("input_ids", int64)),
        (12, encode_value_info("logits", float32)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_model_scores_long_reviews_without_truncation(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path / "tiny_sentiment"
    model_dir.mkdir()
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "nul": 1, "super": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {0: "1 star", 1: "3 stars", 2: "5 stars"}})
    )
    (model_dir / "model.onnx").write_bytes(
        build_logit_sum_model(np.array([[0, 0, 0], [9, 0, 0], [0, 0, 9]]))
    )

    data_dir = write_reviewed_trips(tmp_path, "Séjour nul", "bla " * 1500 + "super", "")
    scored = sorted(
        pretrained_review_sentiment(spark, data_dir, str(model_dir)).collect()
    )
    assert [row.sentiment_avis_label for row in scored] == [
        "negatif",
        "positif",
        "neutre",
    ]
    assert not any(row.analysis_error for row in scored)


def test_missing_model_yields_neutral_sentiment_with_error_message(spark, tmp_path):
    scored_df = pretrained_review_sentiment(
        spark, write_reviewed_trips(tmp_path, "Splendide !", None)
    )
    assert sorted(scored_df.collect()) == [
        (n, 0, "neutre", 1, None, "no model given") for n in (0, 1)
    ]


def test_keyword_partition_count_scales_with_text_size(spark, monkeypatch):
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    checkpointed_dfs = []
    checkpoint = reviews.checkpoint
    monkeypatch.setattr(reviews, "TEXT_BYTES_PER_TASK", 13, raising=False)
    monkeypatch.setattr(
        reviews,
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )
    reviews_df = spark.range(n_tasks).selectExpr(
        "id AS trip_id", "'mer plage mer' AS retour_client"
    )
    keywords_df = reviews.extract_keywords(
        reviews_df, literal_table(spark, [], "word string, is_stop boolean")
    )
    assert set(keywords_df.select("word", "tf", "df").collect()) == {
        ("mer", 2, n_tasks),
        ("plage", 1, n_tasks),
    }
    assert checkpointed_dfs[-1].rdd.getNumPartitions() >= n_tasks


@pytest.mark.parametrize("good, scores", [(1, [1 / 3, 0, 0]), (0, [0, 0, 0])])
def test_sentiment_only_query_skips_lookup_of_words_without_polarity(
    spark, good, scores
):
    polarities = {"super": good, "nul": -good, "piscine": 0, "navette": None}
    lexicon_df = literal_table(
        spark,
        (
            {"word": word, "lemma": word, "polarity": value}
            for word, value in polarities.items()
        ),
        "word string, lemma string, pos string, is_stop boolean, polarity int",
    )
    text_expr = (
        "array('super piscine, nul, super', 'piscine et navette', NULL)[int(id)]"
    )
    reviews_df = spark.range(3).selectExpr(f"{text_expr} AS retour_client")
    scored_df = reviews.annotate(reviews_df, lexicon_df).select("score_avis")
    assert [row.score_avis for row in scored_df.collect()] == scores
    assert "entry" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
