"""The classifier chain on held-out documents. The marker words are made up for the tests."""

import random

from pyspark.ml.classification import LogisticRegression

from escale.llm import jobs, toxicity
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    table,
    collect_sorted_tuples,
)
from tests.support import collect_by_key, read_stored_records


def test_held_out_recall_is_high_for_english_toxic_and_all_clean_documents(
    spark, medium_dir
):
    scored_by_id = collect_by_key(jobs.score_toxicity(spark, medium_dir), "doc_id")
    # This sample has only a handful of toxic examples in other languages, with no word in common.
    english_ids = {
        row["doc_id"]
        for row in read_stored_records(medium_dir, "documents")
        if row["lang"] == "en"
    }
    held_out = [
        row
        for row in read_stored_records(medium_dir, "labels")
        if scored_by_id[row["doc_id"]]["held_out"]
        and (row["doc_id"] in english_ids or not row["toxic"])
    ]
    for label in (0, 1):
        predictions = [
            scored_by_id[row["doc_id"]]["toxic"]
            for row in held_out
            if row["toxic"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    rng = random.Random(0)
    filler_words = random_text(0, 50).split()
    fit_calls = []
    labels = [(n, int(n % 5 == 0), int(n % 5 == 0 or n % 7 == 0)) for n in range(400)]
    rows = [
        (
            n,
            " ".join(
                rng.choices(filler_words, k=9)
                + ["Grumph"] * rude
                + ["snarl"] * (n % 7 == 0)
            ),
        )
        for n, rude, _ in labels
    ]
    docs_df = documents(spark, rows + edge_case_documents())
    train_labels = [
        *labels[:300],
        (9_000, None, 0),
        (9_001, 0, None),
        (None, 1, 1),
        (77_777, 1, 1),
    ]
    original_fit_link = toxicity._fit_link

    def spy_fit_link(examples, total, *args, **kwargs):
        classifier = original_fit_link(examples, total, *args, **kwargs)
        fit_calls.append((total.category, total.left_out, examples, classifier))
        return classifier

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    examples_df = toxicity.sample_training_examples(
        docs_df, table(spark, train_labels, "doc_id long, rude int, bad int")
    )
    chain = toxicity.fit(examples_df, ["rude", "bad"], n_folds=2)

    assert (
        list(chain.links[0].words) == ["grumph"] and chain.links[1].earlier["rude"] > 1
    )
    *upstream_calls, (_, _, downstream_train_df, _) = fit_calls
    assert sorted(fold for _, fold, _, _ in upstream_calls) == [0, 1, 2]
    for _, fold, _, classifier in upstream_calls:
        assert downstream_train_df.filter(
            f"fold = {fold} AND p_rude != {classifier.probability_sql()}"
        ).isEmpty()
    scored_rows = collect_sorted_tuples(
        chain.with_probabilities(docs_df), "doc_id", "p_rude", "p_bad"
    )
    predictions = {
        (doc_id, round(p_rude), round(p_bad)) for doc_id, p_rude, p_bad in scored_rows
    }
    assert len(scored_rows) == 412
    assert predictions == {
        *labels,
        *((doc_id, 0, 0) for doc_id, _ in edge_case_documents()),
    }


def test_sample_size_is_capped_and_single_class_predicts_smoothed_base_rate(spark):
    docs_df = documents(spark, [(n, random_text(n, 5)) for n in range(30)])
    labels_df = table(spark, [(n, 0) for n in range(90)], "doc_id bigint, toxic int")
    chain = toxicity.fit(
        toxicity.sample_training_examples(docs_df, labels_df, max_examples=9), ["toxic"]
    )
    scores = {
        round(p, 9)
        for (p,) in collect_sorted_tuples(chain.with_probabilities(docs_df), "p_toxic")
    }
    assert scores == {round(0.5 / 10.5, 9)}


def test_classifiers_are_fitted_sequentially_without_vocabulary_in_schema(
    spark, monkeypatch
):
    events = []
    schemas = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, df):
        events.append("start")
        schemas.append(df.schema.json())
        model = original_fit(estimator, df)
        events.append("end")
        return model

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    examples_df = spark.range(90).selectExpr(
        "array(string(id), if(id % 2 = 1, 'grumph', 'hello')) AS words",
        "id % 2 AS rude",
        "0 AS bad",
    )
    assert list(
        toxicity.fit(examples_df, ["rude", "bad"], n_folds=2).links[0].words
    ) == ["grumph"]
    assert events == ["start", "end"] * 3
    assert not any("grumph" in schema for schema in schemas)
