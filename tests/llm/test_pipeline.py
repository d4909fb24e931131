"""Tests that run the pipeline stages in sequence and every job on an empty corpus."""

import pytest

import corpus_pipeline
from escale.llm import jobs
from escale.llm.corpus import TABLE_SCHEMAS
from escale.schema import to_ddl
from tests.llm.support import (
    edge_case_documents,
    random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)


def write_corpus(spark, folder, **tables: list[tuple]) -> str:
    for name, columns in TABLE_SCHEMAS.items():
        table(spark, tables.get(name, []), to_ddl(columns)).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_text = random_text(1, 100)
    benchmark_text = random_text(2, 15)
    shared_line = random_text(3, 20)
    words = clean_text.split()
    rows = [
        (1, clean_text),
        (2, "too short"),
        (3, f"{shared_line}\n{random_text(4, 30)}"),
        (4, f"{random_text(5, 30)}\n{shared_line} again"),
        (5, clean_text),
        (6, " ".join(words[:50]) + "\n" + " ".join(words[50:])),
        (7, f"{random_text(6, 40)} {benchmark_text}"),
        (8, benchmark_text + " and six more words after it"),
        *(
            (n, f"{random_text(n, 20)}\nShare this page", "en", "blog")
            for n in range(10, 17)
        ),
        *edge_case_documents(),
    ]
    folder = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, benchmark_text)]
    )
    docs_df, doc_ids_per_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, with_clashing_columns(docs_df), folder).write.parquet(
            f"{folder}/{name}"
        )
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert dict(docs_df.dtypes) == TABLE_SCHEMAS["documents"]
        doc_ids_per_stage.append(
            sorted(
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    docs_df.filter("doc_id < 10"), "doc_id"
                )
            )
        )
    assert doc_ids_per_stage == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 3, 4, 6, 7, 8],
        [1, 3, 4, 7, 8],
        [1, 3, 4, 7],
    ]

    texts = dict(
        collect_sorted_tuples(
            docs_df.filter("n_chars = length(text)"), "doc_id", "text"
        )
    )
    assert [texts[n] for n in (1, 4, 7, 10)] == [
        clean_text,
        random_text(5, 30),
        random_text(6, 40) + " ",
        random_text(10, 20),
    ]
    encoded_df = corpus_pipeline.tokenize(spark, with_clashing_columns(docs_df), folder)
    # The remaining edge cases are the long text, the null ID and one row per text for the duplicate ID.
    assert collect_sorted_tuples(encoded_df, "lossless") == [(True,)] * (4 + 7 + 4)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "job", [*(getattr(jobs, name) for name in jobs.__all__), corpus_pipeline.run]
)
def test_empty_corpus_yields_empty_result(spark, empty_dir, configure, job):
    configure({jobs.SECRET_CONF: "made up for the test"})
    assert job(spark, empty_dir).collect() == []
