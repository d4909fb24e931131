"""Tests for Python worker memory usage when computing Arrow columns."""

import numpy as np

from escale.llm import batches


def test_worker_releases_memory_before_and_after_each_task(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    original_release = batches.release_memory
    monkeypatch.setattr(
        batches, "release_memory", lambda: release_count.add(1) or original_release()
    )
    df = spark.range(0, 4, numPartitions=2).selectExpr("binary(string(id)) AS content")
    result_df = batches.with_arrow_columns(
        df, "content", lambda v: {"one": np.ones(len(v))}, "one double"
    )
    assert [row.one for row in result_df.collect()] == [1.0] * 4
    assert release_count.value == 2 * 2


def test_long_texts_are_sent_to_workers_in_small_batches(spark):
    df = spark.range(0, 200, numPartitions=1).selectExpr(
        "binary(repeat(id % 10, 100000)) AS content"
    )

    def measure_batch(values):
        return {"n_bytes": np.full(len(values), values.nbytes)}

    result_df = batches.with_arrow_columns(
        df, "content", measure_batch, "n_bytes bigint", slice_size=1 << 30
    )
    n_rows, max_batch_bytes = result_df.selectExpr("count(*)", "max(n_bytes)").first()
    assert n_rows == 200 and max_batch_bytes < 3 << 20


def test_preserves_session_arrow_batch_limit(spark, configure):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({setting: "12345678"})
    batches.with_arrow_columns(spark.range(1), "binary(string(id))", dict, "one double")
    assert spark.conf.get(setting) == "12345678"
