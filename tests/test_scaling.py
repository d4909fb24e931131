"""Tests for physical plan properties that affect job scalability."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from escale.cli import discover_jobs
from escale.learning.importance import permute_factors
from escale.operators.cleaning import RULE_COLUMNS
from escale.operators.frames import join_key_aggregate
from escale.plans.history import cleaning_report, normalize_trips
from escale.plans.segments import segment_examples
from escale.sources.tables import read_table
from escale.sources.workspace import checkpoint, shared_folder, store


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def many_splits(spark, configure):
    """Simulate large inputs by splitting tiny files into more partitions than there are cores."""
    n_partitions = str(2 * spark.sparkContext.defaultParallelism)
    configure(
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": n_partitions,
        }
    )


@pytest.fixture
def skew_matters(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the skew threshold to 1 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "trip_features",
        "business_rule_cases",
        "score_trip_history",
        "annotate_reviews",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(
    spark, small_dir, many_splits, name
):
    assert not re.search(
        "Exchange|Python|InArrow", final_plan(discover_jobs()[name](spark, small_dir))
    )


def test_scans_prune_unused_columns(spark, small_dir, configure, many_splits):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_read_schemas(job) -> list[str]:
        return re.findall(r"ReadSchema: (\S+)", final_plan(job(spark, small_dir)))

    [cleaning_schema] = get_read_schemas(cleaning_report)
    assert set(re.findall(r"(\w+):", cleaning_schema)) == set(RULE_COLUMNS)
    log_schema, _ = get_read_schemas(discover_jobs()["numeric_drift"])
    assert "budget_total" in log_schema and not re.search(
        "destination|probabilities", log_schema
    )


@pytest.mark.parametrize(
    "name", ["categorical_reference_profile", "prediction_distribution"]
)
def test_counts_and_totals_use_single_scan(spark, small_dir, name):
    assert final_plan(discover_jobs()[name](spark, small_dir)).count("FileScan") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, many_splits):
    pre_shuffle_plan = final_plan(segment_examples(spark, small_dir)).rpartition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, skew_matters):
    skewed_df = spark.range(0, 9000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS cell"
    )
    joined_df = join_key_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in final_plan(joined_df)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df, [stored_path] = (
        checkpoint(spark.range(3)),
        store(spark.range(3).coalesce(1)).inputFiles(),
    )
    assert (
        set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert checkpoint_dir.is_relative_to(shared_dir) and str(shared_dir) in stored_path


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    checkpoint_dirs = []
    cluster_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [shared_folder(configured_session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_permuted_values_are_not_broadcast(spark):
    columns = [f"x{n}" for n in range(12)]
    df = spark.range(50).selectExpr(
        "id AS draw", *(f"string(id) AS {column}" for column in columns)
    )
    assert "Broadcast" not in final_plan(permute_factors(df, columns, n_shuffles=2))
