"""Tests for the size of Spark aggregation inputs when fitting extremely randomised trees."""

from escale.learning import extra_trees
from escale.learning.examples import Examples
from escale.learning.points import FeatureLayout
from escale.learning.trees import extract_nodes
from escale.operators.frames import aggregate


def test_rows_are_not_duplicated_per_tree(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "int(nullif(id % 3, 2)) AS kind_slot", "int(id % 3) AS label"
    )
    row_counts = []

    def spy_aggregate(partial_df, *group_keys, **aggregations):
        row_counts.append(partial_df.count())
        return aggregate(partial_df, *group_keys, **aggregations)

    monkeypatch.setattr(extra_trees, "aggregate", spy_aggregate)
    examples = Examples.of(df, FeatureLayout((), (), {"kind_slot": 2}), n_classes=3)
    forest = extra_trees.ExtraTrees(20, max_depth=1).fit(examples)
    assert (
        extract_nodes(spark, forest.pipeline.stages[-1])["rawCount"].to_pylist()
        == [3000, 2000, 1000] * 20
    )
    assert max(row_counts) <= 4 * 20
