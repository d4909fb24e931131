"""Check distributed row numbers, running totals, quantiles and row repetition against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from escale.operators import frames, ordering, quantiles
from escale.operators.frames import collect_bounded, repeat_rows
from escale.operators.ordering import Ordered
from escale.operators.quantiles import SortedColumns
from escale.sources.tables import literal_table
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of its 2,000 rows in one group."""
    return spark.range(2000).selectExpr(
        "if(id % 2 = 0, 0, id % 41) AS team", "xxhash64(id) AS score", "id % 5 AS n"
    )


@pytest.mark.parametrize("rows_per_slice", [2**4, 2**17])
def test_row_numbers_and_running_totals_match_window_functions(
    skewed, many_partitions, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    ordered = Ordered(skewed, [desc("score")], within=["team"])
    score_window = "OVER (PARTITION BY team ORDER BY score DESC)"
    row_numbers_df = skewed.selectExpr(
        "*", f"bigint(row_number() {score_window}) AS rang"
    )
    totals_df = skewed.selectExpr(
        "*",
        f"sum(n) {score_window} - n AS n_before",
        "sum(n) OVER (PARTITION BY team) AS n_total",
    )
    assert_same_rows(ordered.with_position(), row_numbers_df.toArrow())
    assert_same_rows(ordered.with_running_totals("n"), totals_df.toArrow())


def test_row_numbering_spreads_skewed_group_across_tasks(skewed, many_partitions):
    numbered_df = Ordered(skewed, ["score"], within=["team"]).with_position()
    rows_per_task = Counter(
        row.task
        for row in numbered_df.selectExpr("spark_partition_id() AS task").collect()
    )
    assert max(rows_per_task.values()) < 500


@pytest.mark.parametrize("max_listed_rows", [1, 30_000])
def test_quantiles_match_numpy(spark, monkeypatch, max_listed_rows):
    monkeypatch.setattr(quantiles, "MAX_LISTED_ROWS", max_listed_rows)
    rng = random.Random(1)
    rows = [
        {
            "wide": rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300),
            "narrow": 1000 + rng.random() * 1e-9,
            "hot": rng.choice([None, 7.0, rng.gauss(7, 0.01)]),
            "single": -2.5 if index == 0 else None,
        }
        for index in range(3001)
    ]
    columns = [*rows[0], "empty"]
    probabilities = [0, 0.25, 0.5, 0.731, 1]
    df = literal_table(spark, rows, ", ".join(f"{column} double" for column in columns))
    actual = SortedColumns(df, columns).quantiles(probabilities)
    assert "empty" not in actual
    for column in rows[0]:
        non_null_values = [row[column] for row in rows if row[column] is not None]
        assert actual[column] == pytest.approx(
            np.quantile(non_null_values, probabilities), rel=1e-15, abs=0
        )


def test_repeat_rows_spreads_large_counts_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_CHUNK", 10)
    counts_df = literal_table(
        spark, ({"n": n} for n in (0, 1, 10, 11, 995)), "n bigint"
    )
    copies = (
        repeat_rows(counts_df, "n", "copy")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in copies) == [
        (n, c) for n in (1, 10, 11, 995) for c in range(n)
    ]
    assert max(Counter(row.task for row in copies).values()) < 200


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")
