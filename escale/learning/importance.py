"""Permutation importance: the drop in model score when one input column is randomly permuted."""

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame

from escale.functions.literals import array, literal, record
from escale.learning.models import TrainedModel
from escale.operators.features import with_features
from escale.operators.frames import aggregate, with_columns
from escale.operators.metrics import THREE_CLASS_CONFUSION
from escale.operators.ordering import Ordered
from escale.schema import SEED
from escale.sources.workspace import store


def permute_factors(
    df: DataFrame, factors: Sequence[str], n_shuffles: int, seed: int = SEED
) -> DataFrame:
    """Return a copy of the rows per `factor` and `shuffle`, with that factor's values permuted.

    Rows are numbered by their random `draw` key. Each permutation moves the value at position i
    to position (a * i + b) modulo the row count, so it needs a join but no additional sort.
    """
    indexed_df = store(Ordered(df, ["draw"]).with_position("place"))
    n_rows = indexed_df.count()
    rng = random.Random(seed)
    dtypes = dict(df.dtypes)

    def permutation_expr(factor: str, repeat: int) -> str:
        while math.gcd(stride := rng.randint(1, n_rows + 1), n_rows) != 1:
            pass
        target_position = (
            f"CAST(place AS decimal(19, 0)) * {stride} + {rng.randint(0, n_rows)}"
        )
        return record(
            factor=literal(factor),
            shuffle=str(repeat),
            place=f"bigint(({target_position}) % {n_rows}) + 1",
            **{
                f"_{dtype}": factor if dtype == dtypes[factor] else f"{dtype}(NULL)"
                for dtype in ("string", "double")
            },
        )

    permutations = array(
        permutation_expr(factor, repeat)
        for factor in factors
        for repeat in range(n_shuffles)
    )
    # Spark estimates the exploded side at its input size and would broadcast it without the hint.
    joined_df = indexed_df.selectExpr(f"inline({permutations})").join(
        indexed_df.hint("shuffle_hash"), "place"
    )
    replacements = {
        name: f"if(factor = {literal(name)}, _{dtypes[name]}, {name})"
        for name in factors
    }
    return with_columns(joined_df, **replacements).select(
        "factor", "shuffle", *df.columns
    )


def permutation_scores(
    model: TrainedModel, test_df: DataFrame, factors: Sequence[str], n_shuffles: int
) -> dict[str, list[float]]:
    """Return the macro F1 for each permutation of each factor, recomputing derived features."""
    permuted_df = permute_factors(
        test_df.select("classe", "draw", *factors), factors, n_shuffles
    )
    confusion_df = aggregate(
        model.score(with_features(permuted_df)),
        ["factor", "shuffle"],
        confusion=THREE_CLASS_CONFUSION.counted(),
    )
    metric_rows = sorted(
        with_columns(confusion_df, **THREE_CLASS_CONFUSION.metrics()).collect()
    )
    return {
        name: [row.macro_f1 for row in metric_rows if row.factor == name]
        for name in factors
    }
