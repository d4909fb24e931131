"""Distributions of rated trips by rating, class and trip category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from escale.functions.literals import array, first_match, name_at_index
from escale.functions.numbers import percent
from escale.functions.text import group_name
from escale.operators.features import with_class
from escale.operators.frames import aggregate, unpivot, with_columns
from escale.schema import CLASS_NAMES, CLASSES, RATING_NAMES


def _value_counts_sql(column: str, values: range) -> str:
    return array(f"count_if({column} = {value})" for value in values)


def _explode_shares(counts_df: DataFrame, group_column: str) -> DataFrame:
    """Explode `counts` into one row per non-zero entry, with its index (`place`) and percentage."""
    return (
        counts_df.selectExpr(
            group_column, "counts", "posexplode(counts) AS (place, nombre)"
        )
        .filter("nombre > 0")
        .selectExpr(
            group_column,
            "place",
            "nombre",
            f"{percent('nombre', 'reduce(counts, 0L, (a, b) -> a + b)', 2)} AS pourcentage",
        )
    )


def class_distribution(clean_df: DataFrame) -> DataFrame:
    """Count the trips per rating ('5_classes') and per satisfaction class ('3_classes')."""
    counts_df = aggregate(
        with_class(clean_df),
        ratings=_value_counts_sql(
            "satisfaction_client", range(1, len(RATING_NAMES) + 1)
        ),
        classes=_value_counts_sql("classe", CLASSES),
    )
    targets_df = unpivot(
        counts_df, {"5_classes": "ratings", "3_classes": "classes"}, ("cible", "counts")
    )
    rating_name = name_at_index("place", RATING_NAMES)
    class_name = name_at_index("place", CLASS_NAMES)
    return _explode_shares(targets_df, "cible").selectExpr(
        "cible",
        "if(cible = '5_classes', place + 1, place) AS classe",
        f"if(cible = '5_classes', {rating_name}, {class_name}) AS libelle",
        "nombre",
        "pourcentage",
    )


def measure_class_imbalance(distribution_df: DataFrame) -> DataFrame:
    """Find one distribution's majority and minority classes and grade the percentage-point gap."""
    imbalance_df = aggregate(
        distribution_df,
        classe_majoritaire="min_by(libelle, struct(-pourcentage, classe))",
        classe_minoritaire="min_by(libelle, struct(pourcentage, classe))",
        pct_majoritaire="max(pourcentage)",
        pct_minoritaire="min(pourcentage)",
        ecart="bround(max(pourcentage) - min(pourcentage), 2)",
    )
    severity = first_match(
        {"déséquilibre important": "ecart >= 20", "déséquilibre modéré": "ecart >= 10"},
        otherwise="équilibre acceptable",
    )
    return with_columns(imbalance_df.filter("ecart IS NOT NULL"), niveau=severity)


def split_balance(split_df: DataFrame) -> DataFrame:
    """Compute the class distribution for each dataset split and overall ('global')."""
    exploded_df = split_df.selectExpr("explode(array('global', jeu)) AS jeu", "classe")
    return _explode_shares(
        aggregate(exploded_df, ["jeu"], counts=_value_counts_sql("classe", CLASSES)),
        "jeu",
    ).selectExpr(
        "jeu",
        "place AS classe",
        f"{name_at_index('place', CLASS_NAMES)} AS libelle",
        "nombre",
        "pourcentage",
    )


def satisfaction_rates(
    clean_df: DataFrame, category_columns: Sequence[str]
) -> DataFrame:
    """Compute the percentage of satisfied and dissatisfied customers, overall and per category."""
    groups = {"global": "'global'"} | {
        name: group_name(name) for name in category_columns
    }
    return aggregate(
        unpivot(
            clean_df, groups, ("sous_groupe", "valeur"), keep=["satisfaction_client"]
        ),
        ["sous_groupe", "valeur"],
        nb_sejours="count(*)",
        taux_satisfaction=percent("count_if(satisfaction_client >= 4)", "count(*)", 2),
        taux_insatisfaction=percent(
            "count_if(satisfaction_client <= 2)", "count(*)", 2
        ),
    )
