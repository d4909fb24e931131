"""Score requests with a linear model stored as a table and build prediction log records."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame

from escale.functions.literals import (
    array,
    literal,
    literals,
    name_at_index,
    is_in,
    record,
)
from escale.functions.numbers import round_probability
from escale.operators.features import PRE_TRIP, with_pre_trip_features
from escale.operators.frames import aggregate, with_columns_evaluated_once, with_columns
from escale.operators.lookups import CategoryLookup
from escale.operators.validation import validate
from escale.schema import CLASS_NAMES, CLASSES, INPUTS, MODEL_METRICS, OBJECTIVE
from escale.session import run_concurrently

LOW_CONFIDENCE_BELOW = 0.5
LODGING_TYPES = ("appartement", "hôtel", "resort", "villa")
PROBABILITY_COLUMNS = tuple(f"proba_{k}" for k in CLASSES)
SCALING_COLUMNS = ("fill_value", "lower_bound", "upper_bound", "center", "spread")


class Scorer(Protocol):
    """Interface for models that score prediction requests."""

    name: str
    metrics: Mapping[str, float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add `classe_predite` and `proba_0` to `proba_2` to a DataFrame of features."""


def standardize_expr(value: str, scaling: Mapping[str, str]) -> str:
    """Build SQL that imputes a null or out-of-bounds value, then centres and scales it."""
    fill, lower, upper, center, spread = (scaling[name] for name in SCALING_COLUMNS)
    scale = f"({{}} - {center}) / if({spread} = 0, 1, {spread})".format
    in_bounds = f"{value} >= {lower} AND {value} <= {upper}"
    return f"coalesce(if({in_bounds}, {scale(value)}, NULL), {scale(fill)})"


def argmax_expr(values: list[str]) -> str:
    """Build SQL for the zero-based index of the maximum value, using the lowest index on ties."""
    max_expr = f"greatest({', '.join(values)})"
    return f"CASE {' '.join(f'WHEN {v} = {max_expr} THEN {k}' for k, v in enumerate(values))} END"


class ServedModel:
    """A multinomial linear model stored as one row per term.

    Each categorical feature contributes a constant baseline (no category matches) plus a delta
    looked up for the matching category, so the cost per row does not grow with model size.
    """

    def __init__(self, terms_df: DataFrame, name: str = "served_model"):
        self.name = name
        self.metrics: dict[str, float] = {}
        scaling_columns = {name: name for name in SCALING_COLUMNS}
        cases = {"when_one": "1D", "when_zero": "0D", "when_null": "double(NULL)"}
        usable_terms_df = with_columns(
            terms_df,
            feature="substring_index(term, '=', 1)",
            category="get(split(term, '=', 2), 1)",
            **{
                case: standardize_expr(value, scaling_columns)
                for case, value in cases.items()
            },
        ).filter(
            f"{is_in('term', ['intercept', *PRE_TRIP.numeric])} "
            f"OR (category IS NOT NULL AND {is_in('feature', PRE_TRIP.text)})"
        )
        # Safe to collect: the filter leaves one group per pre-trip feature plus the intercept.
        constants_df = aggregate(
            usable_terms_df,
            ["feature"],
            weights=array(f"sum(weight_{k})" for k in CLASSES),
            **{name: f"max({name})" for name in SCALING_COLUMNS},
            **{
                case: array(f"sum({case} * weight_{k})" for k in CLASSES)
                for case in cases
            },
        )
        delta_expr = array(f"(when_one - when_zero) * weight_{k}" for k in CLASSES)
        term_rows, self._differences = run_concurrently(
            terms_df.sparkSession,
            constants_df.collect,
            lambda: CategoryLookup(
                usable_terms_df.selectExpr(
                    "feature", "category", f"{delta_expr} AS value"
                )
            ),
        )
        if not term_rows:
            raise ValueError(f"{name} has no usable term")
        self._terms = {term.feature: term for term in sorted(term_rows)}

    def score(self, df: DataFrame) -> DataFrame:
        """Add `classe_predite` and the softmax probabilities `proba_0` to `proba_2`."""
        prepared_df, temp_columns = self._with_term_values(df)
        logits = {
            f"_score_{k}": " + ".join(self._term_score(name, k) for name in self._terms)
            for k in CLASSES
        }
        odds = {
            f"_odds_{k}": f"exp(_score_{k} - greatest({', '.join(logits)}))"
            for k in CLASSES
        }
        scored_df = with_columns_evaluated_once(
            with_columns(prepared_df, **logits), *logits
        )
        return with_columns(scored_df, **odds).selectExpr(
            f"* EXCEPT ({', '.join([*temp_columns, *logits, *odds])})",
            f"{argmax_expr(list(logits))} AS classe_predite",
            *(
                f"_odds_{k} / ({' + '.join(odds)}) AS {PROBABILITY_COLUMNS[k]}"
                for k in CLASSES
            ),
        )

    def with_reasons(
        self, df: DataFrame, favoured: int, over: int, limit: int
    ) -> DataFrame:
        """Add the top feature contributions to the log odds of class `favoured` versus `over`.

        `reasons` and `contributions` list positive contributions, largest first and then by name.
        """
        prepared_df, temp_columns = self._with_term_values(df)
        deltas = array(
            record(
                against=f"({self._term_score(name, over)}) - ({self._term_score(name, favoured)})",
                feature=literal(name),
            )
            for name in self._terms
        )
        positive = f"filter({deltas}, lead -> lead.against < 0 AND lead.feature != 'intercept')"
        return with_columns(
            prepared_df, _top=f"slice(sort_array({positive}), 1, {limit})"
        ).selectExpr(
            f"* EXCEPT ({', '.join([*temp_columns, '_top'])})",
            "_top.feature AS reasons",
            "transform(_top, lead -> -lead.against) AS contributions",
        )

    def _with_term_values(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add scaled values and category weights; return the DataFrame and the new column names."""
        lookups = {name: f"_{name}" for name in PRE_TRIP.text if name in self._terms}
        scaled_exprs = {
            f"_{name}": standardize_expr(
                name, {key: literal(term[key]) for key in SCALING_COLUMNS}
            )
            for name, term in self._terms.items()
            if name in PRE_TRIP.numeric
        }
        enriched_df = with_columns_evaluated_once(
            self._differences.attach(df, lookups), *lookups.values()
        )
        return with_columns(enriched_df, **scaled_exprs), [
            *lookups.values(),
            *scaled_exprs,
        ]

    def _term_score(self, name: str, k: int) -> str:
        """Build SQL for the contribution of the intercept or a feature to the logit of class k."""
        term = self._terms[name]
        if name == "intercept":
            return literal(term.when_one[k])
        if name in PRE_TRIP.text:
            when_null = literal(term.when_null[k])
            when_zero = literal(term.when_zero[k])
            return f"if({name} IS NULL, {when_null}, {when_zero}) + coalesce(get(_{name}, {k}), 0D)"
        return f"_{name} * {literal(term.weights[k])}"


def with_prediction(validated_df: DataFrame, model: Scorer) -> DataFrame:
    """Score validated inputs and add the label, rounded probabilities and confidence."""
    rounded_probs = [round_probability(name, 4) for name in PROBABILITY_COLUMNS]
    confidence = f"greatest({', '.join(rounded_probs)})"
    return with_columns(
        model.score(with_pre_trip_features(validated_df)),
        libelle_prediction=name_at_index("classe_predite", CLASS_NAMES),
        probabilities=array(
            record(
                classe=str(k),
                libelle=literal(CLASS_NAMES[k]),
                probabilite=rounded_probs[k],
            )
            for k in CLASSES
        ),
        confidence=confidence,
        low_confidence=f"{confidence} < {literal(LOW_CONFIDENCE_BELOW)}",
    )


def build_log_records(requests_df: DataFrame, model: Scorer) -> DataFrame:
    """Build a prediction log record for each valid request."""
    metrics = {
        name: f"double({literal(model.metrics.get(name))})" for name in MODEL_METRICS
    }
    return with_prediction(validate(requests_df).filter("accepted"), model).selectExpr(
        "request_id",
        "received_at AS timestamp_utc",
        f"{literal(OBJECTIVE)} AS objective",
        f"{literal(model.name)} AS model_name",
        f"struct({', '.join(INPUTS)}) AS input",
        "classe_predite",
        "libelle_prediction",
        "probabilities",
        "confidence",
        "low_confidence",
        f"{record(**metrics)} AS model_metrics",
    )


def get_rejected_requests(requests_df: DataFrame) -> DataFrame:
    """Return invalid requests with their validation errors and raw inputs."""
    raw_input_df = with_columns(requests_df, input=f"struct({', '.join(INPUTS)})")
    return (
        validate(raw_input_df)
        .filter("NOT accepted")
        .selectExpr("request_id", "received_at AS timestamp_utc", "errors", "input")
    )


def score_lodging_scenarios(accepted_df: DataFrame, model: Scorer) -> DataFrame:
    """Score each request with every lodging type and flag the type with the highest `proba_2`."""
    scenarios_df = accepted_df.selectExpr(
        "* EXCEPT (type_hebergement)",
        "type_hebergement AS asked_for",
        f"posexplode(array({literals(LODGING_TYPES)})) AS (place, type_hebergement)",
    )
    return model.score(with_pre_trip_features(scenarios_df)).selectExpr(
        "request_id",
        "type_hebergement",
        "classe_predite",
        *(f"{round_probability(name, 3)} AS {name}" for name in PROBABILITY_COLUMNS),
        "type_hebergement = asked_for AS requested",
        "row_number() OVER (PARTITION BY request_id ORDER BY proba_2 DESC, place) = 1 AS best",
    )
