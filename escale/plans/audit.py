"""Data quality audits of the raw trip history."""

from pyspark.sql import DataFrame, SparkSession

from escale.operators import audit
from escale.plans.history import normalize_trips
from escale.sources.tables import read_for_parsing, read_table

__all__ = [
    "audit_raw_trips",
    "business_rule_cases",
    "audit_case_examples",
    "audit_rule_treatments",
    "negative_value_report",
    "flight_over_budget_cases",
    "missing_values",
    "column_profile",
    "column_cardinality_approx",
    "duplicate_trips",
]


def audit_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each of the six data quality checks."""
    return audit.run_quality_checks(normalize_trips(spark, data_dir))


def business_rule_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that violate a business rule or need review, one row per trip and rule."""
    cases_df = audit.match_business_rules(normalize_trips(spark, data_dir))
    return cases_df.select("regle", "trip_id", "destination", "satisfaction_client")


def audit_case_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and ten example trips for each business rule."""
    return audit.rule_examples(normalize_trips(spark, data_dir))


def audit_rule_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the action for each business rule and how many matches remain after cleaning."""
    return audit.rule_treatments(normalize_trips(spark, data_dir))


def negative_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative budgets, durations and flight prices."""
    return audit.count_negative_values(normalize_trips(spark, data_dir))


def flight_over_budget_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose flight price exceeds the total budget, ranked by the excess."""
    return audit.flights_over_budget(normalize_trips(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, including blanks, null markers and unparseable numbers."""
    return audit.missing_values(normalize_trips(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: distinct values, nulls, examples and cardinality category."""
    return audit.column_profile(read_for_parsing(spark, data_dir, "trips"))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count before and after normalisation."""
    return audit.approximate_cardinalities(read_for_parsing(spark, data_dir, "trips"))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that share a trip ID, distinguishing exact duplicates from conflicts."""
    return audit.find_duplicates(read_table(spark, data_dir, "trips"))
