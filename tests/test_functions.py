"""Tests for row-level SQL expressions on synthetic values."""

from datetime import date

import pytest
from escale.functions.literals import map_lookup, name_at_index, is_in
from escale.functions.numbers import finite_ratio, level, parse_number, percent
from escale.functions.text import normalize_text
from escale.schema import CLASS_NAMES
from escale.sources.tables import literal_table
from tests.support import collect_records


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_evaluates_to(expression: str, expected_by_input: dict) -> None:
        input_df = literal_table(
            spark, ({"cell": value} for value in expected_by_input), "cell string"
        )
        results = collect_records(
            input_df.selectExpr("cell", f"{expression} AS result")
        )
        assert {row["cell"]: row["result"] for row in results} == expected_by_input

    return assert_evaluates_to


def test_parse_number_accepts_only_plain_finite_decimals(check):
    invalid_cases = dict.fromkeys(
        ["7d", "650f", "inf", "NaN", "1 200,50", "0x10", "1e999", "", ".", None]
    )
    check(
        parse_number("cell"),
        {"5.": 5, ".5": 0.5, "-1E2": -100, "\t+7\xa0": 7} | invalid_cases,
    )


def test_text_is_normalised_and_missing_markers_become_null(check):
    missing_markers = dict.fromkeys(["", " \xa0", "NaN", " N/A", "None", None])
    check(
        normalize_text("cell"),
        {"\xa0ÉTÉ\r\n": "été", "New  York": "new  york"} | missing_markers,
    )


def test_undefined_ratios_are_null(check):
    check(
        finite_ratio("1e300D", "double(cell)"),
        {"2": 5e299, "0": None, "1e-300": None, None: None},
    )


def test_percentages_round_ties_to_even(check):
    check(percent("int(cell)", "800", 2), {"1": 0.12, "3": 0.38, "800": 100})


def test_level_thresholds_are_inclusive_lower_bounds(check):
    check(
        level("double(cell)", 0.2, 0.35),
        {"0.19": "ok", "0.2": "warning", "0.35": "critical"},
    )


def test_string_literals_are_escaped_in_expressions(check):
    special_strings = ["l'île", "back\\slash", "${env:HOME}", '"; --', "😊\n"]
    mapping = {
        text: index
        for index, text in enumerate([*special_strings, *map(str, range(50))])
    }
    check(map_lookup("cell", mapping, "int"), mapping | {"unlisted": None, None: None})
    check(
        is_in("cell", special_strings),
        dict.fromkeys(special_strings, True) | {"other": False},
    )


def test_unnamed_class_falls_back_to_its_index(check):
    check(
        name_at_index("int(cell)", CLASS_NAMES),
        {"0": "insatisfait_1_2", "7": "7", "-1": "-1"},
    )
