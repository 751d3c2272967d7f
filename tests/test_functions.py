"""Boundary and edge-case tests for column expressions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import day, evaluate, settings
from wardline.functions import dates, numbers, parsing, text
from wardline.functions.drugs import (
    DEFAULT_DRUG_RULES,
    DrugRules,
    ingredients_of,
    round_mme,
)
from wardline.functions.identifiers import format_id, normalize_id
from wardline.functions.names import safe_name, safe_name_of, sanitize_headers
from wardline.functions.questionnaires import (
    LENIENT_MINIMUMS,
    PTSD_CHECKLIST,
    PUBLISHED_MINIMUMS,
    Questionnaire,
)
from wardline.functions.vitals import body_mass_index


def test_bmi_is_rounded_before_cutoff_comparison(spark):
    weights = [30.0, 29.996, 29.994, 34.995]
    bmis = evaluate(
        spark, body_mass_index, "kg double, cm double", [(kg, 100.0) for kg in weights]
    )
    assert bmis == [30.0, 30.0, 29.99, 34.99]


def test_bmi_requires_finite_positive_measurements(spark):
    invalid_values = [None, 0.0, -1.0, math.nan, math.inf]
    rows = [(80.0, value) for value in invalid_values] + [
        (value, 170.0) for value in invalid_values
    ]
    assert evaluate(spark, body_mass_index, "kg double, cm double", rows) == [None] * 10


def test_scaled_rounding_matches_numpy(spark):
    values = np.arange(29_000, 31_000) / 1000
    assert (
        evaluate(spark, lambda x: numbers.round_scaled(x, 2), "x double", values)
        == np.round(values, 2).tolist()
    )


def test_clip_returns_null_for_null_and_nan(spark):
    values = [-1.0, 90.0, 5.0, math.inf, None, math.nan]
    assert evaluate(spark, lambda x: numbers.clip(x, 0, 84), "x double", values) == [
        0,
        84,
        5,
        84,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("skip_nulls", "expected"), [(True, [3, 1, 0]), (False, [3, None, None])]
)
def test_row_sum(spark, skip_nulls, expected):
    rows = [(1, 2), (1, None), (None, None)]
    assert (
        evaluate(
            spark, lambda *cols: numbers.row_sum(cols, skip_nulls), "a int, b int", rows
        )
        == expected
    )


def test_count_label_rounds_half_up(spark):
    rows = [(201, 20_000), (1, 32), (1, 1), (0, 5), (10**13, 3 * 10**13), (1, 0)]
    labels = [
        "201 (1.01%)",
        "1 (3.13%)",
        "1 (100.00%)",
        "0 (0.00%)",
        "10000000000000 (33.33%)",
        None,
    ]
    assert (
        evaluate(spark, text.count_label, "part bigint, whole bigint", rows) == labels
    )


def test_plain_decimal_avoids_scientific_notation(spark):
    values = [18.0, -1.0, -0.0, 0.1, 1e10, 1.5e-7, None]
    expected = ["18", "-1", "0", "0.1", "10000000000", "0.00000015", None]
    assert evaluate(spark, numbers.plain_decimal, "x double", values) == expected


def test_ids_require_exactly_nine_ascii_digits(spark):
    # Synthetic identifiers.
    valid = ["000-00-0042", " 000 000 042 ", "000000042"]
    invalid = [
        None,
        "",
        "XXX-XX-0042",
        "000-00-042",
        "000-00-00420",
        "000–00–0042",
        "000-00-0042\n",
    ]
    assert (
        evaluate(spark, normalize_id, "id string", valid + invalid)
        == [42] * 3 + [None] * 7
    )


def test_ids_are_formatted_with_leading_zeros(spark):
    ids = [0, 42, 999_999_999, -1, 10**9, None]
    assert (
        evaluate(spark, format_id, "id bigint", ids)
        == ["000-00-0000", "000-00-0042", "999-99-9999"] + [None] * 3
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "25": 25,
                "25.0": 25,
                "-1": -1,
                "25.5": None,
                "3000000000": None,
                " 25": None,
                "n/a": None,
            },
        ),
        ("bigint", {"9007199254740993": 9007199254740993, "1.5E3": 1500}),
        (
            "double",
            {
                "0.5": 0.5,
                ".5": 0.5,
                "1,200": None,
                "nan": None,
                "inf": None,
                "1e999": None,
                "1d": None,
            },
        ),
        (
            "date",
            {
                "2020-02-29": day("2020-02-29"),
                "2019-02-29": None,
                "2020-2-9": None,
                "2020": None,
            },
        ),
        ("string", {"": None, " ": " "}),
    ],
)
def test_parsing_is_strict(spark, data_type, cases):
    assert evaluate(
        spark, lambda x: parsing.parse_as(x, data_type), "x string", cases
    ) == list(cases.values())


def test_fiscal_year_starts_in_october(spark):
    days = [day("2019-09-30"), day("2019-10-01")]
    assert evaluate(spark, dates.fiscal_year, "d date", days) == [2019, 2020]
    assert evaluate(spark, dates.fiscal_quarter, "d date", days) == [4, 1]
    start_dates = evaluate(
        spark,
        dates.period_start,
        "p string",
        [*dates.get_fiscal_year_periods(2020), "2020Q5", "Q1"],
    )
    assert start_dates == [
        *map(day, ["2019-10-01", "2020-01-01", "2020-04-01", "2020-07-01"]),
        None,
        None,
    ]


def test_timestamps_are_formatted_in_utc_regardless_of_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        formatted = evaluate(
            spark,
            lambda millis: dates.format_utc_timestamp(F.timestamp_millis(millis)),
            "s bigint",
            [1_604_212_200_900],
        )
    assert formatted == ["2020-11-01 06:30:00"]


def test_drug_names_are_normalized_and_known_variants_recoded(spark):
    names = ["BUPERNORPHINE", " Tramadol HCL ", "Aspirin", None]
    assert evaluate(spark, DEFAULT_DRUG_RULES.clean_name, "m string", names) == [
        "buprenorphine",
        "tramadol",
        "aspirin",
        None,
    ]


def test_factor_by_pattern_uses_first_match_in_factor_list(spark):
    names = ["TRAMADOL/butorphanol", "x-Bupernorphine", "aspirin", None]
    assert evaluate(spark, DEFAULT_DRUG_RULES.factor_by_pattern, "m string", names) == [
        7,
        30,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("rules", "unknown"),
    [(DEFAULT_DRUG_RULES, None), (DrugRules(keep_unknown_units=True), 2)],
)
def test_converts_dose_and_duration_units(spark, rules, unknown):
    doses = [(2.0, "mg"), (2.0, "mcg"), (math.inf, "mg"), (2.0, "g")]
    durations = [(2, "Week"), (2**31 - 1, "Month"), (2, "Year")]
    assert evaluate(spark, rules.milligrams, "d double, u string", doses) == [
        2,
        0.002,
        None,
        unknown,
    ]
    assert evaluate(spark, rules.days, "d int, u string", durations) == [
        14,
        30 * (2**31 - 1),
        unknown,
    ]


def test_boundary_dose_rounds_to_exact_mme_cutoff(spark):
    def compute_mme(drug, dose, unit):
        return round_mme(
            DEFAULT_DRUG_RULES.milligrams(dose, unit) * DEFAULT_DRUG_RULES.factor(drug)
        )

    assert evaluate(
        spark,
        compute_mme,
        "m string, d double, u string",
        [("tramadol", 1_200_000.0, "mcg")],
    ) == [120]


def test_parses_ingredient_lists(spark):
    products = [" A \\ b c\\\\ \\a", "\\", None]
    assert evaluate(spark, ingredients_of, "p string", products) == [
        ["a", "b c"],
        [],
        None,
    ]


def test_search_terms_are_matched_literally(spark):
    assert evaluate(
        spark,
        lambda x: text.contains_ignore_case(x, "A.%"),
        "x string",
        ["xa.%y", "ab%", None],
    ) == [True, False, None]


def test_published_screen_requires_two_items_in_last_two_clusters(spark):
    schema = ", ".join(f"ptsd_q{item}_6mo int" for item in range(1, 21))
    endorsed_sets = [{1, 6, 8, 15}, {1, 6, 8, 9, 15, 20}, {1, 8, 9, 15, 20}]
    rows = [
        tuple(2 if item in endorsed else None for item in range(1, 21))
        for endorsed in endorsed_sets
    ]
    assert evaluate(
        spark, lambda *_: PTSD_CHECKLIST.screen(LENIENT_MINIMUMS), schema, rows
    ) == [1, 1, 0]
    assert evaluate(
        spark, lambda *_: PTSD_CHECKLIST.screen(PUBLISHED_MINIMUMS), schema, rows
    ) == [0, 1, 0]


def test_supports_custom_questionnaires(spark):
    questionnaire = Questionnaire("mood.{}", {"low": (1, 2)}, endorsed_from=1)
    assert evaluate(
        spark,
        lambda *_: questionnaire.screen([2]),
        "`mood.1` int, `mood.2` int",
        [(1, 3), (0, 3)],
    ) == [1, 0]
    with pytest.raises(ValueError):
        questionnaire.screen([1, 1])


def test_sanitizes_column_names(spark):
    headers = ["Height (cm)", "Unnamed: 0", "<125% FPL", "%"]
    expected = ["height_cm", "unnamed_0", "125_fpl", ""]
    assert (
        list(map(safe_name, headers))
        == evaluate(spark, safe_name_of, "h string", headers)
        == expected
    )
    assert sanitize_headers(["a b", "A-B", "uid", "%"], taken=["UID"]) == [
        "a_b",
        "a_b_2",
        "uid_2",
        "column",
    ]
