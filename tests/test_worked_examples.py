"""Test jobs on small synthetic edge-case datasets against hand-calculated results."""

import math

import pytest

from tests.support import (
    assert_same_rows,
    day,
    make_prescription,
    make_transaction,
    write_tables,
)
from wardline.plans import adverse_events, inventory, opioids, prescriptions, study
from wardline.sources.store import Store


def second_id(number):
    return f"000-00-{number:04d}"


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Patients 1 and 2 are only in the first feed, 3 to 6 in both, and 7 only in the second. Tramadol is 0.1 MME/mg."""
    first_rows = [
        make_prescription(1, "tramadol", 1200.0)
        | {"deceased": 1, "age": 70.0, "height": 170.0},
        make_prescription(2, "tramadol", 1199.0)
        | {"deceased": 0, "age": 79.9, "height": 180.0},
        make_prescription(2, "tramadol", 1199.0)
        | {"deceased": 0, "age": 79.9, "height": 180.0},
        make_prescription(3, " Tramadol HCL", 600.0, days=30)
        | {"deceased": 1, "age": 75.0, "weight": 90.0},
        make_prescription(3, "ibuprofen", 400.0, start="2019-06-01")
        | {"age": 74.0, "weight": math.nan},
        make_prescription(4, "bupernorphine", 4000.0, "mcg", days=30)
        | {"deceased": 0, "age": 80.0, "weight": 70.0},
        make_prescription(5, "ibuprofen", 9000.0) | {"deceased": 0},
        make_prescription(6, "ibuprofen", 1.0) | {"deceased": 2},
        make_prescription(None, "tramadol", 9000.0),
    ]
    second_rows = [
        make_prescription(second_id(3), "TRAMADOL", 600.0, days=30),
        make_prescription(
            second_id(4), "BUTORPHANOL", 20.0, start="2019-01-02", days=30
        ),
        make_prescription(second_id(5), "TRAMADOL", 5.0, "g"),
        make_prescription(second_id(6), "IBUPROFEN", 1.0),
        make_prescription(second_id(7), "DIHYDROCODEINE", 480.0),
        make_prescription("XXX-XX-0001", "TRAMADOL", 9000.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("feeds"), rx_first=first_rows, rx_second=second_rows
    )


def test_opioid_rates(spark, feeds):
    expected = [
        ("first_only", 2, 7, 28.57),
        ("second_only", 1, 7, 14.29),
        ("dual", 4, 7, 57.14),
        ("first_only_opioid", 2, 2, 100.0),
        ("dual_second_opioid", 3, 4, 75.0),
        ("dual_either_opioid", 3, 4, 75.0),
        ("dual_both_opioid", 2, 4, 50.0),
    ]
    assert_same_rows(opioids.dual_enrollment_opioid_rates(spark, feeds), expected)


def test_high_dose_includes_exactly_120_mme_and_ignores_duplicates(spark, feeds):
    expected = [
        (1, 120.0, 0.0, 120.0, "first"),
        (3, 60.0, 60.0, 120.0, "total_only"),
        (4, 120.0, 140.0, 260.0, "both"),
        (7, 0.0, 120.0, 120.0, "second"),
    ]
    assert_same_rows(opioids.high_dose_patients(spark, feeds), expected)
    rates = [
        ("first_only", 1, 2, 50.0),
        ("second_only", 1, 1, 100.0),
        ("dual", 2, 4, 50.0),
    ]
    assert_same_rows(
        opioids.high_dose_rates(spark, feeds), [*rates, ("dual_total_only", 1, 4, 25.0)]
    )


def test_overlap_is_flagged_at_30_days_but_not_29(spark, feeds):
    assert_same_rows(
        opioids.opioid_overlap_days(spark, feeds),
        [
            (3, 30, day("2019-01-01"), day("2019-01-30"), True),
            (4, 29, day("2019-01-02"), day("2019-01-30"), False),
        ],
    )


def test_same_opioid_matches_across_spellings(spark, feeds):
    assert_same_rows(
        opioids.same_opioid_both_feeds(spark, feeds), [(3, "tramadol", 1, 1, 0)]
    )


def test_review_list(spark, feeds):
    assert_same_rows(
        opioids.opioid_review_list(spark, feeds),
        [
            (1, 10, 120.0, 0, 0),
            (3, 30, 120.0, 30, 1),
            (4, 31, 260.0, 29, 0),
            (7, 10, 120.0, 0, 0),
        ],
    )


def test_crude_mortality(spark, feeds):
    first_only = [(0, 0, 1, 1, 1, 100.0), (0, 0, 0, 1, 0, 0.0)]
    assert_same_rows(
        opioids.opioid_mortality_rates(spark, feeds),
        [*first_only, (1, 1, 1, 2, 1, 50.0), (1, 0, 0, 1, 0, 0.0)],
    )


def test_age_standardized_mortality_ratio(spark, feeds):
    expected = [
        ("same_opioid", 1, 1, 1.0, 2 / 3, 1.5),
        ("different_opioids", 1, 0, 0.0, 0.0, None),
        ("other_dual", 1, 0, 0.0, 0.0, None),
        ("first_only", 2, 1, 0.5, 4 / 3, 0.75),
    ]
    assert_same_rows(opioids.same_opioid_mortality(spark, feeds), expected)


def test_profile_uses_latest_finite_value_per_measurement(spark, feeds, tmp_path):
    empty_stats = (0, None, None, None, None)
    expected = [
        ("first_only", "age", 2, 2, 74.95, 9.9 / math.sqrt(2), 70.0, 79.9),
        ("first_only", "height", 2, 2, 175.0, math.sqrt(50), 170.0, 180.0),
        ("first_only", "weight", 2, *empty_stats),
        ("dual", "age", 4, 2, 77.0, math.sqrt(18), 74.0, 80.0),
        ("dual", "height", 4, *empty_stats),
        ("dual", "weight", 4, 2, 80.0, math.sqrt(200), 70.0, 90.0),
        *(
            ("second_only", variable, 1, *empty_stats)
            for variable in ("age", "height", "weight")
        ),
    ]
    assert_same_rows(
        opioids.enrollment_patient_profile(spark, feeds, output=str(tmp_path)), expected
    )
    assert (3, "dual", 74.0, None, 90.0) in Store(spark, tmp_path).latest(
        "patients"
    ).collect()


def test_high_dose_episodes_preserve_precision_with_extreme_doses(spark, tmp_path):
    rows = [
        make_prescription(1, "tramadol", 1e14, days=30),
        make_prescription(1, "tramadol", 1e31, start="2019-01-05", days=2),
    ]
    rows += [
        make_prescription(2, "buprenorphine", 1e308, days=2),
        make_prescription(2, "tramadol", 5e-324),
    ]
    rows += [
        make_prescription(3, "tramadol", 1199.99991),
        make_prescription(3, "tramadol", 0.00009, days=4),
    ]
    episodes = opioids.high_dose_episodes(
        spark, write_tables(tmp_path, rx_first=rows, rx_second=[])
    )
    assert_same_rows(
        episodes.select("patient_id", "day_count", "peak_mme"),
        [(1, 30, 1e30), (2, 2, math.inf), (3, 4, 120.0)],
    )


def test_supply_export(spark, tmp_path):
    rows = [make_prescription(1234, "a", 1.0, start="2020-02-27", days=3)] * 2
    rows += [
        make_prescription(1234, "b", 1.0, start="2020-03-01", days=0),
        make_prescription(10**9, "too long an id", 1.0),
    ]
    assert_same_rows(
        prescriptions.rx_supply_export(spark, write_tables(tmp_path, rx_first=rows)),
        [
            ("000-00-1234", "a", "2020-02-27", "2020-02-29", None),
            ("000-00-1234", "b", "2020-03-01", None, 3),
        ],
    )


def test_replace_values_matches_whole_cells_in_all_string_columns_without_chaining(
    spark, tmp_path
):
    first_rows = [
        make_prescription(7, "tramadol HCL", 1.0, "MG"),
        make_prescription(None, " TRAMADOL", None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        rx_first=first_rows,
        rx_second=[make_prescription("None", "day", 2.0, "")],
    )
    columns = [
        "feed",
        "patient_id",
        "medication",
        "medication_dose_unit",
        "replaced_cells",
    ]
    visit_date = day("2019-01-01")
    assert_same_rows(
        prescriptions.rx_replace_values(spark, data_dir),
        [
            ("first", "7", visit_date, "tramadol", 1.0, "mg", 10, "Day", 2),
            ("first", None, visit_date, " TRAMADOL", None, None, 10, "Day", 0),
            ("second", None, visit_date, "Day", 2.0, None, 10, "Day", 3),
        ],
    )
    result = prescriptions.rx_replace_values(
        spark, data_dir, replacements={"day": "None", "None": "x", "": ""}
    )
    assert ("second", "x", "None", "", 2) in result.select(columns).collect()


@pytest.fixture(scope="module")
def log(tmp_path_factory):
    """Write a dispensing log and formulary. 2020-01-06 and 2020-02-03 are Mondays."""
    rows = [
        make_transaction(1, "Refill", 4, "2019-12-31"),
        make_transaction(2, "Withdrawal", 0, "2020-01-02"),
        make_transaction(3, "Withdrawal", -1, "2020-01-03"),
        make_transaction(4, "Refill", 10, "2020-01-06"),
        make_transaction(4, "Refill", 10, "2020-01-06"),
        make_transaction(5, "Withdrawal", 7, "2020-01-07"),
        make_transaction(6, "Withdrawal", 3, "2020-01-08"),
        make_transaction(7, "Refill", 6, "2020-02-03"),
        make_transaction(8, "Withdrawal", 0, "2020-12-31"),
        make_transaction(9, "Withdrawal", 0, "2020-03-01", medication="ordinary"),
        make_transaction(10, "Refill", 5, "2020-02-04", machine=2),
    ]
    formulary = [
        {"med_name": "urgent", "emergency_status": "Yes"},
        {"med_name": "ordinary", "emergency_status": "No"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("log"), dispense_log=rows, medications=formulary
    )


def test_empty_spells_include_closed_and_open_intervals(spark, log):
    assert_same_rows(
        inventory.emergency_empty_spells(spark, log),
        [
            ("T2", 1, "urgent", day("2020-01-02"), 2, day("2020-01-06"), 4),
            ("T8", 1, "urgent", day("2020-12-31"), 1, None, None),
        ],
    )


def test_stockout_distribution_includes_zero_counts_and_all_machine_rollup(spark, log):
    assert_same_rows(
        inventory.stockout_distribution(spark, log),
        [(1, 2, 1), (1, 0, 1), (2, 1, 1), (None, 3, 1), (None, 0, 1)],
    )


def test_calendar_trends_in_leap_year(spark, log):
    trends = inventory.stockout_calendar_trends(spark, log)
    buckets = [
        ("weekday", 1, 2, 52),
        ("weekday", 2, 1, 52),
        ("month", 1, 1, 31),
        ("month", 2, 2, 29),
    ]
    expected = [
        ("urgent", *bucket, count, count / days, count / days * 122)
        for *bucket, count, days in buckets
    ]
    assert_same_rows(trends.filter("stockouts > 0"), expected)
    assert trends.count() == 19


def test_stockout_replay_at_different_capacities(spark, log):
    replayed = inventory.stockout_replay(spark, log, space_percents=[25, 50, 100, 200])
    assert_same_rows(
        replayed.filter(
            "machine_id = 1 AND (medication = 'urgent' OR space_percent = 50)"
        ).drop("machine_id"),
        [
            ("urgent", 25, 3, 3, day("2020-01-07"), 13, 4, 3),
            ("urgent", 50, 5, 2, day("2020-01-08"), 13, 3, 5),
            ("urgent", 100, 10, 1, day("2020-12-31"), 13, 3, 10),
            ("urgent", 200, 20, 0, None, 13, 0, 7),
            ("ordinary", 50, 1, 0, None, 0, 0, 1),
        ],
    )


@pytest.fixture(scope="module")
def reports(tmp_path_factory):
    lines = [
        (1, 10, "2019Q1", "PS", "PHENYTOIN"),
        (1, 11, "2019Q2", "C", "Fosphenytoin\\Alpha"),
        (1, 11, "2019Q2", "PS", "beta"),
        (1, 11, "2019Q2", "C", "beta"),
        (1, 11, "2019Q2", "C", "Zeta"),
        (1, 11, "2019Q2", "C", ""),
        (2, 20, "2019Q1", "PS", "PHENYTOIN"),
        (2, 21, "2019Q1", "PS", "ALPHA"),
    ]
    rows = [
        dict(zip(("caseid", "primaryid", "report_period", "role_cod", "prod_ai"), line))
        for line in lines
    ]
    return write_tables(
        tmp_path_factory.mktemp("reports"), drug_reports=rows, inbox_files=[]
    )


def test_co_reported_ingredients(spark, reports):
    assert_same_rows(
        adverse_events.ingredient_co_reports(spark, reports),
        [("alpha", 1, 2, 2 / 3), ("beta", 1, 1, 4 / 3), ("zeta", 1, 1, 4 / 3)],
    )


def test_ingredient_name_matches(spark, reports):
    assert_same_rows(
        adverse_events.ingredient_name_matches(spark, reports),
        [("PHENYTOIN", 2, 2, False), ("Fosphenytoin\\Alpha", 1, 1, True)],
    )


def test_case_series_filters_on_latest_case_version(spark, reports):
    assert_same_rows(
        adverse_events.adverse_event_case_series(spark, reports),
        [(1, 11, 2, "2019Q1", False, "Zeta; beta")],
    )


@pytest.fixture(scope="module")
def cohort(tmp_path_factory):
    ages_and_answers = [(20.0, 0), (20.0, 0), (25.0, 9), (40.0, None), (math.nan, None)]
    rows = [
        {"uid": str(n), "age": age, "ptsd_q1_6mo": answer}
        for n, (age, answer) in enumerate(ages_and_answers)
    ]
    return write_tables(tmp_path_factory.mktemp("cohort"), study_cohort=rows)


def test_numeric_summary(spark, cohort):
    summary = {
        row.variable: row for row in study.ptsd_numeric_summary(spark, cohort).collect()
    }
    age = summary["age"]
    unanswered = summary["social_support"]
    assert (
        age.value_count,
        age.mean,
        age.min_value,
        age.max_value,
        age.distinct_values,
    ) == (4, 26.25, 20, 40, 3)
    assert age.sd == pytest.approx(math.sqrt(268.75 / 3), abs=0.005)
    assert (unanswered.value_count, unanswered.mean) == (0, None)


def test_item_counts_include_null_and_out_of_range_answers(spark, cohort):
    counts = [
        row[1:]
        for row in study.questionnaire_item_counts(spark, cohort).collect()
        if row[0] == "ptsd_q1_6mo"
    ]
    assert_same_rows(counts, [("0", 2), ("9", 1), (None, 2)])


def test_last_histogram_bin_includes_upper_bound(spark, cohort):
    age_histogram = study.study_histograms(spark, cohort, bins=4).filter(
        "variable = 'age'"
    )
    assert_same_rows(
        age_histogram.select("bin_no", "frequency"), [(0, 2), (1, 1), (2, 0), (3, 1)]
    )
