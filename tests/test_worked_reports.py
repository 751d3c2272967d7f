"""Test audits and descriptive reports on small synthetic datasets against hand-calculated results."""

import math

import pytest

from tests.support import (
    assert_same_rows,
    make_prescription,
    make_transaction,
    write_tables,
)
from wardline.plans import (
    adverse_events,
    bmi,
    inventory,
    opioids,
    prescriptions,
    registry,
    study,
)


def records(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    """Patients 1, 2 and 7 are eligible. The others have a similar but non-matching code or a null age."""
    diagnoses = [
        (1, 1, "309.81", 17),
        (2, 1, "F43.10", 18),
        (3, 2, "F43.12", 40),
        (4, 2, "F43.12", 40),
        (5, 2, "309981", 41),
        (6, 3, "309981", 50),
        (7, 4, "f43.10", 30),
        (8, 5, "F43.11", None),
        (9, 6, "F43.101", 18),
        (10, 7, "309.81", 60),
    ]
    codes = [
        ("F43.12", "ICD-10", "Post-Traumatic Stress, chronic", "Mental disorder"),
        ("309.81", "ICD-9", None, "TRAUMATIC STRESS"),
        ("0010", "ICD-9", "Developmental delay", None),
        ("A00", "ICD-10", None, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("extract"),
        diagnoses=records("row_no patient_id icd_code age", diagnoses),
        icd_codes=records(
            "icd_code code_system long_description short_description", codes
        ),
        study_cohort=records(
            "uid patient_id", [("a", 1), ("b", 1), ("c", 3), ("d", None)]
        ),
    )


def test_eligibility_includes_age_18_and_attrition_deduplicates_enrollments(
    spark, extract
):
    eligible = [(1, 1, 18, "F43.10"), (2, 2, 40, "F43.12"), (7, 1, 60, "309.81")]
    assert_same_rows(registry.ptsd_eligible_patients(spark, extract), eligible)
    assert_same_rows(
        registry.ptsd_study_attrition(spark, extract), [(10, 7, 4, 3, 1, 2, 4, 2)]
    )


def test_adult_diagnosis_after_childhood_diagnosis_counts_as_repeat(spark, extract):
    expected = [(2, 1, "F43.10", 18), (3, 2, "F43.12", 40), (4, 2, "F43.12", 40)]
    assert_same_rows(registry.repeat_diagnosis_rows(spark, extract), expected)


def test_loose_pattern_adds_only_patients_without_exact_match(spark, extract):
    exact_matches = [
        ("309.81", True, 1, 1, 0),
        ("F43.10", True, 1, 1, 0),
        ("F43.12", True, 2, 1, 0),
    ]
    loose_matches = [("309981", False, 2, 2, 1), ("F43.101", False, 1, 1, 1)]
    assert_same_rows(
        registry.diagnosis_pattern_audit(spark, extract), exact_matches + loose_matches
    )


def test_code_search_matches_substrings_in_either_description(spark, extract):
    expected = [
        (
            "traumatic stress",
            "ICD-10",
            "F43.12",
            "post-traumatic stress, chronic",
            2,
            1,
        ),
        ("traumatic stress", "ICD-9", "309.81", "traumatic stress", 2, 2),
        ("mental", "ICD-10", "F43.12", "post-traumatic stress, chronic", 2, 1),
        ("mental", "ICD-9", "0010", "developmental delay", 0, 0),
    ]
    assert_same_rows(registry.diagnosis_code_search(spark, extract), expected)


@pytest.fixture(scope="module")
def sheets(tmp_path_factory):
    measurements = [
        (1, 1, 40, 200.0, 100.0),
        (1, 2, 50, math.nan, 80.0),
        (1, 3, 60, 200.0, 120.0),
    ]
    measurements += [
        (1, 4, 70, 200.0, 80.0),
        *[(2, 1, 40, 200.0, 100.0)] * 2,
        (2, 2, 50, None, 80.0),
    ]
    measurements += [
        (2, 3, 61, 200.0, 100.0),
        (2, 5, 20, 0.0, 70.0),
        (2, 6, None, 100.0, 30.125),
    ]
    contacts = [
        *[(1, 1, "555-0101", "A Street")] * 2,
        (1, None, None, None),
        (1, 2, "", "B Street"),
    ]
    contacts += [
        (2, 1, "555-0101", "A Street"),
        (2, None, None, None),
        (2, 2, None, "B Street"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("sheets"),
        height_weight=records(
            "snapshot_no patient_id age height_cm weight_kg", measurements
        ),
        contacts=records("snapshot_no patient_id phone_no address", contacts),
    )


def test_bmi_rounds_half_to_even_and_breaks_ties_by_patient_id(spark, sheets):
    expected_register = [
        (1, 40, 25.0, 1),
        (3, 61, 25.0, 2),
        (6, None, 30.12, 3),
        (2, 50, None, 4),
        (5, 20, None, 5),
    ]
    assert_same_rows(bmi.bmi_sorted_register(spark, sheets), expected_register)
    expected_highest = [
        (6, 1, 30.12, None, 100.0, 30.125),
        (1, 2, 25.0, 40, 200.0, 100.0),
    ]
    assert_same_rows(bmi.highest_bmi_patients(spark, sheets, count=2), expected_highest)


def test_reconciliation_treats_nan_and_null_as_equal(spark, sheets):
    expected = [
        (3, "changed", "age,weight_kg", 60, 61, 200.0, 200.0, 120.0, 100.0),
        (4, "removed", None, 70, None, 200.0, None, 80.0, None),
        (5, "added", None, None, 20, None, 0.0, None, 70.0),
        (6, "added", None, None, None, None, 100.0, None, 30.125),
    ]
    assert_same_rows(bmi.snapshot_reconcile_by_key(spark, sheets), expected)


def test_snapshot_diff_detects_removed_duplicate_and_empty_string_changed_to_null(
    spark, sheets
):
    expected = [
        (1, "555-0101", "A Street", 2, 1),
        (2, "", "B Street", 1, 0),
        (2, None, "B Street", 0, 1),
    ]
    assert_same_rows(bmi.contact_snapshots_equal(spark, sheets), expected)


def test_calendar_q4_maps_to_q1_of_next_fiscal_year(spark, tmp_path):
    lines = [(1, 10, "2019Q4", "PS", " Alpha\\ALPHA\\\\beta")] * 2
    lines += [
        (1, 11, "2019Q4", "C", "alpha"),
        (2, 20, "2019Q4", "ps", "alpha"),
        (3, 30, "2020Q3", "PS", "alpha"),
    ]
    lines += [(4, 40, "2020Q5", "PS", "alpha"), (5, 50, "2020Q1", "PS", None)]
    data_dir = write_tables(
        tmp_path,
        drug_reports=records("caseid primaryid report_period role_cod prod_ai", lines),
    )
    expected = [
        ("alpha", 2020, 1, 3, 2, 1),
        ("beta", 2020, 1, 1, 1, 1),
        ("alpha", 2020, 4, 1, 1, 1),
    ]
    assert_same_rows(adverse_events.ingredient_fiscal_counts(spark, data_dir), expected)


FORMULARY = records(
    "med_name emergency_status", [("urgent", "Yes"), ("ordinary", "No")]
)


@pytest.fixture(scope="module")
def wards(tmp_path_factory):
    """Machine 3 and the medication ``Urgent`` are missing from their lookup tables."""
    transactions = [
        make_transaction(1, "Refill", 9, "2019-12-31"),
        make_transaction(2, "Withdrawal", 0),
        make_transaction(3, "Refill", 9),
        make_transaction(3, "Refill", 9),
        make_transaction(4, "REFILL", 0, "2020-12-31"),
        make_transaction(5, "Refill", 5, medication="Urgent"),
        make_transaction(6, "Refill", 9, machine=2),
        make_transaction(7, "Withdrawal", -1, medication=None, machine=2),
        make_transaction(8, None, None, "2021-01-01", "ordinary", machine=3),
    ]
    machines = records(
        "machine_id department",
        [(1, "ward"), (1, "ward"), (1, "ICU"), (2, "ward"), (2, None)],
    )
    return write_tables(
        tmp_path_factory.mktemp("wards"),
        dispense_log=transactions,
        machines=machines,
        medications=FORMULARY,
    )


def test_stockout_counts_filter_by_year_and_crosstab_covers_all_dates(spark, wards):
    counts = [
        (1, "urgent", 3, 1, 1, 2),
        (1, "Urgent", 1, 0, 1, 0),
        (2, "urgent", 1, 0, 1, 0),
        (2, None, 1, 1, 0, 0),
    ]
    assert_same_rows(inventory.stockout_counts(spark, wards), counts)
    crosstab = [
        ("urgent", 1, 3, 1, 1),
        ("Urgent", 0, 1, 0, 2),
        ("ordinary", 0, 0, 1, 3),
    ]
    assert_same_rows(inventory.medication_type_crosstab(spark, wards), crosstab)


def test_shared_machine_counts_once_per_department(spark, wards):
    icu_rows = [("ICU", "Urgent", 1, 1, 1, False), ("ICU", "urgent", 2, 1, 1, True)]
    ward_rows = [("ward", "urgent", 1, 2, 2, True), ("ward", "Urgent", 2, 1, 1, False)]
    assert_same_rows(
        inventory.department_top_stockouts(spark, wards), icu_rows + ward_rows
    )


def test_enrichment_does_not_drop_or_duplicate_transactions(spark, wards):
    columns = ["transaction_id", "departments", "on_formulary", "emergency_status"]
    expected = [
        *((f"T{number}", "ICU; ward", True, "Yes") for number in range(1, 5)),
        ("T5", "ICU; ward", False, None),
    ]
    expected += [
        ("T6", "ward", True, "Yes"),
        ("T7", "ward", False, None),
        ("T8", None, True, "No"),
    ]
    assert_same_rows(inventory.dispense_enrich(spark, wards).select(columns), expected)


def test_column_profile_includes_duplicate_rows(spark, wards):
    expected = [
        ("transaction_id", "string", 0, 8, "T3", 2),
        ("machine_id", "bigint", 0, 3, "1", 6),
        ("line_no", "bigint", 0, 8, "3", 2),
        ("txn_day", "date", 0, 4, "2020-01-01", 6),
        ("medication", "string", 1, 3, "urgent", 6),
        ("txn_type", "string", 1, 3, "Refill", 5),
        ("amt_remaining", "int", 1, 4, "9", 4),
        ("uploaded_at", "timestamp", 9, 0, None, 0),
    ]
    assert_same_rows(inventory.dispense_column_profile(spark, wards), expected)


def test_tied_medications_get_same_advice_but_emergency_drugs_are_not_reduced(
    spark, tmp_path
):
    events = [
        ("Refill", name) for name in ("a", "a", "b", "b", "c", "ordinary", "urgent")
    ]
    events += [("Withdrawal", "a"), ("Withdrawal", "c")]
    transactions = [
        make_transaction(i, txn_type, 1, medication=name)
        for i, (txn_type, name) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path, dispense_log=transactions, machines=[], medications=FORMULARY
    )
    expected = [
        ("a", "increase"),
        ("b", "increase"),
        ("c", "keep"),
        ("ordinary", "reduce"),
        ("urgent", "keep"),
    ]
    assert_same_rows(
        inventory.restock_advice(spark, data_dir).select("medication", "advice"),
        expected,
    )


@pytest.fixture(scope="module")
def raw_feeds(tmp_path_factory):
    """Only patient 1 is in both feeds, with two identical rows in the first and three in the second."""
    first_rows = [
        *[make_prescription(1, "Tramadol HCL ", 100.0)] * 2,
        make_prescription(2, "tramadol er", 10.0),
    ]
    first_rows += [
        make_prescription(3, "tramadol", 1000.0),
        make_prescription(4, "ibuprofen", math.nan, "g", days=0),
    ]
    first_rows += [make_prescription(None, "None", 0.0, " ")]
    second_rows = [make_prescription("000-00-0001", "TRAMADOL", 50.0)] * 3
    second_rows += [make_prescription("XXX-XX-0002", "BUTORPHANOL", math.inf)]
    return write_tables(
        tmp_path_factory.mktemp("raw_feeds"), rx_first=first_rows, rx_second=second_rows
    )


def test_completeness_check_distinguishes_missing_from_invalid_values(spark, raw_feeds):
    first_counts = [
        ("patient_id", 1, 0, 5),
        ("visit_date", 0, 0, 6),
        ("medication", 1, 0, 5),
        ("dose", 1, 1, 4),
    ]
    first_counts += [
        ("dose_unit", 1, 1, 4),
        ("duration", 0, 1, 5),
        ("duration_unit", 0, 0, 6),
    ]
    second_counts = [("patient_id", 0, 1, 3), ("dose", 0, 1, 3)]
    second_counts += [
        (field, 0, 0, 4)
        for field in (
            "visit_date",
            "medication",
            "dose_unit",
            "duration",
            "duration_unit",
        )
    ]
    expected = [("first", *row) for row in first_counts] + [
        ("second", *row) for row in second_counts
    ]
    assert_same_rows(prescriptions.rx_completeness_check(spark, raw_feeds), expected)


def test_pattern_matches_opioid_missing_from_dictionary(spark, raw_feeds):
    expected = [
        ("first", "Tramadol HCL ", "tramadol", 2, 0.1, 0.1, True),
        ("first", "tramadol er", "tramadol er", 1, 0.0, 0.1, False),
        ("first", "tramadol", "tramadol", 1, 0.1, 0.1, True),
        ("first", "ibuprofen", "ibuprofen", 1, 0.0, 0.0, True),
        ("first", "None", "none", 1, 0.0, 0.0, True),
        ("second", "TRAMADOL", "tramadol", 3, 0.1, 0.1, True),
        ("second", "BUTORPHANOL", "butorphanol", 1, 7.0, 7.0, True),
    ]
    assert_same_rows(prescriptions.drug_recode_audit(spark, raw_feeds), expected)


def test_vocabulary_includes_rows_without_valid_id(spark, raw_feeds):
    expected = [
        (drug, True, False, "fewer") for drug in ("tramadol er", "ibuprofen", "none")
    ]
    expected += [
        ("tramadol", True, True, "fewer"),
        ("butorphanol", False, True, "fewer"),
    ]
    assert_same_rows(prescriptions.drug_vocabulary_compare(spark, raw_feeds), expected)


def test_side_by_side_joins_many_to_many_and_leaves_invalid_ids_unmatched(
    spark, raw_feeds
):
    joined = prescriptions.rx_side_by_side(spark, raw_feeds).select(
        "first_id", "second_id", "dual_enrollment"
    )
    unmatched_rows = [
        (2, None, 0),
        (3, None, 0),
        (4, None, 0),
        (None, None, 0),
        (None, "XXX-XX-0002", 0),
    ]
    assert_same_rows(joined, [(1, "000-00-0001", 1)] * 6 + unmatched_rows)


def test_unprescribed_opioids_have_zero_counts(spark, raw_feeds):
    unprescribed = ("buprenorphine", "butorphanol", "dihydrocodeine")
    expected = [
        (feed, drug, 0, 0) for feed in ("first", "second") for drug in unprescribed
    ]
    expected += [("first", "tramadol", 2, 2), ("second", "tramadol", 1, 1)]
    assert_same_rows(opioids.opioid_frequency_by_feed(spark, raw_feeds), expected)


def test_opioid_shares_and_labels_by_enrollment(spark, raw_feeds):
    first_only = [
        ("first_only", 1, 1, 1 / 3, "1 (33.33%)"),
        ("first_only", 0, 2, 2 / 3, "2 (66.67%)"),
    ]
    expected = [*first_only, ("dual", 1, 1, 1.0, "1 (100.00%)")]
    assert_same_rows(opioids.opioid_share_by_enrollment(spark, raw_feeds), expected)


def test_histogram_has_one_bin_for_single_value_series(spark, raw_feeds):
    bin_counts = [2, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    expected = [
        ("first_only", i, 10.0 * i, 10.0 * i + 10, count)
        for i, count in enumerate(bin_counts)
    ]
    expected += [("second", 0, 5.0, 5.0, 1), ("dual_total", 0, 15.0, 15.0, 1)]
    assert_same_rows(opioids.mme_histogram(spark, raw_feeds), expected)


@pytest.fixture(scope="module")
def participants(tmp_path_factory):
    """Participant a has both outcomes, b just meets the PTSD screening threshold, and c to g have no PTSD answers."""

    def make_answers(values):
        return {f"ptsd_q{item}_6mo": value for item, value in values.items()}

    columns = "uid age social_support phq_q9_6mo alc_abuse income_cat"
    a, b = records(
        columns,
        [
            ("a", 30.0, 84.0, 1.0, 1.0, "low"),
            ("b", math.nan, math.nan, math.inf, math.nan, "Low"),
        ],
    )
    other_rows = zip(
        "cdefg",
        (20.0, 21.0, 22.0, 23.0, 26.0),
        (-1.0, 21.0, 22.0, 23.0, 99.0),
        strict=True,
    )
    rows = [
        a | make_answers(dict.fromkeys(range(1, 21), 2)),
        b | make_answers({1: 1, 5: 2, 6: 2, 14: 2, 15: 4}),
    ]
    rows += records(columns, [(*row, 0.99, 0.0, None) for row in other_rows])
    return write_tables(tmp_path_factory.mktemp("participants"), study_cohort=rows)


def test_one_item_per_cluster_meets_only_lenient_screening_criteria(
    spark, participants
):
    expected = [
        ("a", 20, 40, 40, 2, 5, 2, 7, 6, 1, 1),
        ("b", 5, 11, None, 4, 1, 1, 1, 1, 1, 0),
    ]
    expected += [(uid, 0, 0, None, None, 0, 0, 0, 0, 0, 0) for uid in "cdefg"]
    assert_same_rows(study.questionnaire_scores(spark, participants), expected)


def test_clips_infinity_but_not_nan(spark, participants):
    clipped = (
        study.study_clip_ranges(spark, participants)
        .filter("uid IN ('a', 'b', 'c', 'g')")
        .drop("beck_anxiety_bl")
    )
    assert_same_rows(
        clipped,
        [
            ("a", 84.0, 1.0, 0),
            ("b", None, 3.0, 1),
            ("c", 0.0, 0.99, 1),
            ("g", 84.0, 0.99, 1),
        ],
    )


def test_category_counts_include_missing_values(spark, participants):
    expected = [
        ("alc_abuse", "1", 1),
        ("alc_abuse", "0", 5),
        ("alc_abuse", None, 1),
        ("ptsd_rx", None, 7),
    ]
    expected += [
        ("income_cat", "low", 1),
        ("income_cat", "Low", 1),
        ("income_cat", None, 5),
    ]
    assert_same_rows(study.study_category_counts(spark, participants), expected)


def test_outcome_tabulations(spark, participants):
    tabulations = {
        "ptsd": [(None, 1, None, 2), (None, 0, None, 5)],
        "srb": [(None, None, 1, 1), (None, None, 0, 6)],
        "ptsd,srb": [(None, 1, 1, 1), (None, 1, 0, 1), (None, 0, 0, 5)],
        "income_cat,ptsd": [
            ("low", 1, None, 1),
            ("Low", 1, None, 1),
            (None, 0, None, 5),
        ],
        "income_cat,ptsd,srb": [("low", 1, 1, 1), ("Low", 1, 0, 1), (None, 0, 0, 5)],
    }
    expected = [(name, *row) for name, rows in tabulations.items() for row in rows]
    assert_same_rows(study.study_outcome_counts(spark, participants), expected)


def test_mean_requires_one_value_and_stddev_requires_two(spark, participants):
    age_stats = (
        study.study_grouped_stats(spark, participants)
        .filter("variable = 'age'")
        .drop("variable")
    )
    assert_same_rows(
        age_stats,
        [(1, 1, 1, 30.0, None), (1, 0, 0, None, None), (0, 0, 5, 22.4, math.sqrt(5.3))],
    )


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark, participants):
    expected = [
        ("age", 0, 0, 5, 21.0, 22.0, 23.0, 20.0, 26.0, 0),
        ("age", 1, 1, 1, 30.0, 30.0, 30.0, 30.0, 30.0, 0),
        ("social_support", 0, 0, 5, 21.0, 22.0, 23.0, 21.0, 23.0, 2),
        ("social_support", 1, 1, 1, 84.0, 84.0, 84.0, 84.0, 84.0, 0),
    ]
    assert_same_rows(study.study_box_stats(spark, participants), expected)
