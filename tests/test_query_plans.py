"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.support import get_physical_plan
from wardline.cli import discover_jobs
from wardline.clinical.adverse_events import extract_ingredient_lines
from wardline.plans import bmi, inventory, opioids, study
from wardline.sources.tables import read_table

JOINING_JOBS = [
    "bmi_sorted_register",
    "department_top_stockouts",
    "diagnosis_code_search",
    "dispense_enrich",
    "drug_vocabulary_compare",
    "early_refills",
    "emergency_empty_spells",
    "ingredient_co_reports",
    "machine_space_reallotment",
    "mme_density_tail",
    "rx_side_by_side",
    "rx_supply_export",
]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", JOINING_JOBS)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, sample_data, name):
    plan = get_physical_plan(discover_jobs()[name](spark, sample_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )


def test_four_cohorts_share_one_join(spark, sample_data):
    plan = get_physical_plan(bmi.build_contact_lists(spark, sample_data, 1))
    assert plan.count("Join ") == 1 and plan.count("EqualTo(snapshot_no,1)") == 2


def test_extract_pushes_down_filter_without_shuffle(spark, sample_data):
    plan = get_physical_plan(
        extract_ingredient_lines(read_table(spark, sample_data, "drug_reports"))
    )
    assert count_shuffles(plan) == 0 and "In(report_period" in plan


def test_year_filter_is_pushed_down_and_unused_columns_are_pruned(spark, sample_data):
    plan = get_physical_plan(inventory.stockout_distribution(spark, sample_data))
    assert (
        "GreaterThanOrEqual(txn_day,2020-01-01)" in plan and "uploaded_at" not in plan
    )


def test_questionnaire_scoring_does_not_shuffle(spark, sample_data):
    assert (
        count_shuffles(
            get_physical_plan(study.questionnaire_scores(spark, sample_data))
        )
        == 0
    )


def test_feeds_are_linked_without_a_join(spark, sample_data):
    plan = get_physical_plan(opioids.high_dose_patients(spark, sample_data))
    assert "Join" not in plan and count_shuffles(plan) == 3


def test_opioid_rates_read_only_ids_and_drug_names(spark, sample_data):
    plan = get_physical_plan(opioids.dual_enrollment_opioid_rates(spark, sample_data))
    assert count_shuffles(plan) == 2 and "visit_date" not in plan and "dose" not in plan


def test_snapshots_are_shuffled_once_each(spark, sample_data):
    assert (
        count_shuffles(
            get_physical_plan(bmi.snapshot_reconcile_by_key(spark, sample_data))
        )
        == 2
    )
