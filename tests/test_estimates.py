"""Approximate jobs stay within their documented error bounds of the exact results."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of, run_sql
from wardline.clinical.adverse_events import estimate_cases, merge_quarterly_sketches
from wardline.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_frequent_values,
)
from wardline.plans.adverse_events import (
    approx_cases_per_ingredient,
    approx_frequent_drug_names,
)
from wardline.plans.opioids import approx_mme_quantiles
from wardline.plans.opioids_sql import PATIENTS_CTE
from wardline.sources.store import Store

LINES_WITH_INGREDIENT_SQL = "(SELECT *, lower(trim(prod_ai)) AS ingredient FROM drug_reports WHERE trim(prod_ai) <> '')"


def test_quarterly_and_merged_case_estimates_are_within_tolerance(
    spark, large_sample_data, tmp_path
):
    estimates = rows_of(
        approx_cases_per_ingredient(spark, large_sample_data, output=str(tmp_path))
    )
    counts_sql = "count(*), count(DISTINCT caseid)"
    exact_counts = run_sql(
        f"SELECT ingredient, report_period, {counts_sql} FROM {LINES_WITH_INGREDIENT_SQL} GROUP BY 1, ROLLUP (2)",
        large_sample_data,
    )

    year_sketches_df = (
        Store(spark, tmp_path)
        .latest("sketches")
        .filter(F.col("report_period") >= "2020Q1")
    )
    estimates += rows_of(estimate_cases(merge_quarterly_sketches(year_sketches_df)))
    exact_year_counts = run_sql(
        f"SELECT ingredient, {counts_sql} FROM {LINES_WITH_INGREDIENT_SQL} WHERE report_period >= '2020Q1' GROUP BY 1",
        large_sample_data,
    )

    for (*key_and_line_count, estimate), (*expected, exact_cases) in zip(
        estimates, rows_of(exact_counts) + rows_of(exact_year_counts), strict=True
    ):
        assert key_and_line_count == expected
        assert abs(estimate - exact_cases) <= max(2, 0.05 * exact_cases)


@pytest.mark.parametrize("size", [700, 50_000])
def test_distinct_estimate_ignores_duplicates_and_order(spark, size):
    def estimate_distinct_ids(df):
        return df.agg(distinct_estimate(distinct_sketch(F.col("id")))).first()[0]

    ids_df = spark.range(size, numPartitions=1)
    assert (
        estimate_distinct_ids(ids_df)
        == estimate_distinct_ids(ids_df.union(ids_df).repartition(5))
        == pytest.approx(size, rel=0.03)
    )


def test_frequent_drug_names_are_included_and_rare_names_excluded(
    spark, large_sample_data
):
    sql = "SELECT lower(trim(drugname)), count(*) FROM drug_reports WHERE trim(drugname) <> '' GROUP BY 1"
    exact_counts = dict(rows_of(run_sql(sql, large_sample_data)))
    total = sum(exact_counts.values())
    estimates = rows_of(approx_frequent_drug_names(spark, large_sample_data))
    assert {name for name, count in exact_counts.items() if count >= 0.002 * total} <= {
        name for name, *_ in estimates
    }
    for name, estimate, total_rows in estimates:
        assert (
            exact_counts[name] >= 0.001 * total
            and abs(estimate - exact_counts[name]) <= 0.001 * total
            and total_rows == total
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 50 == 0, "frequent")
        .when(row_id % 110 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    ((name, estimate, total),) = rows_of(
        find_frequent_values(
            spark.range(200_000, numPartitions=6).select(value.alias("v")), "v", 0.02
        )
    )
    assert (name, total) == ("frequent", 200_000) and abs(estimate - 4_000) <= 800


def test_quantile_estimates_are_within_rank_error_bound(spark, large_sample_data):
    totals_by_enrollment = defaultdict(list)
    for enrollment, mme in rows_of(
        run_sql(
            f"WITH {PATIENTS_CTE} SELECT enrollment, mme_total FROM linked",
            large_sample_data,
        )
    ):
        bisect.insort(totals_by_enrollment[enrollment], mme)
    estimates = rows_of(approx_mme_quantiles(spark, large_sample_data))
    assert len(estimates) == 5 * len(totals_by_enrollment)
    for enrollment, percentile, patient_count, mme in estimates:
        values = totals_by_enrollment[enrollment]
        tolerance = 0.001 * patient_count + 1
        assert patient_count == len(values) and mme in values
        min_rank = bisect.bisect_left(values, mme) + 1
        max_rank = bisect.bisect_right(values, mme)
        assert (
            min_rank - tolerance
            <= patient_count * percentile / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize(
    "job",
    [approx_cases_per_ingredient, approx_frequent_drug_names, approx_mme_quantiles],
)
def test_empty_input_returns_no_estimates(spark, empty_data, job):
    assert rows_of(job(spark, empty_data)) == []
