"""Outcomes, covariates and the analytic table for the six-month PTSD study.

The outcomes are ``ptsd``, a positive screen on the symptom checklist, and ``srb``, suicide-related behaviour,
defined as any suicidal ideation reported on item 9 of the PHQ-9.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import (
    clip,
    non_finite_to_null,
    flag,
    nan_to_null,
    row_sum,
)
from wardline.functions.questionnaires import LENIENT_MINIMUMS, PTSD_CHECKLIST
from wardline.operators.encoding import one_hot

OUTCOMES = ("ptsd", "srb")
NUMERIC_COVARIATES = (
    "age",
    "time_first_diagnosis_months",
    "alc_abuse",
    "beck_anxiety_bl",
    "social_support",
)
CONTINUOUS_COVARIATES = (
    "age",
    "social_support",
    "time_first_diagnosis_months",
    "beck_anxiety_bl",
)
CATEGORICAL_COVARIATES = ("income_cat", "ptsd_rx")
COVARIATES = (*NUMERIC_COVARIATES, *CATEGORICAL_COVARIATES)
# Predictors used in the hypothesis tests for each outcome.
OUTCOME_PREDICTORS = {"ptsd": COVARIATES, "srb": ("age", "income_cat")}
IDEATION_ITEM = "phq_q9_6mo"

# Indicator column for each income bracket relative to the federal poverty level (FPL), and the study medications.
INCOME_INDICATORS = {
    "<125% FPL": "income_under_125",
    "125%-200% FPL": "income_125_200",
    "200%-400% FPL": "income_200_400",
    "400%+ FPL": "income_400_plus",
}
STUDY_DRUGS = (
    "clonazepam",
    "midazolam",
    "nefazodone",
    "paroxetine",
    "phenelzine",
    "sertraline",
)
# Valid (min, max) score for each scale.
SCALE_RANGES = {
    "social_support": (0, 84),
    "beck_anxiety_bl": (0, 63),
    "phq_q9_6mo": (0, 3),
}


def with_outcomes(study: DataFrame) -> DataFrame:
    """Add both binary outcomes, treating missing answers as negative, and replace non-finite covariates with null."""
    return study.withColumns(
        _outcome_exprs()
        | {name: non_finite_to_null(F.col(name)) for name in NUMERIC_COVARIATES}
    )


def with_derivable_outcomes(df: DataFrame) -> DataFrame:
    """Add each missing outcome column whose required questionnaire columns are present."""
    required = {"ptsd": PTSD_CHECKLIST.item_names(), "srb": [IDEATION_ITEM]}
    present = set(df.columns)
    derivable = {
        name: expr
        for name, expr in _outcome_exprs().items()
        if name not in present and present >= {*required[name]}
    }
    return df.withColumns(derivable)


def outcome_group() -> Column:
    """Return a label combining both outcomes, e.g. ``PTSD, No SRB``."""
    labels = (
        F.when(F.col(name) == 1, name.upper()).otherwise(f"No {name.upper()}")
        for name in OUTCOMES
    )
    return F.concat_ws(", ", *labels)


def build_analytic_table(study: DataFrame) -> DataFrame:
    """Return one row per enrolment with outcomes, covariates and fixed one-hot columns, omitting questionnaire items."""
    return with_outcomes(study).select(
        "uid",
        *OUTCOMES,
        outcome_group().alias("outcome_group"),
        *NUMERIC_COVARIATES,
        *one_hot(F.col("income_cat"), INCOME_INDICATORS),
        *one_hot(F.col("ptsd_rx"), {drug: f"rx_{drug}" for drug in STUDY_DRUGS}),
    )


def clip_scales(
    study: DataFrame, ranges: Mapping[str, Sequence[float]] = SCALE_RANGES
) -> DataFrame:
    """Clip each scale to its valid range and record the number of clipped scores per row in ``clipped_values``."""
    clipped_count = row_sum(
        flag(~nan_to_null(F.col(name)).between(*bounds))
        for name, bounds in ranges.items()
    )
    clipped = {name: clip(F.col(name), *bounds) for name, bounds in ranges.items()}
    return study.withColumn("clipped_values", clipped_count).withColumns(clipped)


def _outcome_exprs() -> dict[str, Column]:
    return {
        "ptsd": PTSD_CHECKLIST.screen(LENIENT_MINIMUMS),
        "srb": flag(non_finite_to_null(F.col(IDEATION_ITEM)) >= 1),
    }
