"""Study outcomes for participants with and without each comorbidity.

All aggregations and joins before the final counts are keyed by patient, so tables bucketed by patient avoid a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.clinical.diagnoses import ADULT_PTSD, EligibilityRule
from wardline.clinical.study import OUTCOMES
from wardline.functions.text import blank_to_null


def collect_other_diagnoses(
    diagnoses: DataFrame, rule: EligibilityRule = ADULT_PTSD
) -> DataFrame:
    """Collect each eligible patient's distinct comorbidity codes, diagnosed at any age, into ``other_codes``."""
    other_code = F.when(~rule.has_code(), blank_to_null(F.col("icd_code")))
    patients = diagnoses.groupBy("patient_id").agg(
        F.bool_or(rule.qualifies()).alias("is_eligible"),
        F.collect_set(other_code).alias("other_codes"),
    )
    return patients.filter("is_eligible").drop("is_eligible")


def patient_outcomes(scored_study: DataFrame) -> DataFrame:
    """Return one row per enrolled patient, flagging outcomes that occurred in any of their enrollments."""
    enrolled = scored_study.dropna(subset="patient_id")
    return enrolled.groupBy("patient_id").agg(
        *(F.max(outcome).alias(outcome) for outcome in OUTCOMES)
    )


def outcome_counts(participants: DataFrame) -> DataFrame:
    """Count participants and cases of each outcome per ``icd_code``. The row with a null code holds the overall totals.

    ``participants`` is the join of ``collect_other_diagnoses`` and ``patient_outcomes``.
    """
    codes = F.explode(F.array_append("other_codes", F.lit(None).cast("string"))).alias(
        "icd_code"
    )
    case_counts = (F.sum(outcome).alias(outcome) for outcome in OUTCOMES)
    return (
        participants.select(codes, *OUTCOMES)
        .groupBy("icd_code")
        .agg(F.count("*").alias("patients"), *case_counts)
    )


def compute_risk_ratios(counts: DataFrame) -> DataFrame:
    """Compute the risk ratio per outcome and code from ``outcome_counts``; null if the risk without the code is 0."""
    totals = (
        counts.filter(F.col("icd_code").isNull())
        .select(F.struct("patients", *OUTCOMES))
        .scalar()
    )
    outcome_structs = (
        F.struct(
            F.lit(name).alias("outcome"),
            F.col(name).alias("cases"),
            F.col("everyone")[name].alias("all_cases"),
        )
        for name in OUTCOMES
    )
    code_counts = counts.dropna(subset="icd_code").withColumn("everyone", totals)
    comparison = code_counts.select("*", F.inline(F.array(*outcome_structs))).select(
        "outcome",
        "icd_code",
        "patients",
        "cases",
        (F.col("everyone.patients") - F.col("patients")).alias("other_patients"),
        (F.col("all_cases") - F.col("cases")).alias("other_cases"),
    )
    ratio = F.try_divide(
        F.col("cases") / F.col("patients"),
        F.try_divide("other_cases", "other_patients"),
    )
    return comparison.withColumn("risk_ratio", ratio)
