"""Study eligibility, derived from a registry with one row per recorded diagnosis."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import contains_ignore_case, get_matching_labels
from wardline.operators.joins import join_lookup

# ICD-9 and ICD-10 codes for post-traumatic stress disorder, and the minimum age for participation.
PTSD_CODES = ("309.81", "F43.10", "F43.11", "F43.12")
ADULT_AGE = 18


@dataclass(frozen=True)
class EligibilityRule:
    """A diagnosis qualifies if it exactly matches one of ``codes`` and was made at ``min_age`` or later."""

    codes: Sequence[str] = PTSD_CODES
    min_age: int = ADULT_AGE

    def has_code(self) -> Column:
        return F.col("icd_code").isin(*self.codes)

    def is_old_enough(self) -> Column:
        return F.col("age") >= self.min_age

    def qualifies(self) -> Column:
        return self.has_code() & self.is_old_enough()


ADULT_PTSD = EligibilityRule()


def eligible_patients(
    diagnoses: DataFrame, rule: EligibilityRule = ADULT_PTSD
) -> DataFrame:
    """Aggregate qualifying diagnoses per patient: row count, youngest age and distinct codes."""
    return (
        diagnoses.filter(rule.qualifies())
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("qualifying_rows"),
            F.min("age").alias("youngest_age"),
            F.array_join(F.sort_array(F.collect_set("icd_code")), ",").alias("codes"),
        )
    )


def lost_patients(
    diagnoses: DataFrame, study: DataFrame, rule: EligibilityRule = ADULT_PTSD
) -> DataFrame:
    """Return the eligible patients who have no row in the study."""
    return eligible_patients(diagnoses, rule).join(
        study.select("patient_id").distinct(), "patient_id", "left_anti"
    )


def compute_attrition(
    diagnoses: DataFrame, study: DataFrame, rule: EligibilityRule = ADULT_PTSD
) -> DataFrame:
    """Summarize row and patient attrition from registry to study in one row, using a single per-patient aggregation."""
    registry = diagnoses.select(
        "patient_id",
        F.lit(True).alias("recorded"),
        rule.qualifies().alias("qualifying"),
    )
    enrollments = study.select("patient_id", F.lit(True).alias("enrolled"))
    patients = (
        registry.unionByName(enrollments, allowMissingColumns=True)
        .groupBy("patient_id")
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in ("recorded", "qualifying", "enrolled")
            )
        )
    )
    is_eligible = F.col("qualifying") > 0
    is_enrolled = F.col("enrolled") > 0
    return patients.agg(
        F.sum("recorded").alias("diagnosis_rows"),
        F.count_if(F.col("recorded") > 0).alias("registry_patients"),
        F.sum("qualifying").alias("qualifying_rows"),
        F.count_if(is_eligible).alias("eligible_patients"),
        F.count_if(is_eligible & is_enrolled).alias("followed_patients"),
        F.count_if(is_eligible & ~is_enrolled).alias("lost_patients"),
        F.sum("enrolled").alias("study_rows"),
        F.sum(F.when(~is_eligible, F.col("enrolled"))).alias("unmatched_study_rows"),
    ).fillna(0)


def find_repeat_diagnoses(
    diagnoses: DataFrame, rule: EligibilityRule = ADULT_PTSD
) -> DataFrame:
    """Return the qualifying rows of patients diagnosed more than once, counting diagnoses at any age."""
    repeat_patients = (
        diagnoses.filter(rule.has_code())
        .groupBy("patient_id")
        .count()
        .filter(F.col("count") > 1)
    )
    return join_lookup(
        diagnoses.filter(rule.qualifies()), repeat_patients, ["patient_id"], "left_semi"
    )


def audit_pattern(
    diagnoses: DataFrame, pattern: str, rule: EligibilityRule = ADULT_PTSD
) -> DataFrame:
    """Summarize each code matching a regex, counting the extra patients that the exact code list would exclude.

    The pattern is not anchored, and ``.`` matches any character except a line feed.
    """
    matches = (
        diagnoses.filter(
            rule.is_old_enough() & F.col("icd_code").rlike(f"(?d){pattern}")
        )
        .groupBy("icd_code", "patient_id")
        .count()
    )
    eligible = (
        diagnoses.filter(rule.qualifies())
        .select("patient_id", F.lit(True).alias("eligible"))
        .distinct()
    )
    return (
        join_lookup(matches, eligible, ["patient_id"])
        .groupBy("icd_code", rule.has_code().alias("is_exact"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("patients"),
            F.count_if(F.col("eligible").isNull()).alias("extra_patients"),
        )
    )


def search_codes(codes: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return one row per keyword and code whose long or short description contains it, ignoring case."""
    long_desc = F.col("long_description")
    short_desc = F.col("short_description")
    matched_keywords = get_matching_labels(
        {
            keyword: contains_ignore_case(long_desc, keyword)
            | contains_ignore_case(short_desc, keyword)
            for keyword in keywords
        }
    )
    description = F.lower(F.coalesce(long_desc, short_desc)).alias("description")
    return codes.select(
        F.explode(matched_keywords).alias("keyword"),
        "code_system",
        "icd_code",
        description,
    )


def with_usage_counts(codes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add the registry's row count and distinct patient count for each ``icd_code``."""
    usage = (
        join_lookup(
            diagnoses.dropna(subset="icd_code"),
            codes.select("icd_code").distinct(),
            ["icd_code"],
            "left_semi",
        )
        .groupBy("icd_code")
        .agg(
            F.count("*").alias("diagnosis_rows"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    return join_lookup(codes, usage, ["icd_code"]).fillna(
        0, ["diagnosis_rows", "patients"]
    )
