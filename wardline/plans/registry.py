"""Jobs on the diagnosis registry, from which study patients are recruited."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.diagnoses import (
    ADULT_AGE,
    PTSD_CODES,
    EligibilityRule,
    compute_attrition,
    audit_pattern,
    eligible_patients,
    lost_patients,
    find_repeat_diagnoses,
    search_codes,
    with_usage_counts,
)
from wardline.sources.csv_tables import read_headerless_csv
from wardline.sources.schemas import TABLE_SCHEMAS
from wardline.sources.store import Store, publish_to_catalog
from wardline.sources.tables import read_table


def ptsd_eligible_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    diagnoses: str | None = None,
    codes: Sequence[str] = PTSD_CODES,
    min_age: int = ADULT_AGE,
    table_name: str = "ptsd_eligible",
    output: str | None = None,
) -> DataFrame:
    """Find the patients eligible for the study: adults with a PTSD diagnosis.

    ``diagnoses`` overrides the default source, e.g. with CSV files. Writes ``eligible_patients`` and registers it
    in the catalog as ``table_name``.
    """
    eligible_df = eligible_patients(
        read_table(spark, data_dir, "diagnoses", diagnoses),
        EligibilityRule(codes, min_age),
    )
    with Store(spark, output).commit() as commit:
        eligible_df = commit.write("eligible_patients", eligible_df)
    publish_to_catalog(eligible_df, table_name, commit.path("eligible_patients"))
    return eligible_df


def ptsd_study_attrition(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Sequence[str] = PTSD_CODES,
    min_age: int = ADULT_AGE,
    output: str | None = None,
) -> DataFrame:
    """Count eligible patients with study data and those without (never recruited or lost to follow-up).

    Writes the patients without study data to ``lost_patients``.
    """
    registry_df, study_df = (
        read_table(spark, data_dir, name) for name in ("diagnoses", "study_cohort")
    )
    rule = EligibilityRule(codes, min_age)
    with Store(spark, output).commit() as commit:
        commit.write("lost_patients", lost_patients(registry_df, study_df, rule))
    return compute_attrition(registry_df, study_df, rule)


def repeat_diagnosis_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Sequence[str] = PTSD_CODES,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """List the qualifying diagnoses of patients with more than one. These rows inflate a naive patient count."""
    return find_repeat_diagnoses(
        read_table(spark, data_dir, "diagnoses"), EligibilityRule(codes, min_age)
    )


def diagnosis_pattern_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str | None = None,
    codes: Sequence[str] = PTSD_CODES,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """Report the extra codes and patients that a permissive regex matches compared with the exact code list.

    The default pattern reproduces a common mistake: the codes joined by ``|``, unanchored and with unescaped dots.
    """
    registry_df = read_table(spark, data_dir, "diagnoses")
    return audit_pattern(
        registry_df, pattern or "|".join(codes), EligibilityRule(codes, min_age)
    )


def diagnosis_code_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = ("traumatic stress", "mental"),
    code_list: str | None = None,
    code_list_columns: Sequence[str] = tuple(TABLE_SCHEMAS["icd_codes"]),
    code_system: str = "ICD-10",
) -> DataFrame:
    """Find ICD-9 and ICD-10 codes by description keyword and add their usage counts from the registry.

    ``code_list`` is a headerless CSV file to search instead of the code table. ``code_list_columns`` names its
    columns, and ``code_system`` is the default value if the file has no such column.
    """
    if code_list:
        defaults = {
            "code_system": code_system,
            "long_description": None,
            "short_description": None,
        }
        missing_columns = {
            name: F.lit(defaults[name]).cast("string")
            for name in defaults
            if name not in code_list_columns
        }
        codes_df = read_headerless_csv(spark, code_list, code_list_columns).withColumns(
            missing_columns
        )
    else:
        codes_df = read_table(spark, data_dir, "icd_codes")
    return with_usage_counts(
        search_codes(codes_df, keywords), read_table(spark, data_dir, "diagnoses")
    )
