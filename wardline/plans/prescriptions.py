"""Jobs that clean, validate and exchange the two health systems' prescription feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.exposure import build_supply_export
from wardline.clinical.prescriptions import (
    clean_prescriptions,
    profile_completeness,
    audit_drug_recoding,
    outer_join_feeds,
    union_feeds,
    find_invalid_id_rows,
    vocabulary,
)
from wardline.functions.drugs import (
    DAYS_PER_UNIT,
    MME_FACTORS,
    SPELLING_CORRECTIONS,
    UNITS_PER_MG,
    DrugRules,
    round_mme,
)
from wardline.operators.frames import replace_values, union_tagged
from wardline.operators.reconcile import compare_value_sets
from wardline.operators.sampling import DEFAULT_SEED, sample_rows
from wardline.sources.store import Store
from wardline.sources.tables import read_table

# Maps known raw feed values to their canonical form. The last two entries are null placeholders.
REPLACEMENTS = {
    "BUPERNORPHINE": "buprenorphine",
    "BUPRENORPHINE TABLET": "buprenorphine",
    "dihydrocodeine-acetaminophin-caff": "dihydrocodeine",
    "tramadol HCL": "tramadol",
    "BUPRENORPHINE": "buprenorphine",
    "BUTORPHANOL": "butorphanol",
    "DIHYDROCODEINE": "dihydrocodeine",
    "GABAPENTIN": "gabapentin",
    "IBUPROFEN": "ibuprofen",
    "TRAMADOL": "tramadol",
    "MG": "mg",
    "day": "Day",
    "None": None,
    "": None,
}


def rx_clean_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str | None = None,
    second: str | None = None,
    spellings: Mapping[str, str] = SPELLING_CORRECTIONS,
    factors: Mapping[str, float] = MME_FACTORS,
    units_per_mg: Mapping[str, float] = UNITS_PER_MG,
    days_per_unit: Mapping[str, int] = DAYS_PER_UNIT,
    keep_unknown_units: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Standardize both feeds to a common schema: IDs, drug names, opioid flag, dose in mg, duration in days and MME.

    ``first`` and ``second`` override the default sources, e.g. with CSV files. Writes ``prescriptions``,
    ``quarantine`` (rows without a valid ID) and ``missing_mme`` (opioid rows whose dose could not be converted).
    """
    feeds = read_feeds(spark, data_dir, first, second)
    rules = DrugRules(
        spellings, factors, units_per_mg, days_per_unit, keep_unknown_units
    )
    cleaned_df = (
        clean_prescriptions(*feeds, rules)
        .withColumn("mme", round_mme(F.col("mme")))
        .drop("deceased")
    )
    with Store(spark, output).commit() as commit:
        prescriptions_df = commit.write_all(
            prescriptions=cleaned_df, quarantine=find_invalid_id_rows(*feeds)
        )["prescriptions"]
        commit.write("missing_mme", prescriptions_df.filter(F.col("mme").isNull()))
    return prescriptions_df


def rx_replace_values(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str | None = None,
    second: str | None = None,
    replacements: Mapping[str, str | None] = REPLACEMENTS,
) -> DataFrame:
    """Apply ``replacements`` to all string columns and union both feeds using the second feed's column names."""
    first_df, second_df = (
        replace_values(feed_df, replacements, "replaced_cells")
        for feed_df in read_feeds(spark, data_dir, first, second)
    )
    column_mapping = {
        "medication_duration_value": "medication_duration",
        "medication_duration_unit": "duration_unit",
    }
    aligned_df = first_df.withColumnsRenamed(column_mapping).withColumn(
        "patient_id", F.col("patient_id").cast("string")
    )
    return union_tagged(
        {"first": aligned_df.select(*second_df.columns), "second": second_df}, "feed"
    ).select(
        "feed",
        "patient_id",
        "visit_date",
        "medication",
        "medication_dose",
        "medication_dose_unit",
        *column_mapping.values(),
        "replaced_cells",
    )


def rx_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed and field, the raw values that are missing or cannot be standardized."""
    return profile_completeness(*read_feeds(spark, data_dir))


def drug_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw and recoded drug names, flagging mismatches between dictionary and pattern-based MME factors."""
    return audit_drug_recoding(*read_feeds(spark, data_dir))


def drug_vocabulary_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined drug vocabulary of both feeds and flag names that appear in only one."""
    return compare_value_sets(*map(vocabulary, read_feeds(spark, data_dir)), "drug")


def rx_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the two raw feeds on patient ID, keeping unmatched rows."""
    return outer_join_feeds(*read_feeds(spark, data_dir))


def rx_review_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a fixed number of raw prescriptions from each feed for manual review."""
    raw_df = union_feeds(*read_feeds(spark, data_dir)).select(
        "feed",
        F.col("raw_id").alias("patient_id"),
        "visit_date",
        "medication",
        F.col("dose").alias("medication_dose"),
        F.col("dose_unit").alias("medication_dose_unit"),
    )
    return sample_rows(raw_df, size, ["feed"], seed)


def rx_supply_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first system's prescriptions for export to the second, with hyphenated IDs and string supply dates."""
    return build_supply_export(read_table(spark, data_dir, "rx_first"))


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    first: str | None = None,
    second: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read both raw feeds from ``data_dir``, unless ``first`` or ``second`` overrides the source."""
    return read_table(spark, data_dir, "rx_first", first), read_table(
        spark, data_dir, "rx_second", second
    )
