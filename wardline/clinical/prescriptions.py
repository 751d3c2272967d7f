"""Schema alignment, unit standardization and data quality checks for two health systems' prescription feeds.

``union_feeds`` and ``find_invalid_id_rows`` support both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.drugs import DEFAULT_DRUG_RULES, DrugRules
from wardline.functions.identifiers import normalize_id
from wardline.functions.numbers import non_finite_to_null, flag, nan_to_null
from wardline.functions.text import is_missing_text
from wardline.operators.frames import union_tagged
from wardline.operators.joins import full_outer_join

FEEDS = ("first", "second")
# These columns and ``deceased`` exist only in the first feed.
MEASUREMENTS = ("age", "height", "weight")

# Maps feed-specific column names to the common schema.
_COLUMN_MAPPING = {
    "medication_dose": "dose",
    "medication_dose_unit": "dose_unit",
    "medication_duration": "duration",
    "medication_duration_value": "duration",
    "medication_duration_unit": "duration_unit",
}
_FIELDS = ("visit_date", "medication", "dose", "dose_unit", "duration", "duration_unit")


def align_feeds(first_feed: DataFrame, second_feed: DataFrame) -> dict[str, DataFrame]:
    """Align the raw feeds to a common schema. ``raw_id`` is the id as a string; ``patient_id`` is numeric or null."""
    raw_id = F.col("patient_id")

    def align_schema(df: DataFrame, numeric_id: Column) -> DataFrame:
        return df.withColumnsRenamed(_COLUMN_MAPPING).select(
            raw_id.cast("string").alias("raw_id"),
            numeric_id.alias("patient_id"),
            *_FIELDS,
            *MEASUREMENTS,
            "deceased",
        )

    missing_cols = dict.fromkeys(MEASUREMENTS, F.lit(None).cast("double")) | {
        "deceased": F.lit(None).cast("int")
    }
    return {
        "first": align_schema(first_feed, raw_id),
        "second": align_schema(
            second_feed.withColumns(missing_cols), normalize_id(raw_id)
        ),
    }


def union_feeds(first_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Union the raw rows of both feeds, tagging each with its source ``feed``."""
    return union_tagged(align_feeds(first_feed, second_feed), "feed")


def find_invalid_id_rows(first_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Return rows whose id is null or malformed, with the original row serialized as JSON in ``record``."""
    raw_id = F.col("patient_id")
    rejected = {
        "first": first_feed.filter(raw_id.isNull()),
        "second": second_feed.filter(normalize_id(raw_id).isNull()),
    }
    output_cols = (
        raw_id.cast("string").alias("raw_id"),
        F.to_json(F.struct("*")).alias("record"),
    )
    return union_tagged(
        {feed: df.select(*output_cols) for feed, df in rejected.items()}, "feed"
    )


def clean_prescriptions(
    first_feed: DataFrame, second_feed: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Drop exact duplicates from each raw feed, then apply ``standardize``."""
    return standardize(first_feed.distinct(), second_feed.distinct(), rules)


def standardize(
    first_feed: DataFrame, second_feed: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Derive the canonical drug name, dose in mg, duration in days, opioid flag and MME for each row with a valid id.

    ``mme`` is 0 for non-opioids and null for an opioid of unknown dose. It is left unrounded for later aggregation.
    Duplicates are retained, which saves a shuffle for queries that they do not affect.
    """
    return standardize_unioned(union_feeds(first_feed, second_feed), rules)


def standardize_unioned(
    unioned: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Apply the ``standardize`` transformation to rows that already have the ``union_feeds`` schema."""
    standardized = unioned.filter(F.col("patient_id").isNotNull()).select(
        "feed",
        "patient_id",
        "visit_date",
        rules.clean_name(F.col("medication")).alias("drug"),
        rules.milligrams(F.col("dose"), F.col("dose_unit")).alias("dose_mg"),
        rules.days(F.col("duration"), F.col("duration_unit")).alias("duration_days"),
        "deceased",
    )
    factor = rules.factor(F.col("drug"))
    mme = F.when(factor.isNull(), 0.0).otherwise(F.col("dose_mg") * factor)
    return standardized.withColumns({"opioid": flag(factor.isNotNull()), "mme": mme})


def is_from_feed(feed: str) -> Column:
    """Return whether a prescription came from the given feed."""
    return F.col("feed") == feed


def is_opioid() -> Column:
    """Return whether a standardized prescription is for an opioid."""
    return F.col("opioid") == 1


def profile_completeness(
    first_feed: DataFrame, second_feed: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Count missing, invalid (cannot be standardized) and valid raw values per feed and field."""
    dose, duration = F.col("dose"), F.col("duration")
    field_checks = {
        "patient_id": (
            is_missing_text(F.col("raw_id")),
            F.col("patient_id").isNotNull(),
        ),
        "visit_date": (F.col("visit_date").isNull(), F.lit(True)),
        "medication": (is_missing_text(F.col("medication")), F.lit(True)),
        "dose": (nan_to_null(dose).isNull(), non_finite_to_null(dose) > 0),
        "dose_unit": (
            is_missing_text(F.col("dose_unit")),
            F.col("dose_unit").isin(*rules.units_per_mg),
        ),
        "duration": (duration.isNull(), duration > 0),
        "duration_unit": (
            is_missing_text(F.col("duration_unit")),
            F.col("duration_unit").isin(*rules.days_per_unit),
        ),
    }

    def build_field_counts(field: str, is_missing: Column, is_valid: Column) -> Column:
        missing_rows = F.count_if(is_missing)
        valid_rows = F.count_if(~is_missing & is_valid)
        return F.struct(
            F.lit(field).alias("field"),
            missing_rows.alias("missing_rows"),
            (F.count("*") - missing_rows - valid_rows).alias("invalid_rows"),
            valid_rows.alias("valid_rows"),
        )

    field_counts = F.array(
        *(build_field_counts(field, *checks) for field, checks in field_checks.items())
    ).alias("tallies")
    feeds = align_feeds(first_feed, second_feed)
    return union_tagged(
        {
            name: df.agg(field_counts).select(F.inline("tallies"))
            for name, df in feeds.items()
        },
        "feed",
    )


def audit_drug_recoding(
    first_feed: DataFrame, second_feed: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Return each raw drug name with its cleaned name, comparing dictionary and pattern-based opioid factors."""
    raw_name = F.col("medication")
    dictionary_factor = F.zeroifnull(rules.factor(rules.clean_name(raw_name)))
    pattern_factor = rules.factor_by_pattern(raw_name)
    return (
        union_feeds(first_feed, second_feed)
        .filter(raw_name.isNotNull())
        .groupBy("feed", raw_name)
        .count()
        .select(
            "feed",
            raw_name.alias("raw_name"),
            rules.clean_name(raw_name).alias("clean_name"),
            F.col("count").alias("row_count"),
            dictionary_factor.alias("dictionary_factor"),
            pattern_factor.alias("pattern_factor"),
            (dictionary_factor == pattern_factor).alias("factors_agree"),
        )
    )


def vocabulary(feed: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES) -> DataFrame:
    """Return the cleaned ``drug`` name of each distinct medication in a raw feed, excluding blank names."""
    names = (
        feed.select("medication")
        .distinct()
        .select(rules.clean_name(F.col("medication")).alias("drug"))
    )
    return names.filter(F.col("drug") != "")


def outer_join_feeds(first_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Full outer join the raw feeds on patient id (many-to-many), flagging matched rows as ``dual_enrollment``."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        selected = df.select("patient_id", "visit_date", "medication")
        return selected.toDF(f"{prefix}_id", f"{prefix}_date", f"{prefix}_medication")

    second_normalized = select_with_prefix(second_feed, "second").withColumn(
        "second_number", normalize_id(F.col("second_id"))
    )
    joined = full_outer_join(
        select_with_prefix(first_feed, "first"),
        second_normalized,
        "first_id",
        "second_number",
    )
    return joined.withColumn(
        "dual_enrollment", flag(F.col("first_id") == F.col("second_number"))
    ).drop("second_number")
