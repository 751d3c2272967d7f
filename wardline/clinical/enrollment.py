"""Patient linkage across two health systems: dual enrollment and total opioid dose, ignoring dates.

The input comes from ``prescriptions.clean_prescriptions``. The feeds are linked by one aggregation instead of a
join, so skewed patient keys are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.clinical.prescriptions import FEEDS, MEASUREMENTS, is_from_feed, is_opioid
from wardline.functions.drugs import (
    HIGH_DOSE_MME,
    DEFAULT_DRUG_RULES,
    DrugRules,
    round_mme,
)
from wardline.functions.numbers import non_finite_to_null, flag
from wardline.operators.frames import inline_table
from wardline.operators.summaries import compute_conditional_rates

ENROLLMENTS = ("first_only", "second_only", "dual")
EXPOSURES = ("dual", "opioid_both", "high_dose")
OPIOID_OVERLAPS = ("same_opioid", "different_opioids", "other_dual", "first_only")


def link_patients(prescriptions: DataFrame) -> DataFrame:
    """Aggregate to one row per patient with ``enrollment``, each feed's opioid flag and MME, and overall totals.

    A feed's two columns are null if the patient is not in it. All prescriptions are treated as concurrent.
    ``deceased`` is the maximum valid label across the patient's rows.
    """
    mme = F.zeroifnull("mme")
    return prescriptions.groupBy("patient_id").agg(
        _enrollment_expr(),
        *(
            F.max(F.when(is_from_feed(feed), F.col("opioid"))).alias(f"opioid_{feed}")
            for feed in FEEDS
        ),
        *(
            round_mme(F.sum(F.when(is_from_feed(feed), mme))).alias(f"mme_{feed}")
            for feed in FEEDS
        ),
        round_mme(F.sum(mme)).alias("mme_total"),
        F.count("*").alias("prescriptions"),
        _deceased_expr(),
    )


def compute_opioid_rates(patients: DataFrame) -> DataFrame:
    """Compute each enrollment group's share of all patients, and opioid prescription rates within groups."""
    is_first_only, is_second_only, is_dual = (
        F.col("enrollment") == name for name in ENROLLMENTS
    )
    opioid_in_first = F.col("opioid_first") == 1
    opioid_in_second = F.col("opioid_second") == 1
    all_patients = F.lit(True)
    measures = {
        "first_only": (is_first_only, all_patients),
        "second_only": (is_second_only, all_patients),
        "dual": (is_dual, all_patients),
        "first_only_opioid": (opioid_in_first, is_first_only),
        "dual_second_opioid": (opioid_in_second, is_dual),
        "dual_either_opioid": (opioid_in_first | opioid_in_second, is_dual),
        "dual_both_opioid": (opioid_in_first & opioid_in_second, is_dual),
    }
    return compute_conditional_rates(patients, measures)


def find_high_dose_patients(
    patients: DataFrame, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Return patients whose MME reaches ``threshold``, and whether it does so in one feed, both or only in total."""
    high_in_first, high_in_second, high_in_total = (
        F.col(f"mme_{name}") >= threshold for name in (*FEEDS, "total")
    )
    reached_in = (
        F.when(high_in_first & high_in_second, "both")
        .when(high_in_first, "first")
        .when(high_in_second, "second")
        .otherwise("total_only")
    )
    patient_mme = patients.select(
        "patient_id", "mme_first", "mme_second", "mme_total"
    ).fillna(0.0)
    return patient_mme.filter(
        high_in_first | high_in_second | high_in_total
    ).withColumn("reached_in", reached_in)


def compute_high_dose_rates(
    patients: DataFrame, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Compute high-dose rates per enrollment group, and the share of dual patients who are high-dose only in total."""
    is_high_dose = F.col("mme_total") >= threshold
    is_dual = F.col("enrollment") == "dual"
    measures = {
        name: (is_high_dose, F.col("enrollment") == name) for name in ENROLLMENTS
    }
    high_in_total_only = is_high_dose & (
        F.greatest("mme_first", "mme_second") < threshold
    )
    return compute_conditional_rates(
        patients, measures | {"dual_total_only": (high_in_total_only, is_dual)}
    )


def get_mme_by_enrollment(patients: DataFrame) -> DataFrame:
    """Unpivot patient MME into ``series`` and ``value`` for first feed only, second feed and dual totals."""
    series = patients.select(
        F.when(F.col("enrollment") == "first_only", F.col("mme_first")).alias(
            "first_only"
        ),
        F.col("mme_second").alias("second"),
        F.when(F.col("enrollment") == "dual", F.col("mme_total")).alias("dual_total"),
    )
    return series.unpivot([], None, "series", "value")


def get_mme_by_feed(patients: DataFrame) -> DataFrame:
    """Unpivot patient MME into ``series`` and ``value`` for each feed and the total, replacing nulls with 0."""
    series = patients.select(
        *(F.zeroifnull(f"mme_{name}").alias(name) for name in (*FEEDS, "total"))
    )
    return series.unpivot([], None, "series", "value")


def compute_opioid_frequencies(
    prescriptions: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Count prescriptions and distinct patients for every feed and opioid, including zero counts."""
    counts = (
        prescriptions.filter(is_opioid())
        .groupBy("feed", "drug")
        .agg(
            F.count("*").alias("prescriptions"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    combinations = [(feed, drug) for feed in FEEDS for drug in rules.factors]
    all_groups = inline_table(
        prescriptions.sparkSession, combinations, "feed string, drug string"
    )
    return all_groups.join(counts, ["feed", "drug"], "left").fillna(0)


def build_mortality_table(
    patients: DataFrame, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Count ``patients`` with a known outcome and their ``deaths`` for each combination of 0/1 exposure flags."""
    exposures = (
        F.col("enrollment") == "dual",
        (F.col("opioid_first") == 1) & (F.col("opioid_second") == 1),
        F.col("mme_total") >= threshold,
    )
    return (
        patients.dropna(subset="deceased")
        .groupBy(
            *(
                flag(is_exposed).alias(name)
                for name, is_exposed in zip(EXPOSURES, exposures, strict=True)
            )
        )
        .agg(F.count("*").alias("patients"), F.sum("deceased").alias("deaths"))
    )


def get_latest_measurements(unioned: DataFrame) -> DataFrame:
    """Return each patient's ``enrollment`` and latest finite age, height and weight from ``union_feeds`` output.

    Each measurement is selected independently. Null dates sort first, and ties on date resolve to the largest value.
    """

    def get_latest_value(col_name: str) -> Column:
        dated_value = F.when(
            non_finite_to_null(F.col(col_name)).isNotNull(),
            F.struct("visit_date", col_name),
        )
        return F.max(dated_value)[col_name].alias(col_name)

    return (
        unioned.dropna(subset="patient_id")
        .groupBy("patient_id")
        .agg(_enrollment_expr(), *map(get_latest_value, MEASUREMENTS))
    )


def profile_measurements(patients: DataFrame) -> DataFrame:
    """Compute summary statistics of ``get_latest_measurements`` per enrollment group, including empty groups."""
    unpivoted = patients.unpivot("enrollment", list(MEASUREMENTS), "variable", "value")
    stats = unpivoted.groupBy("enrollment", "variable").agg(
        F.count("*").alias("patients"),
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    combinations = [
        (enrollment, variable)
        for enrollment in ENROLLMENTS
        for variable in MEASUREMENTS
    ]
    all_groups = inline_table(
        patients.sparkSession, combinations, "enrollment string, variable string"
    )
    return all_groups.join(stats, ["enrollment", "variable"], "left").fillna(
        0, ["patients", "value_count"]
    )


def compute_mortality_by_overlap(
    unioned: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Compare observed and age-adjusted expected deaths by cross-feed opioid overlap, from ``union_feeds`` output.

    Expected deaths use the mortality rate of all patients with a known outcome in the same ten-year age band.
    """
    drug = rules.clean_name(F.col("medication"))
    opioid_sets = (
        F.collect_set(
            F.when(is_from_feed(feed) & drug.isin(*rules.factors), drug)
        ).alias(feed)
        for feed in FEEDS
    )
    age_in_decades = F.max(non_finite_to_null(F.col("age"))) / 10
    age_band = (
        F.rint(age_in_decades) - flag(F.rint(age_in_decades) > age_in_decades)
    ).alias("band")
    patients = (
        unioned.dropna(subset="patient_id")
        .groupBy("patient_id")
        .agg(_enrollment_expr(), _deceased_expr(), age_band, *opioid_sets)
    )
    overlap_conditions = (
        F.arrays_overlap(*FEEDS),
        F.least(*map(F.size, FEEDS)) > 0,
        F.col("enrollment") == "dual",
        F.lit(True),
    )
    exposure = F.coalesce(*map(F.when, overlap_conditions, OPIOID_OVERLAPS)).alias(
        "exposure"
    )
    strata = (
        patients.dropna(subset="deceased")
        .groupBy(exposure, "band")
        .agg(F.count("*").alias("patients"), F.sum("deceased").alias("deaths"))
    )

    band_window = Window.partitionBy("band")
    expected_deaths = F.col("patients") * (
        F.sum("deaths").over(band_window) / F.sum("patients").over(band_window)
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("patients", "deaths", "expected_deaths")
    )
    totals = (
        strata.withColumn("expected_deaths", expected_deaths)
        .groupBy("exposure")
        .agg(*sum_exprs)
    )
    all_groups = inline_table(
        unioned.sparkSession, zip(OPIOID_OVERLAPS), "exposure string"
    )
    return (
        all_groups.join(totals, "exposure", "left")
        .fillna(0)
        .select(
            "exposure",
            "patients",
            "deaths",
            F.try_divide("deaths", "patients").alias("death_rate"),
            "expected_deaths",
            F.try_divide("deaths", "expected_deaths").alias("mortality_ratio"),
        )
    )


def _enrollment_expr() -> Column:
    in_first, in_second = (F.bool_or(is_from_feed(feed)) for feed in FEEDS)
    enrollment = (
        F.when(in_first & in_second, "dual")
        .when(in_first, "first_only")
        .otherwise("second_only")
    )
    return enrollment.alias("enrollment")


def _deceased_expr() -> Column:
    return F.max(F.when(F.col("deceased").isin(0, 1), F.col("deceased"))).alias(
        "deceased"
    )
