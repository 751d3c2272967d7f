"""Jobs that analyze dual enrollment and patient opioid dosage in morphine milligram equivalents (MME)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.enrollment import (
    EXPOSURES,
    compute_high_dose_rates,
    find_high_dose_patients,
    link_patients,
    get_mme_by_enrollment,
    get_mme_by_feed,
    get_latest_measurements,
    profile_measurements,
    compute_mortality_by_overlap,
    build_mortality_table,
    compute_opioid_frequencies,
    compute_opioid_rates,
)
from wardline.clinical.exposure import (
    find_high_dose_episodes,
    overlap_days,
    build_review_list,
    shared_opioids,
)
from wardline.clinical.prescriptions import (
    clean_prescriptions,
    is_opioid,
    union_feeds,
    standardize,
    find_invalid_id_rows,
)
from wardline.functions.drugs import HIGH_DOSE_MME, MME_FACTORS, DrugRules
from wardline.functions.numbers import percent
from wardline.models.linear import fit_logistic
from wardline.operators.distributions import density_curves, histogram
from wardline.operators.encoding import Design
from wardline.operators.sketches import compute_approx_percentiles
from wardline.operators.summaries import compute_category_shares
from wardline.plans.prescriptions import read_feeds
from wardline.scratch import discarding_intermediates, materialize
from wardline.sources.store import Store, publish_to_catalog


def dual_enrollment_link(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str | None = None,
    second: str | None = None,
    factors: Mapping[str, float] = MME_FACTORS,
    table_name: str = "linked_patients",
    output: str | None = None,
) -> DataFrame:
    """Clean and link both feeds into one row per patient, with enrollment, opioid flags and MME.

    ``first`` and ``second`` override the input sources, e.g. with CSV files or catalog tables. Writes ``patients``
    and ``quarantine`` (rows without a valid ID), and registers ``patients`` in the catalog as ``table_name``.
    """
    feeds = read_feeds(spark, data_dir, first, second)
    patients = link_patients(
        clean_prescriptions(*feeds, DrugRules(factors=factors))
    ).drop("prescriptions", "deceased")
    with Store(spark, output).commit() as commit:
        patients = commit.write_all(
            patients=patients, quarantine=find_invalid_id_rows(*feeds)
        )["patients"]
    publish_to_catalog(patients, table_name, commit.path("patients"))
    return patients


def enrollment_patient_profile(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compare age, height and weight between single-system and dual-enrolled patients.

    Writes ``patients``, with one row per patient containing their enrollment and latest measurements.
    """
    with Store(spark, output).commit() as commit:
        patients = commit.write(
            "patients",
            get_latest_measurements(union_feeds(*read_feeds(spark, data_dir))),
        )
    return profile_measurements(patients)


def dual_enrollment_opioid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many patients use one or both health systems, and what share were prescribed an opioid."""
    return compute_opioid_rates(
        link_patients(_read_prescriptions_with_duplicates(spark, data_dir))
    )


def opioid_share_by_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enrollment group's share of patients with and without any opioid, with chart labels."""
    patients = link_patients(_read_prescriptions_with_duplicates(spark, data_dir))
    flagged = patients.withColumn(
        "any_opioid", F.greatest("opioid_first", "opioid_second")
    )
    return compute_category_shares(
        flagged, ["enrollment"], "any_opioid", count="patients"
    )


def opioid_frequency_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prescriptions and distinct patients per opioid and health system."""
    return compute_opioid_frequencies(_prescriptions(spark, data_dir))


def same_opioid_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patients who were prescribed the same opioid by both health systems."""
    return shared_opioids(_prescriptions(spark, data_dir))


def opioid_overlap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's days with active opioid prescriptions from both health systems, and flag 30 or more."""
    day_count = F.col("day_count")
    return overlap_days(_read_prescriptions_with_duplicates(spark, data_dir)).select(
        "patient_id",
        day_count.alias("overlap_days"),
        "first_day",
        "last_day",
        (day_count >= 30).alias("at_least_30"),
    )


def high_dose_patients(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """List high-dose patients, flagging those who reach the threshold only when both feeds are combined."""
    return find_high_dose_patients(_read_linked_patients(spark, data_dir), threshold)


def high_dose_rates(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Report the high-dose rate per enrollment group, and the rate detectable only by linking the feeds."""
    return compute_high_dose_rates(_read_linked_patients(spark, data_dir), threshold)


def high_dose_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Find date ranges in which the total MME of a patient's active prescriptions is at least ``threshold``."""
    episodes = find_high_dose_episodes(_prescriptions(spark, data_dir), threshold)
    return episodes.withColumn("day_count", F.col("day_count").cast("int"))


def opioid_review_list(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """List the patients for a pharmacist to review, with their high-dose days, overlap days and shared opioids."""
    return build_review_list(
        materialize(_prescriptions(spark, data_dir).filter(is_opioid())), threshold
    )


def mme_histogram(spark: SparkSession, data_dir: str, *, bins: int = 10) -> DataFrame:
    """Compute histograms of patient MME for the first system only, the second system, and dual-enrolled totals."""
    counts = histogram(
        get_mme_by_enrollment(_read_linked_patients(spark, data_dir)), ["series"], bins
    )
    return counts.withColumnRenamed("frequency", "patients")


def mme_density_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = HIGH_DOSE_MME,
    bandwidth: float = 0.25,
) -> DataFrame:
    """Compute kernel density estimates of patient MME per feed and in total, with a separate high-dose tail curve.

    ``bandwidth`` is in standard deviations.
    """
    mme_by_feed = get_mme_by_feed(_read_linked_patients(spark, data_dir))
    return density_curves(mme_by_feed, ["series"], bandwidth, tail_from=threshold).drop(
        "bandwidth"
    )


def approx_mme_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quartiles and upper percentiles of patients' total MME per enrollment group."""
    estimates = compute_approx_percentiles(
        _read_linked_patients(spark, data_dir), "mme_total", ["enrollment"], percentiles
    )
    return estimates.withColumnsRenamed({"value_count": "patients", "mme_total": "mme"})


def opioid_mortality_rates(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Compute the crude mortality rate for each combination of the mortality model's exposures."""
    exposure_counts = build_mortality_table(
        _read_linked_patients(spark, data_dir), threshold
    )
    return exposure_counts.withColumn(
        "percent", percent(F.col("deaths"), F.col("patients")).cast("double")
    )


def same_opioid_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mortality by age between patients prescribed the same opioid by both systems and other patients."""
    return compute_mortality_by_overlap(union_feeds(*read_feeds(spark, data_dir)))


@discarding_intermediates()
def opioid_mortality_model(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Fit a penalized logistic regression of mortality on dual enrollment, opioids from both systems and high dose.

    All three predictors are binary, so the model is fit on at most 16 aggregated rows weighted by patient count.
    """
    design = Design(EXPOSURES, {})
    exposure_counts = materialize(
        build_mortality_table(_read_linked_patients(spark, data_dir), threshold)
    )
    patient_count = exposure_counts.agg(F.zeroifnull(F.sum("patients"))).first()[0]
    outcome_counts = F.array(F.col("patients") - F.col("deaths"), "deaths")
    weighted = design.encode(exposure_counts).select(
        "x", F.posexplode(outcome_counts).alias("deceased", "weight")
    )
    terms = fit_logistic(weighted, design, "deceased", patient_count, "weight").table(
        spark
    )
    return terms.withColumns(
        {
            "odds_ratio": F.exp("coefficient"),
            "patients": F.lit(patient_count).cast("bigint"),
        }
    )


def _prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_prescriptions(*read_feeds(spark, data_dir))


def _read_prescriptions_with_duplicates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return standardize(*read_feeds(spark, data_dir))


def _read_linked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_patients(_prescriptions(spark, data_dir))
