"""Opioid exposure over time: overlapping prescriptions and their combined dose per patient.

All window functions run over a patient's distinct dates instead of raw rows, so partition size is bounded by the
date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.clinical.prescriptions import FEEDS, is_from_feed, is_opioid
from wardline.functions.dates import to_epoch_day, from_epoch_day
from wardline.functions.drugs import (
    HIGH_DOSE_MME,
    DEFAULT_DRUG_RULES,
    DrugRules,
    round_mme,
)
from wardline.functions.identifiers import MAX_ID, format_id
from wardline.functions.numbers import flag
from wardline.operators.intervals import (
    sum_active_amounts,
    sum_active_double,
    date_range_aggregates,
    number_runs,
)
from wardline.operators.joins import join_all, join_lookup

ALERT_WINDOW_DAYS = 30


def overlap_days(prescriptions: DataFrame) -> DataFrame:
    """Return each patient's ``day_count`` and first and last day of concurrent opioid coverage from both feeds."""
    feed_flags = {feed: flag(is_from_feed(feed)) for feed in FEEDS}
    intervals = sum_active_amounts(
        prescriptions.filter(is_opioid()),
        ["patient_id"],
        "visit_date",
        "duration_days",
        feed_flags,
    )
    return (
        intervals.filter(F.least(*FEEDS) > 0)
        .groupBy("patient_id")
        .agg(*date_range_aggregates())
    )


def find_high_dose_episodes(
    prescriptions: DataFrame, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Return each run of consecutive days on which a patient's active MME reaches ``threshold``, with its peak."""
    mme = F.col("mme")
    intervals = sum_active_double(
        prescriptions.filter(mme > 0),
        ["patient_id"],
        "visit_date",
        "duration_days",
        mme,
    )
    mme_intervals = intervals.withColumn("load", round_mme(F.col("total")))
    high_dose_runs = number_runs(
        mme_intervals, ["patient_id"], F.col("load") >= threshold
    )
    return (
        high_dose_runs.groupBy("patient_id", "run_no")
        .agg(*date_range_aggregates(), F.max("load").alias("peak_mme"))
        .drop("run_no")
    )


def shared_opioids(prescriptions: DataFrame) -> DataFrame:
    """Return each patient and opioid found in both feeds, with the minimum gap in days between the feeds' visits."""
    count_cols = [f"{feed}_prescriptions" for feed in FEEDS]
    daily_counts = (
        prescriptions.filter(is_opioid())
        .groupBy("patient_id", "drug", "visit_date")
        .agg(
            *(
                F.count_if(is_from_feed(feed)).alias(name)
                for feed, name in zip(FEEDS, count_cols, strict=True)
            )
        )
    )
    # A running max per feed finds the closest pair: as of its later date, both visits are their feed's latest.
    running_window = Window.partitionBy("patient_id", "drug").orderBy("visit_date")
    latest_visits = (
        F.max(F.when(F.col(name) > 0, F.col("visit_date"))).over(running_window)
        for name in count_cols
    )
    return (
        daily_counts.withColumn("gap", F.abs(F.datediff(*latest_visits)))
        .groupBy("patient_id", "drug")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("gap").alias("closest_days"),
        )
        .filter(F.least(*count_cols) > 0)
    )


def build_review_list(
    prescriptions: DataFrame, threshold: float = HIGH_DOSE_MME
) -> DataFrame:
    """Return one row per patient with any risk indicator: high-dose days, overlap days or a shared opioid."""
    high_dose = (
        find_high_dose_episodes(prescriptions, threshold)
        .groupBy("patient_id")
        .agg(
            F.sum("day_count").alias("high_dose_days"),
            F.max("peak_mme").alias("peak_mme"),
        )
    )
    overlap = overlap_days(prescriptions).select(
        "patient_id", F.col("day_count").alias("overlap_days")
    )
    shared = (
        shared_opioids(prescriptions)
        .groupBy("patient_id")
        .agg(F.count("*").alias("shared_opioids"))
    )
    risk_indicators = join_all([high_dose, overlap, shared], ["patient_id"])
    return risk_indicators.fillna(
        0, ["high_dose_days", "overlap_days", "shared_opioids"]
    )


def get_opioid_visits(
    unioned: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Select ``feed``, patient, date and ``drug`` from the opioid rows of ``union_feeds`` with a date and valid id."""
    visits = unioned.select(
        "feed",
        "patient_id",
        "visit_date",
        rules.clean_name(F.col("medication")).alias("drug"),
    )
    return visits.filter(F.col("drug").isin(*rules.factors)).dropna()


def find_dual_opioid_alerts(
    visits: DataFrame, window_days: int = ALERT_WINDOW_DAYS
) -> DataFrame:
    """Return each patient's cross-feed visit pairs at most ``window_days`` apart where at least one visit is new.

    ``visits`` holds distinct ``get_opioid_visits`` rows with an ``is_new`` flag. The range join uses bins of
    ``window_days + 1`` days, so rows per join key are bounded by the day and opioid combinations in three bins.
    """

    def bin_visits(feed: str) -> DataFrame:
        date_bin = F.floor(to_epoch_day(F.col("visit_date")) / (window_days + 1))
        feed_visits = visits.filter(is_from_feed(feed)).select(
            "patient_id", date_bin, "visit_date", "drug", "is_new"
        )
        return feed_visits.toDF(
            "patient_id", "block", f"{feed}_date", f"{feed}_drug", f"{feed}_is_new"
        )

    second_exploded = bin_visits("second").withColumn(
        "block", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1))
    )
    return (
        bin_visits("first")
        .join(second_exploded, ["patient_id", "block"])
        .filter(F.abs(F.datediff("first_date", "second_date")) <= window_days)
        .filter(F.col("first_is_new") | F.col("second_is_new"))
        .withColumn("same_drug", F.col("first_drug") == F.col("second_drug"))
        .drop("block", "first_is_new", "second_is_new")
    )


def build_supply_export(
    first_feed: DataFrame, rules: DrugRules = DEFAULT_DRUG_RULES
) -> DataFrame:
    """Convert the first feed's dated prescriptions to the second system's format, with days since the prior visit."""
    valid_rows = first_feed.filter(
        F.col("visit_date").isNotNull() & F.col("patient_id").between(0, MAX_ID)
    )
    previous_visit = F.lag("visit_date").over(
        Window.partitionBy("patient_id").orderBy("visit_date")
    )
    visits = valid_rows.select("patient_id", "visit_date").distinct()
    visit_gaps = visits.withColumn(
        "days_since_previous", F.datediff("visit_date", previous_visit)
    )

    supply_days = rules.days(
        F.col("medication_duration_value"), F.col("medication_duration_unit")
    )
    last_day = from_epoch_day(
        F.when(supply_days > 0, to_epoch_day(F.col("visit_date")) + supply_days - 1)
    )
    return join_lookup(
        valid_rows.distinct(), visit_gaps, ["patient_id", "visit_date"]
    ).select(
        format_id(F.col("patient_id")).alias("patient_ref"),
        "medication",
        F.col("visit_date").cast("string").alias("first_day"),
        last_day.cast("string").alias("last_day"),
        "days_since_previous",
    )
