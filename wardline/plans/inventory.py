"""Jobs that analyze the transaction log of automated dispensing machines."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical import inventory
from wardline.clinical.allotment import reallocate_space, compute_slot_usage
from wardline.clinical.inventory import (
    RECOMMENDATION_FRACTION,
    REFILL,
    SLOT_KEY,
    WITHDRAWAL,
    deduplicate_transactions,
    drop_missing_medication,
    filter_by_year,
)
from wardline.clinical.refill_risk import (
    ForecastConfig,
    fit_refill_chance,
    compute_slot_states,
)
from wardline.clinical.replay import replay_demand
from wardline.functions.numbers import flag
from wardline.functions.text import map_lookup
from wardline.models.evaluation import accuracy_and_auc
from wardline.operators.ordering import row_numbers
from wardline.operators.summaries import crosstab, profile_columns
from wardline.scratch import discarding_intermediates, materialize
from wardline.sources.store import Store, publish_to_catalog
from wardline.sources.tables import read_table

YEAR = 2020
AS_STATED: Mapping[str, int] = {}


def stockout_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    log: str | None = None,
    machine_of_file: Mapping[str, int] = AS_STATED,
    year: int = YEAR,
    output: str | None = None,
) -> DataFrame:
    """Count a calendar year's stock-outs per machine and medication, both as refills and as zero balances.

    ``log`` overrides the input source, e.g. with CSV files. ``machine_of_file`` maps file names to the correct
    machine IDs, for exports that all report the same ID. Writes ``counts`` and annual ``totals``.
    """
    slots = inventory.summarize_activity(
        filter_by_year(_read_dispense_log(spark, data_dir, log, machine_of_file), year),
        *SLOT_KEY,
    )
    with Store(spark, output).commit() as commit:
        counts = commit.write("counts", slots)
        totals = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("refills", "zero_balances")
        )
        commit.write("totals", counts.agg(F.lit(year).alias("year"), *totals))
    return counts


def early_refills(
    spark: SparkSession,
    data_dir: str,
    *,
    log: str | None = None,
    machine_of_file: Mapping[str, int] = AS_STATED,
) -> DataFrame:
    """Find refills made while the medication was still in stock in the machine."""
    return inventory.find_early_refills(
        _read_dispense_log(spark, data_dir, log, machine_of_file)
    )


def stockout_distribution(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Count medications by their annual number of stock-outs, per machine and overall."""
    return inventory.compute_stockout_frequencies(
        filter_by_year(_read_dispense_log(spark, data_dir), year)
    )


def stockout_calendar_trends(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute each medication's stock-out rates by weekday and by month."""
    return inventory.compute_stockout_seasonality(
        _read_dispense_log(spark, data_dir), year
    )


def department_top_stockouts(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, count: int = 10
) -> DataFrame:
    """List each department's medications with the most stock-outs in a year."""
    machines, medications = _read_lookup_tables(spark, data_dir)
    top_stockouts = inventory.get_top_stockouts_by_department(
        filter_by_year(_read_dispense_log(spark, data_dir), year), machines, count
    )
    return inventory.with_emergency(top_stockouts, medications)


def emergency_empty_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start and duration of each emergency medication stock-out per machine."""
    log = inventory.with_emergency(
        _read_dispense_log(spark, data_dir), read_table(spark, data_dir, "medications")
    )
    return inventory.find_stockout_periods(log.filter("emergency"))


def restock_advice(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    frequent_share: float = RECOMMENDATION_FRACTION,
    rare_share: float = RECOMMENDATION_FRACTION,
    table_name: str = "restock_advice",
    output: str | None = None,
) -> DataFrame:
    """Recommend stock increases or reductions per machine and medication, never reducing emergency drugs.

    Writes ``advice`` and ``unlisted`` (machines and medications missing from the lookup tables), and registers
    ``advice`` in the catalog as ``table_name``.
    """
    machines, medications = _read_lookup_tables(spark, data_dir)
    slots = inventory.summarize_activity(
        drop_missing_medication(
            filter_by_year(_read_dispense_log(spark, data_dir), year)
        ),
        *SLOT_KEY,
    )
    recommendations = inventory.recommend_space_changes(
        inventory.with_emergency(slots, medications), frequent_share, rare_share
    )
    columns = (
        *SLOT_KEY,
        "departments",
        "emergency",
        "refills",
        "withdrawals",
        "advice",
    )
    with Store(spark, output).commit() as commit:
        advice = commit.write(
            "advice",
            inventory.with_departments(recommendations, machines).select(*columns),
        )
        commit.write("unlisted", inventory.unlisted(advice, machines, medications))
    publish_to_catalog(advice, table_name, commit.path("advice"))
    return advice


def stockout_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    space_percents: Sequence[int] = (50, 100, 150, 200),
) -> DataFrame:
    """Replay a year's withdrawals at different slot capacities and count stock-outs and unmet demand."""
    return replay_demand(
        filter_by_year(_read_dispense_log(spark, data_dir), year), space_percents
    )


def machine_space_reallotment(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Reallocate each machine's capacity to minimize stock-outs for a year's demand.

    Returns one row per machine and medication, with demand, current and proposed capacity, and expected stock-outs
    for each allocation. Capacity for emergency drugs is never reduced.
    """
    machines, medications = _read_lookup_tables(spark, data_dir)
    slots = inventory.with_emergency(
        compute_slot_usage(filter_by_year(_read_dispense_log(spark, data_dir), year)),
        medications,
    )
    return inventory.with_departments(reallocate_space(slots), machines)


def dispense_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with departments and emergency status, without join fan-out."""
    machines, medications = _read_lookup_tables(spark, data_dir)
    transactions = deduplicate_transactions(
        _read_dispense_log(spark, data_dir),
        "machine_id",
        "txn_day",
        "medication",
        "txn_type",
        "amt_remaining",
    )
    return inventory.with_formulary(
        inventory.with_departments(transactions, machines), medications
    )


def dispense_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw log: data type, null count, distinct count and most frequent value."""
    return profile_columns(_read_dispense_log(spark, data_dir))


def medication_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate withdrawals and refills for every medication in the log, and rank the medications by refills."""
    transactions = deduplicate_transactions(
        drop_missing_medication(_read_dispense_log(spark, data_dir)),
        "medication",
        "txn_type",
    )
    counts = crosstab(
        transactions,
        ["medication"],
        "txn_type",
        {WITHDRAWAL: "withdrawals", REFILL: "refills"},
        "other_types",
    )
    ranked = row_numbers(
        materialize(counts), [], [-F.col("refills"), "medication"], "rank_no"
    )
    return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))


def dispense_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to each medication's transactions across all machines, and add its total count."""
    sort_columns = ("txn_day", "machine_id", "line_no", "transaction_id")
    transactions = deduplicate_transactions(
        _read_dispense_log(spark, data_dir), "medication", *sort_columns
    )
    numbered = row_numbers(
        transactions,
        ["medication"],
        sort_columns,
        "transaction_no",
        total="medication_total",
    )
    return numbered.select(
        "transaction_id", "medication", "transaction_no", "medication_total"
    )


@discarding_intermediates()
def stockout_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    log: str | None = None,
    last_day: str = f"{YEAR}-12-31",
    days_ahead: int = ForecastConfig.days_ahead,
    recent_days: int = ForecastConfig.recent_days,
    past_forecasts: int = ForecastConfig.past_forecasts,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability of a refill within the forecast horizon for each machine and medication.

    The model is trained only on transactions up to ``last_day``. Later transactions supply the ``observed`` label.
    Writes ``forecast`` and ``metrics``. The AUC is null until refills are logged within the forecast horizon.
    """
    config = ForecastConfig(
        datetime.date.fromisoformat(last_day), days_ahead, recent_days, past_forecasts
    )
    states = materialize(
        compute_slot_states(_read_dispense_log(spark, data_dir, log), config)
    )
    is_training = F.col("cutoff") < 0
    probability = fit_refill_chance(states.filter(is_training)).alias("probability")
    with Store(spark, output).commit() as commit:
        forecast = states.filter(~is_training).select(
            *SLOT_KEY, "balance", "recent_withdrawals", "observed", probability
        )
        forecast = commit.write("forecast", forecast)
        predictions = forecast.withColumns(
            {
                "score": F.col("probability"),
                "predicted": flag(F.col("probability") > 0.5),
            }
        )
        commit.write("metrics", accuracy_and_auc(predictions, "observed"))
    return forecast


def _read_dispense_log(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    machine_of_file: Mapping[str, int] = AS_STATED,
) -> DataFrame:
    file_name = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    overrides = {
        "machine_id": F.coalesce(map_lookup(file_name, machine_of_file), "machine_id")
    }
    return read_table(
        spark, data_dir, "dispense_log", source, overrides if machine_of_file else None
    )


def _read_lookup_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "machines"), read_table(
        spark, data_dir, "medications"
    )
