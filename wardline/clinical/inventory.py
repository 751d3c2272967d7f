"""Stock-outs in automated dispensing machines.

A stock-out is defined as a refill; a zero balance is a second, stricter definition. Functions take the raw log,
where re-sent transactions appear as exact duplicates, and count each transaction once.
"""

import calendar
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import in_year
from wardline.functions.numbers import flag
from wardline.operators.frames import union_tagged
from wardline.operators.joins import join_lookup
from wardline.operators.ordering import previous_values, running_totals, top_rows

WITHDRAWAL = "Withdrawal"
REFILL = "Refill"
# A slot is one medication in one machine.
SLOT_KEY = ("machine_id", "medication")
EVENT_ORDER = ("txn_day", "line_no", "transaction_id")
# Fraction of a machine's medications classified as frequently refilled, or as rarely dispensed.
RECOMMENDATION_FRACTION = 0.2


def is_refill() -> Column:
    """Return whether a transaction is a refill, using an exact match on its type."""
    return F.col("txn_type") == REFILL


def is_withdrawal() -> Column:
    """Return whether a transaction is a withdrawal."""
    return F.col("txn_type") == WITHDRAWAL


def deduplicate_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate transactions, selecting only the id and ``columns`` to avoid shuffling unused columns."""
    return transactions.select(*dict.fromkeys(("transaction_id", *columns))).distinct()


def filter_by_year(transactions: DataFrame, year: int) -> DataFrame:
    """Filter to transactions dated in a calendar year, regardless of upload date."""
    return transactions.filter(in_year(F.col("txn_day"), year))


def drop_missing_medication(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null medication."""
    return transactions.filter(F.col("medication").isNotNull())


def summarize_activity(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Count transactions, withdrawals and stock-outs (under both definitions) per group."""
    return (
        deduplicate_transactions(transactions, *group_cols, "txn_type", "amt_remaining")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_withdrawal()).alias("withdrawals"),
            F.count_if(is_refill()).alias("refills"),
            F.count_if(F.col("amt_remaining") == 0).alias("zero_balances"),
        )
    )


def with_departments(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Add the machine's ``departments`` as one string. The crosswalk is aggregated first to avoid join fan-out."""
    department_names = F.array_join(F.sort_array(F.collect_set("department")), "; ")
    machine_departments = (
        machines.dropna(subset=["machine_id", "department"])
        .groupBy("machine_id")
        .agg(department_names.alias("departments"))
    )
    return join_lookup(df, machine_departments, ["machine_id"])


def with_formulary(df: DataFrame, medications: DataFrame) -> DataFrame:
    """Add the medication's ``on_formulary`` flag and its formulary ``emergency_status``."""
    formulary = medications.dropna(subset="med_name").select(
        F.col("med_name").alias("medication"),
        F.lit(True).alias("on_formulary"),
        "emergency_status",
    )
    return join_lookup(df, formulary, ["medication"]).fillna(False, "on_formulary")


def with_emergency(df: DataFrame, medications: DataFrame) -> DataFrame:
    """Add an ``emergency`` flag for medications that the formulary requires to be in stock at all times."""
    flagged = with_formulary(df, medications).withColumn(
        "emergency", F.col("emergency_status").eqNullSafe("Yes")
    )
    return flagged.drop("on_formulary", "emergency_status")


def unlisted(
    slots: DataFrame, machines: DataFrame, medications: DataFrame
) -> DataFrame:
    """Return the machines and medications that are in use but missing from their lookup table."""
    formulary = medications.select(F.col("med_name").alias("medication"))

    def find_unmatched_keys(key: str, lookup: DataFrame) -> DataFrame:
        unmatched = (
            slots.select(key)
            .distinct()
            .join(lookup.select(key).distinct(), key, "left_anti")
        )
        return unmatched.select(F.col(key).cast("string").alias("value"))

    unmatched_by_table = {
        "machines": find_unmatched_keys("machine_id", machines),
        "medications": find_unmatched_keys("medication", formulary),
    }
    return union_tagged(unmatched_by_table, "missing_from")


def with_previous_balance(transactions: DataFrame) -> DataFrame:
    """Return each transaction that has a medication, adding the slot's previous balance as ``amt_before``."""
    events = deduplicate_transactions(
        drop_missing_medication(transactions),
        *SLOT_KEY,
        *EVENT_ORDER,
        "txn_type",
        "amt_remaining",
    )
    return previous_values(events, SLOT_KEY, EVENT_ORDER, "amt_remaining", "amt_before")


def find_early_refills(transactions: DataFrame) -> DataFrame:
    """Return refills made while the slot still had a positive balance."""
    early_refills = with_previous_balance(transactions).filter(
        is_refill() & (F.col("amt_before") > 0)
    )
    return early_refills.select(
        "transaction_id", *SLOT_KEY, "txn_day", "amt_before", "amt_remaining"
    )


def find_stockout_periods(transactions: DataFrame) -> DataFrame:
    """Return each run of consecutive transactions that left a slot empty, with its restock date."""
    valid_rows = drop_missing_medication(transactions).filter(
        F.col("amt_remaining").isNotNull()
    )
    in_stock = F.col("amt_remaining") > 0
    events = deduplicate_transactions(
        valid_rows, *SLOT_KEY, *EVENT_ORDER, "amt_remaining"
    )
    # Gaps and islands: a run and the restock that ends it have the same count of preceding in-stock transactions.
    periods = (
        running_totals(events, SLOT_KEY, EVENT_ORDER, {"stocked": flag(in_stock)})
        .groupBy(*SLOT_KEY, F.col("stocked") - flag(in_stock))
        .agg(
            F.min(F.struct(*EVENT_ORDER)).alias("opening"),
            F.count_if(~in_stock).alias("empty_transactions"),
            F.max(F.when(in_stock, F.col("txn_day"))).alias("restocked_day"),
        )
    )
    return periods.filter(F.col("empty_transactions") > 0).select(
        "opening.transaction_id",
        *SLOT_KEY,
        F.col("opening.txn_day").alias("empty_day"),
        "empty_transactions",
        "restocked_day",
        F.datediff("restocked_day", "opening.txn_day").alias("days_empty"),
    )


def recommend_space_changes(
    slots: DataFrame,
    frequent_fraction: float = RECOMMENDATION_FRACTION,
    rare_fraction: float = RECOMMENDATION_FRACTION,
) -> DataFrame:
    """Add ``advice`` to slots based on their ``refills``, ``withdrawals`` and ``emergency`` columns.

    The value is ``increase`` for a machine's most refilled medications, else ``reduce`` for its least dispensed
    unless they are emergency drugs, else ``keep``. Ties share a rank. Window partitions have one row per medication.
    """
    machine_window = Window.partitionBy("machine_id")

    def compute_relative_rank(sort_col: Column) -> Column:
        return (F.rank().over(machine_window.orderBy(sort_col)) - 1) / F.count(
            "*"
        ).over(machine_window)

    is_frequent = (F.col("refills") > 0) & (
        compute_relative_rank(F.desc("refills")) < frequent_fraction
    )
    is_rare = compute_relative_rank(F.asc("withdrawals")) < rare_fraction
    advice = (
        F.when(is_frequent, "increase")
        .when(is_rare & ~F.col("emergency"), "reduce")
        .otherwise("keep")
    )
    return slots.withColumn("advice", advice)


def count_stockouts_per_slot(transactions: DataFrame) -> DataFrame:
    """Count ``stockouts`` for every slot in use, including zero counts.

    Only refills need their id for deduplication; all other rows collapse to one per slot before the shuffle.
    """
    refill_ids = drop_missing_medication(transactions).select(
        *SLOT_KEY, F.when(is_refill(), F.col("transaction_id")).alias("refill_id")
    )
    return (
        refill_ids.distinct()
        .groupBy(*SLOT_KEY)
        .agg(F.count("refill_id").alias("stockouts"))
    )


def compute_stockout_frequencies(transactions: DataFrame) -> DataFrame:
    """Count medications by number of stock-outs, both per machine and overall (null ``machine_id``)."""
    grouped = count_stockouts_per_slot(transactions).groupingSets(
        [list(SLOT_KEY), ["medication"]], *SLOT_KEY
    )
    totals = grouped.agg(F.sum("stockouts").alias("stockouts"))
    return totals.groupBy("machine_id", "stockouts").agg(
        F.count("*").alias("medication_count")
    )


def get_top_stockouts_by_department(
    transactions: DataFrame, machines: DataFrame, top_n: int
) -> DataFrame:
    """Return each department's top medications by stock-outs. A shared machine counts for each of its departments."""
    machine_departments = (
        machines.select("machine_id", "department").dropna().distinct()
    )
    totals = (
        count_stockouts_per_slot(transactions.filter(is_refill()))
        .join(machine_departments, "machine_id")
        .groupBy("department", "medication")
        .agg(F.sum("stockouts").alias("stockouts"), F.count("*").alias("machine_count"))
    )
    ranked = top_rows(
        totals, ["department"], [F.desc("stockouts"), "medication"], top_n
    )
    return ranked.select(
        "department", "medication", "rank_no", "stockouts", "machine_count"
    )


def compute_stockout_seasonality(transactions: DataFrame, year: int) -> DataFrame:
    """Count each medication's stock-outs in ``year`` by weekday (1 is Monday) and month, with rates vs. its average."""
    days = [
        (month, day)
        for month in range(1, 13)
        for day in range(1, calendar.monthrange(year, month)[1] + 1)
    ]
    grains = {
        "weekday": (
            F.weekday("txn_day") + 1,
            Counter(calendar.weekday(year, *day) + 1 for day in days),
        ),
        "month": (F.month("txn_day"), Counter(month for month, _ in days)),
    }
    buckets = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.lit(bucket_no).alias("bucket_no"),
            F.count_if(bucket_expr == bucket_no).alias("stockouts"),
            F.lit(day_count).alias("days"),
        )
        for grain, (bucket_expr, day_counts) in grains.items()
        for bucket_no, day_count in sorted(day_counts.items())
    )
    refills = deduplicate_transactions(
        drop_missing_medication(filter_by_year(transactions, year)).filter(is_refill()),
        "medication",
        "txn_day",
    )
    counts = refills.groupBy("medication").agg(
        F.array(*buckets).alias("buckets"), F.count("*").alias("total")
    )
    daily_rate = F.col("stockouts") / F.col("days")
    return (
        counts.select("medication", "total", F.inline("buckets"))
        .withColumns(
            {
                "per_day": daily_rate,
                "relative_rate": daily_rate / (F.col("total") / len(days)),
            }
        )
        .drop("total", "days")
    )


def get_stock_readings(transactions: DataFrame) -> DataFrame:
    """Convert each transaction with a medication and a balance into a stock reading for its slot."""
    valid_rows = drop_missing_medication(transactions).filter(
        F.col("amt_remaining").isNotNull()
    )
    return valid_rows.select(
        *SLOT_KEY,
        *EVENT_ORDER,
        "amt_remaining",
        F.when(is_refill(), F.col("txn_day")).alias("last_refill_day"),
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each slot's latest reading in event order, with the latest refill date across all its readings."""
    latest = readings.groupBy(*SLOT_KEY).agg(
        F.max(F.struct(*EVENT_ORDER, "amt_remaining")).alias("last"),
        F.max("last_refill_day").alias("last_refill_day"),
    )
    return latest.select(*SLOT_KEY, "last.*", "last_refill_day")
