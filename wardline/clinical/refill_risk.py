"""Predict the probability that a medication slot in a dispensing machine needs a refill within the forecast horizon.

Training data consists of point-in-time snapshots at regular cutoff dates. Each slot's features use only data available
at the cutoff, and its label is whether a refill followed. A logistic regression is trained on cutoffs with a complete
label window and scores the last day, so future transactions cannot leak into a prediction.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.clinical.inventory import (
    EVENT_ORDER,
    SLOT_KEY,
    is_refill,
    is_withdrawal,
    deduplicate_transactions,
    drop_missing_medication,
)
from wardline.functions.numbers import flag
from wardline.models.linear import fit_logistic, logistic
from wardline.operators.encoding import Design
from wardline.scratch import discarding_intermediates, materialize

STATE_COLUMNS = ("balance", "recent_withdrawals", "recent_refills")
FEATURES = (
    "stock",
    "demand",
    "refills",
    "stock_squared",
    "demand_squared",
    "stock_by_demand",
)
# Bin width on the log scale: roughly the smallest relative difference in counts that the model distinguishes.
GRID_STEP = 0.05


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for a forecast covering the ``days_ahead`` days after ``last_day``.

    ``recent_days`` is the lookback window for demand, and ``past_forecasts`` is the number of training cutoffs.
    """

    last_day: datetime.date
    days_ahead: int = 7
    recent_days: int = 92
    past_forecasts: int = 39

    def __post_init__(self) -> None:
        if min(self.days_ahead, self.recent_days, self.past_forecasts) < 1:
            raise ValueError(
                "days_ahead, recent_days and past_forecasts must be positive"
            )


def compute_slot_states(transactions: DataFrame, config: ForecastConfig) -> DataFrame:
    """Compute each slot's ``STATE_COLUMNS`` and ``observed`` refill label at every cutoff since its first transaction.

    ``cutoff`` is the offset in days from the last day (0). Transactions are first aggregated by slot and day, so the
    window partition size is bounded by the date range rather than by transaction volume.
    """
    day = F.datediff("txn_day", F.lit(config.last_day)).alias("day")
    balance = F.col("amt_remaining")
    horizon = config.last_day + datetime.timedelta(config.days_ahead)
    filtered = drop_missing_medication(transactions).filter(F.col("txn_day") <= horizon)
    daily = (
        deduplicate_transactions(
            filtered, *SLOT_KEY, *EVENT_ORDER, "txn_type", "amt_remaining"
        )
        .groupBy(*SLOT_KEY, day)
        .agg(
            F.count_if(is_withdrawal()).alias("withdrawals"),
            F.count_if(is_refill()).alias("refills"),
            F.max_by(
                balance, F.when(balance.isNotNull(), F.struct(*EVENT_ORDER))
            ).alias("closing_balance"),
        )
    )

    # Explode each slot's first row to add one row per cutoff, with null activity columns.
    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("day")
    all_cutoffs = F.lit(
        [-i * config.days_ahead for i in range(config.past_forecasts + 1)]
    )
    cutoffs = F.filter(
        all_cutoffs, lambda cutoff: F.col("is_first") & (cutoff >= F.col("day"))
    )
    flagged = daily.withColumn("is_first", F.row_number().over(slot_window) == 1)
    exploded = flagged.withColumn(
        "cutoff", F.explode(F.array_append(cutoffs, F.lit(None).cast("int")))
    )
    activity = {
        name: F.when(F.isnull("cutoff"), F.col(name))
        for name in ("withdrawals", "refills", "closing_balance")
    }
    timeline = exploded.withColumns(activity | {"day": F.coalesce("cutoff", "day")})

    lookback = slot_window.rangeBetween(1 - config.recent_days, 0)
    lookahead = slot_window.rangeBetween(1, config.days_ahead)
    return timeline.select(
        *SLOT_KEY,
        "cutoff",
        F.greatest(
            F.last("closing_balance", ignorenulls=True).over(slot_window), F.lit(0)
        ).alias("balance"),
        *(
            F.zeroifnull(F.sum(name).over(lookback)).alias(f"recent_{name}")
            for name in ("withdrawals", "refills")
        ),
        flag(F.sum("refills").over(lookahead) > 0).alias("observed"),
    ).dropna(subset="cutoff")


@discarding_intermediates()
def fit_refill_chance(past_states: DataFrame) -> Column:
    """Fit the model on past cutoffs and return the refill probability as an expression over ``STATE_COLUMNS``.

    States are first counted in log-scale bins, whose number does not grow with transaction volume. The counts are
    sorted before fitting to keep training deterministic. If the labels contain only one class, every slot gets the
    base rate with Laplace (add-one) smoothing.
    """
    bin_counts = materialize(
        past_states.groupBy(_build_features().alias("x"), "observed").count()
    )
    class_counts = {0: 0, 1: 0} | dict(
        bin_counts.groupBy("observed").sum("count").collect()
    )
    if not all(class_counts.values()):
        return F.lit((class_counts[1] + 1) / (sum(class_counts.values()) + 2))
    sorted_counts = bin_counts.coalesce(1).sortWithinPartitions("x", "observed")
    model = fit_logistic(
        sorted_counts,
        Design(FEATURES, {}),
        "observed",
        sum(class_counts.values()),
        weight="count",
    )
    return logistic(model.margin(_build_features()))


def _build_features() -> Column:
    """Build log-scale features, since risk depends on the demand-to-stock ratio. Recent refills indicate turnover."""
    stock, demand, refills = (
        F.rint(F.log(F.col(name) + 0.5) / GRID_STEP) * GRID_STEP
        for name in STATE_COLUMNS
    )
    return F.array(
        stock, demand, refills, stock * stock, demand * demand, stock * demand
    )
