"""Allocate each dispensing machine's space among its medications to minimize stockouts.

A slot that holds ``space`` units and dispenses ``demand`` units a year has ``demand / space`` stockouts. A
machine's total is minimized by greedily assigning each unit of space to the slot with the largest marginal gain.
That would take one iteration per unit, so the continuous optimum (space proportional to the square root of
demand) first allocates all but a few units per slot, and only the remaining units are ranked. The result is the
exact integer optimum. All windows share one shuffle by machine, with a few rows per medication in each partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.clinical.inventory import (
    SLOT_KEY,
    is_refill,
    is_withdrawal,
    with_previous_balance,
)


def compute_slot_usage(transactions: DataFrame) -> DataFrame:
    """Compute ``demand`` in units, ``refills`` and ``current_space`` for each slot.

    The log has no quantities, so each withdrawal is inferred from the decrease in balance, with a minimum of one
    unit. Space is the highest observed balance, also with a minimum of one unit.
    """
    balance_decrease = F.col("amt_before").cast("bigint") - F.col("amt_remaining")
    return (
        with_previous_balance(transactions)
        .groupBy(*SLOT_KEY)
        .agg(
            F.sum(
                F.when(
                    is_withdrawal(), F.greatest(balance_decrease, F.lit(1))
                ).otherwise(0)
            ).alias("demand"),
            F.count_if(is_refill()).alias("refills"),
            F.greatest(F.max("amt_remaining"), F.lit(1))
            .cast("bigint")
            .alias("current_space"),
        )
    )


def reallocate_space(slots: DataFrame) -> DataFrame:
    """Add the optimal ``proposed_space`` to slots with ``demand``, ``current_space`` and ``emergency`` columns.

    Each machine's total space is preserved. Emergency drugs never lose space. Other drugs keep at least one unit
    if they have demand and get no space otherwise. Machines with no demand are left unchanged.
    ``expected_now`` and ``expected_proposed`` are the expected stockouts under the current and proposed allocations.
    """
    machine_window = Window.partitionBy("machine_id")
    demand = F.col("demand")
    keeps_space = F.col("emergency") | (F.sum(demand).over(machine_window) == 0)
    min_space = F.when(keeps_space, F.col("current_space")).otherwise(
        F.least(demand, F.lit(1))
    )
    total_space = F.sum("current_space").over(machine_window)
    slack = F.count("*").over(machine_window)
    constrained_slots = slots.withColumns(
        {"minimum": min_space, "total": total_space, "slack": slack}
    )

    # Rounding changes each slot by less than one unit, so the optima for total +/- slack bound the integer optimum.
    bounded_slots = constrained_slots.withColumns(
        {
            "settled": F.floor(_continuous_optimum(F.col("total") - F.col("slack"))),
            "at_most": F.ceil(_continuous_optimum(F.col("total") + F.col("slack"))),
        }
    ).withColumn("unsettled", F.col("total") - F.sum("settled").over(machine_window))

    size = F.col("size")
    marginal_gain = F.when(
        size > F.col("settled"), demand / (size.cast("double") * (size - 1))
    )
    rank = F.row_number().over(
        machine_window.orderBy(marginal_gain.desc_nulls_last(), "medication", size)
    )
    candidates = bounded_slots.withColumn(
        "size", F.explode(F.sequence("settled", "at_most"))
    ).withColumn("place", rank)
    allocated = candidates.filter(
        (size == F.col("settled")) | (F.col("place") <= F.col("unsettled"))
    )
    return (
        allocated.groupBy(*slots.columns)
        .agg(F.max(size).alias("proposed_space"))
        .withColumns(
            {
                "expected_now": F.zeroifnull(F.try_divide(demand, "current_space")),
                "expected_proposed": F.zeroifnull(
                    F.try_divide(demand, "proposed_space")
                ),
            }
        )
    )


def _continuous_optimum(total_space: Column) -> Column:
    """Return each slot's space, ``max(minimum, scale * sqrt(demand))``, scaled to sum to ``total_space`` per machine.

    Uses water-filling: slots are sorted by the scale at which they exceed their minimum. Each prefix of that order
    gives a candidate scale, and the smallest candidate is the solution.
    """
    weight = F.sqrt("demand")
    machine_window = Window.partitionBy("machine_id")
    prefix_window = machine_window.orderBy(
        F.try_divide("minimum", weight).asc_nulls_last(), "medication"
    )
    reserved_space = F.sum("minimum").over(machine_window) - F.sum("minimum").over(
        prefix_window
    )
    scale = F.min(
        F.try_divide(total_space - reserved_space, F.sum(weight).over(prefix_window))
    ).over(machine_window)
    return F.greatest("minimum", scale * weight)
