"""Simulate stockouts by replaying historical withdrawals at different slot capacities.

A slot stocks out at the first request that brings its cumulative demand to its ``limit``. The refill then resets the
limit to that cumulative demand plus the capacity. This is sequential, but the state after a stockout is independent
of earlier requests. Each slot's requests are therefore split into chunks, each chunk is simulated from every
candidate first stockout, and only those outcomes are chained sequentially. This parallelizes a high-volume slot
across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.clinical.inventory import (
    EVENT_ORDER,
    SLOT_KEY,
    is_withdrawal,
    with_previous_balance,
)
from wardline.operators.joins import join_lookup
from wardline.operators.ordering import running_totals
from wardline.scratch import materialize

REQUESTS_PER_CHUNK = 1_024


def replay_demand(
    transactions: DataFrame,
    space_percents: Sequence[int],
    requests_per_chunk: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Simulate stockouts, unmet demand and closing stock per slot and ``capacity`` (a percentage of its peak balance).

    A withdrawal's demand is the decrease in balance, with negative balances treated as 0. Demand beyond the available
    stock is lost rather than backordered. A slot that reaches 0 is refilled immediately.
    """
    balances = transactions.dropna(subset="amt_remaining").withColumn(
        "amt_remaining", F.greatest("amt_remaining", F.lit(0))
    )
    units = F.when(is_withdrawal(), F.col("amt_before") - F.col("amt_remaining"))
    events = with_previous_balance(balances).withColumn("units", units)
    events = materialize(
        events.select(*SLOT_KEY, *EVENT_ORDER, "amt_remaining", "units")
    )

    is_request = F.col("units") > 0
    capacity = F.col("capacity")
    slots = events.groupBy(*SLOT_KEY).agg(
        F.max("amt_remaining").cast("bigint").alias("highest"),
        F.zeroifnull(F.sum(F.when(is_request, F.col("units")))).alias(
            "units_requested"
        ),
    )
    scenarios = slots.withColumn(
        "space_percent", F.explode(F.lit(sorted(set(space_percents))))
    ).withColumn(
        "capacity",
        F.greatest(F.ceil(F.col("highest") * F.col("space_percent") / 100), F.lit(1)),
    )

    chunks = _chunk_requests(events.filter(is_request), requests_per_chunk)
    outcomes = (
        join_lookup(chunks, scenarios, SLOT_KEY, "inner")
        .groupBy(*SLOT_KEY, "space_percent")
        .agg(
            F.sort_array(F.flatten(F.collect_list(_compute_chunk_outcomes()))).alias(
                "outcomes"
            )
        )
    )
    chained = scenarios.join(outcomes, [*SLOT_KEY, "space_percent"], "left").withColumn(
        "end", _chain_outcomes("outcomes", capacity)
    )
    stockouts = F.zeroifnull("end.stockouts")
    limit = F.coalesce("end.limit", capacity)
    return chained.select(
        *SLOT_KEY,
        "space_percent",
        capacity,
        stockouts.alias("stockouts"),
        F.col("end.first_day").alias("first_stockout_day"),
        "units_requested",
        (limit - capacity * (stockouts + 1)).alias("units_short"),
        (limit - F.col("units_requested")).alias("closing_stock"),
    )


def _chunk_requests(requests: DataFrame, chunk_size: int) -> DataFrame:
    """Split each slot's ``requests`` into ordered chunks, with the inclusive cumulative demand in ``asked``."""
    cumulative = running_totals(
        requests,
        SLOT_KEY,
        EVENT_ORDER,
        {"asked": F.col("units"), "request_no": F.lit(1)},
    )
    return cumulative.groupBy(*SLOT_KEY, F.ceil(F.col("request_no") / chunk_size)).agg(
        F.sort_array(F.collect_list(F.struct("asked", "units", "txn_day"))).alias(
            "requests"
        ),
        F.min(F.col("asked") - F.col("units")).alias("asked_before"),
    )


def _compute_chunk_outcomes() -> Column:
    """Compute a chunk's final state for each candidate first stockout. A slot's first chunk has at most one."""
    capacity = F.col("capacity")
    prior_demand = F.col("asked_before")

    def is_candidate(request: Column) -> Column:
        is_reachable = request.asked - request.units < prior_demand + capacity
        return is_reachable & ((prior_demand > 0) | (request.asked >= capacity))

    steps = F.transform(
        "requests",
        lambda req: _outcome_struct(
            req.asked, req.asked + capacity, F.lit(1), req.txn_day
        ),
    )
    return F.transform(
        F.filter("requests", is_candidate),
        lambda candidate: _chain_outcomes(steps, candidate.asked),
    )


def _chain_outcomes(outcomes: Column | str, limit: Column) -> Column:
    """Fold the outcomes from an initial ``limit``, applying each whose cumulative demand reaches the current limit."""

    def merge(acc: Column, step: Column) -> Column:
        first_day = F.coalesce(acc.first_day, step.first_day)
        merged = _outcome_struct(
            acc.asked, step.limit, acc.stockouts + step.stockouts, first_day
        )
        return F.when(step.asked >= acc.limit, merged).otherwise(acc)

    return F.aggregate(
        outcomes,
        _outcome_struct(limit, limit, F.lit(0), F.lit(None).cast("date")),
        merge,
    )


def _outcome_struct(
    cumulative_demand: Column, limit: Column, stockouts: Column, first_day: Column
) -> Column:
    stockout_count = stockouts.cast("bigint").alias("stockouts")
    return F.struct(
        cumulative_demand.alias("asked"),
        limit.alias("limit"),
        stockout_count,
        first_day.alias("first_day"),
    )
