"""Test that chunked demand replay matches a sequential reference implementation."""

import math
import random

import pytest

from tests.support import assert_same_rows, day, make_transaction, write_tables
from wardline.clinical.replay import replay_demand
from wardline.sources.tables import read_table


def reference_replay(rows, capacity_pct):
    balances = [max(row["amt_remaining"], 0) for row in rows]
    stock = capacity = max(math.ceil(max(balances) * capacity_pct / 100), 1)
    stockout_days, demand, shortfall = [], 0, 0
    for row, before, after in zip(rows[1:], balances, balances[1:]):
        if row["txn_type"] == "Withdrawal" and after < before:
            demand = demand + before - after
            shortfall = shortfall + max(before - after - stock, 0)
            if (stock := stock - (before - after)) <= 0:
                stock = capacity
                stockout_days = [*stockout_days, row["txn_day"]]
    return (
        capacity_pct,
        capacity,
        len(stockout_days),
        min(stockout_days, default=None),
        demand,
        shortfall,
        stock,
    )


@pytest.mark.parametrize("requests_per_chunk", [1, 7, 1024])
def test_replay_is_independent_of_chunk_size(spark, tmp_path, requests_per_chunk):
    rng, txns_by_machine = random.Random(3), {}
    for machine, (num_txns, max_balance) in enumerate(
        [(1, 5), (40, 3), (300, 60), (300, 2**31 - 1), (9, 0)]
    ):
        txns_by_machine[machine] = [
            make_transaction(
                1000 * machine + n,
                rng.choice(["Withdrawal"] * 3 + ["Refill", None]),
                rng.randint(-1, max_balance),
            )
            | {"machine_id": machine, "txn_day": day(f"2020-01-{n // 10 + 1:02d}")}
            for n in range(num_txns)
        ]
    rows = [row for txns in txns_by_machine.values() for row in txns]
    data_dir = write_tables(
        tmp_path,
        dispense_log=[*rows, *rows[::3], make_transaction(-1, "Withdrawal", None)],
    )
    capacity_pcts = [1, 50, 100, 900]
    assert_same_rows(
        replay_demand(
            read_table(spark, data_dir, "dispense_log"),
            capacity_pcts,
            requests_per_chunk,
        ),
        [
            (machine, "urgent", *reference_replay(txns, pct))
            for machine, txns in txns_by_machine.items()
            for pct in capacity_pcts
        ],
    )
