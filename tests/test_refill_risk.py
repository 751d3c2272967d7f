"""Test the refill forecast for correct slot states, performance against baselines and future data leakage."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    day,
    read_table_rows,
    make_transaction,
    write_tables,
)
from wardline.clinical.refill_risk import ForecastConfig, compute_slot_states
from wardline.plans.inventory import stockout_risk_forecast
from wardline.sources.store import Store
from wardline.sources.tables import read_table


def test_slot_states_match_log_replay_at_every_cutoff(spark, awkward_data):
    config = ForecastConfig(day("2021-01-01"), 2, 3, past_forecasts=4)
    events_by_slot = defaultdict(set)
    expected = []
    for row in read_table_rows(awkward_data, "dispense_log"):
        if row["medication"] is not None:
            sort_key = (
                (row["txn_day"] - config.last_day).days,
                row["line_no"],
                row["transaction_id"],
            )
            events_by_slot[row["machine_id"], row["medication"]].add(
                (sort_key, row["txn_type"], row["amt_remaining"])
            )

    def count_events(events, target_type, start, end):
        return sum(
            txn_type == target_type and start < sort_key[0] <= end
            for sort_key, txn_type, _ in events
        )

    for slot, events in events_by_slot.items():
        for cutoff in range(0, -9, -2):
            if balances := [
                remaining
                for sort_key, _, remaining in sorted(events)
                if sort_key[0] <= cutoff
            ]:
                balance = max(
                    [
                        0,
                        *(remaining for remaining in balances if remaining is not None),
                    ][-1],
                    0,
                )
                recent_counts = (
                    count_events(events, txn_type, cutoff - 3, cutoff)
                    for txn_type in ("Withdrawal", "Refill")
                )
                expected.append(
                    (
                        *slot,
                        cutoff,
                        balance,
                        *recent_counts,
                        int(count_events(events, "Refill", cutoff, cutoff + 2) > 0),
                    )
                )
    assert_same_rows(
        compute_slot_states(read_table(spark, awkward_data, "dispense_log"), config),
        expected,
    )


def test_forecast_meets_auc_and_brier_score_baselines(
    spark, large_sample_data, tmp_path
):
    risks = stockout_risk_forecast(
        spark, large_sample_data, output=str(tmp_path)
    ).toPandas()

    def auc(scores):
        return (
            np.sign(
                np.subtract.outer(
                    *(scores[risks.observed == label].to_numpy() for label in (1, 0))
                )
            ).mean()
            + 1
        ) / 2

    assert (
        auc(risks.probability)
        >= auc(risks.recent_withdrawals / (risks.balance + 1)) - 0.005
    )
    assert (
        (risks.probability - risks.observed) ** 2
    ).mean() < 0.9 * risks.observed.var(ddof=0)
    assert Store(spark, tmp_path).latest("metrics").first().auc == pytest.approx(
        auc(risks.probability)
    )


def test_future_transactions_do_not_leak_into_forecast(spark, sample_data, tmp_path):
    options = {"last_day": "2020-09-30", "days_ahead": 10}
    history = [
        row
        for row in read_table_rows(sample_data, "dispense_log")
        if row["txn_day"] <= day(options["last_day"])
    ]
    data_dirs = (sample_data, write_tables(tmp_path, dispense_log=history[::-1]))
    assert_same_rows(
        *(
            stockout_risk_forecast(spark, data_dir, **options).drop("observed")
            for data_dir in data_dirs
        )
    )


@pytest.mark.parametrize("kinds", [[], ["Withdrawal"], ["Withdrawal", "Refill"]])
def test_forecast_handles_empty_or_sparse_history(spark, tmp_path, kinds):
    transactions = [
        make_transaction(i, txn_type, None, on=f"2020-12-{10 + 10 * i}")
        for i, txn_type in enumerate(kinds)
    ]
    risks = stockout_risk_forecast(
        spark, write_tables(tmp_path, dispense_log=transactions)
    ).collect()
    assert [(row.balance, 0 <= row.probability <= 1) for row in risks] == [
        (0, True)
    ] * bool(kinds)
