"""Tests that machine space allocation is optimal under its constraints."""

import heapq
import random
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, day, write_tables
from wardline.clinical.allotment import reallocate_space
from wardline.operators.frames import inline_table
from wardline.plans.inventory import machine_space_reallotment


def compute_min_stockouts(slots) -> float:
    """Compute the minimum expected stockouts by greedily allocating each spare unit by marginal gain."""
    allocation = [
        slot.current_space if slot.emergency else min(slot.demand, 1) for slot in slots
    ]

    def make_heap_entry(index):
        return (
            -slots[index].demand / (allocation[index] * (allocation[index] + 1)),
            index,
        )

    heap = sorted(
        make_heap_entry(index) for index, slot in enumerate(slots) if slot.demand
    )
    for _ in range(
        sum(slot.current_space for slot in slots) - sum(allocation) if heap else 0
    ):
        _, index = heapq.heappop(heap)
        allocation[index] += 1
        heapq.heappush(heap, make_heap_entry(index))
    return sum(
        slot.demand / units
        for slot, units in zip(slots, allocation, strict=True)
        if slot.demand
    )


def assert_optimal(result_df) -> int:
    slots_by_machine = defaultdict(list)
    for slot in result_df.collect():
        slots_by_machine[slot.machine_id].append(slot)
        assert slot.proposed_space >= (
            slot.current_space if slot.emergency else min(slot.demand, 1)
        )
    for slots in slots_by_machine.values():
        assert sum(slot.proposed_space for slot in slots) == sum(
            slot.current_space for slot in slots
        )
        assert sum(slot.expected_proposed for slot in slots) == pytest.approx(
            compute_min_stockouts(slots)
        )
        assert (
            sum(slot.expected_proposed for slot in slots)
            <= sum(slot.expected_now for slot in slots) + 1e-9
        )
    return sum(map(len, slots_by_machine.values()))


def test_allocation_is_optimal_for_random_machines(spark):
    rng = random.Random(5)
    slots = [
        (
            machine_id,
            f"m{index}",
            rng.choice([0, 1, 4, 9, 50, 700, 10**6]),
            rng.choice([1, 1, 2, 10, 300]),
            rng.random() < 0.3,
        )
        for machine_id in range(300)
        for index in range(rng.randint(1, 12))
    ]
    schema = "machine_id bigint, medication string, demand bigint, current_space bigint, emergency boolean"
    assert assert_optimal(reallocate_space(inline_table(spark, slots, schema))) == len(
        slots
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_allocation_is_optimal_for_dispense_logs(spark, request, data):
    assert (
        assert_optimal(machine_space_reallotment(spark, request.getfixturevalue(data)))
        > 0
    )


def test_reallocates_unused_space_except_for_emergency_drugs(spark, tmp_path):
    events = [
        *(("busy", "Refill", 4), ("busy", "Withdrawal", 1), ("busy", "Withdrawal", 0)),
        *(("busy", "Refill", 4), ("busy", "Withdrawal", 0)),
        *(("idle", "Recount", 12), ("antidote", "Recount", 6)),
    ]
    log_rows = [
        dict(zip(("medication", "txn_type", "amt_remaining"), event, strict=True))
        | {
            "transaction_id": f"T{line_no}",
            "machine_id": 1,
            "line_no": line_no,
            "txn_day": day("2020-05-01"),
        }
        for line_no, event in enumerate(events)
    ]
    formulary = [{"med_name": "antidote", "emergency_status": "Yes"}]
    result_df = machine_space_reallotment(
        spark,
        write_tables(
            tmp_path, dispense_log=log_rows * 2, machines=[], medications=formulary
        ),
    )
    assert_same_rows(
        result_df.select(
            "medication",
            "demand",
            "current_space",
            "proposed_space",
            "expected_now",
            "expected_proposed",
        ),
        [
            ("busy", 8, 4, 16, 2.0, 0.5),
            ("idle", 0, 12, 0, 0.0, 0.0),
            ("antidote", 0, 6, 6, 0.0, 0.0),
        ],
    )
