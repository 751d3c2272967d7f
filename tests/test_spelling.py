"""Test spelling groups and connected components against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of, settings, write_tables
from wardline.operators.components import connected_components
from wardline.operators.frames import inline_table
from wardline.operators.spelling import build_single_edit_edges
from wardline.plans.adverse_events import drug_name_spelling_groups


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_spelling_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    raw_names = [
        "".join(rng.choices("abCé\U0001f48a ", k=rng.randint(1, 7))) for _ in range(600)
    ]
    raw_names += [
        None,
        "",
        "x" * 300,
        "x" * 150 + "y" + "x" * 150,
        "x" * 298,
        "z" * 63,
        "z" * 64,
    ]
    counts = Counter(
        name for text in raw_names if text and (name := text.strip(" ").lower())
    )
    edges = (
        pair for pair in itertools.combinations(counts, 2) if is_one_edit_apart(*pair)
    )
    expected = [
        (
            name,
            counts[name],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for group in reference_connected_components(counts, edges)
        for name in group
    ]
    data_dir = write_tables(
        tmp_path, drug_reports=[{"drugname": text} for text in raw_names]
    )
    assert_same_rows(drug_name_spelling_groups(spark, data_dir), expected)


def test_empty_input_returns_no_groups(spark, empty_data):
    assert drug_name_spelling_groups(spark, empty_data).isEmpty()


def test_single_edit_clique_is_reduced_to_star_graph(spark):
    names_df = inline_table(
        spark, [(f"drug{chr(0x4E00 + i)}",) for i in range(500)], "node string"
    )
    assert build_single_edit_edges(names_df).count() == 499


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("wardline.operators.components.EDGES_PER_TASK", 20)
    """Two long chains and a star, dealt out so that no task sees a whole component."""
    edges = [(node, node + 1) for node in range(600) if node != 299] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges_df = inline_table(spark, edges, "source bigint, target bigint").repartition(
        4, F.hash("target")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        labels = rows_of(connected_components(edges_df))
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert set(map(frozenset, members.values())) == reference_connected_components(
        itertools.chain(*edges), edges
    )
    assert all(component in nodes for component, nodes in members.items())
    assert len(labels) == 801
