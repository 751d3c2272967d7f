"""Tests that mix targets and quotas match sequential reference implementations and output texts match the plan."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    join_words,
    generate_words,
    split_words,
    with_conflicting_columns,
)
from tests.support import rows_of, read_table_rows
from wardline.llm.jobs import source_mix
from wardline.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from wardline.operators.frames import inline_table

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(max_block_words=4, blocks_per_shard=100)


def make_rows():
    rng = random.Random(0)
    sources = ["Z"] * 60 + ["a"] * 2 + ["b"] * 9 + ["é"] * 20 + [None] * 12
    rows = [
        (doc_id, join_words(generate_words(doc_id, rng.randint(1, 150))), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[65],
        (None, "no\nid", "b"),
        (0, "same id", "a"),
        (200, None, "é"),
        (201, " ", "void"),
    ]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if rate * weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_near_targets(usage, rows, tolerance):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, **tolerance)


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(inline_table(spark, make_rows(), SCHEMA))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs), RECIPE)


def test_edge_case_rows_and_capped_sources(mix):
    assert_near_targets(mix.usage().collect(), make_rows(), {"abs": 1})


def test_sample_documents(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_data, "documents")
    ]
    assert_near_targets(source_mix(spark, sample_data).collect(), rows, {"abs": 2})


def test_meets_targets_with_skewed_source_sizes(spark):
    rows = [(doc_id, "word " * 4000, "large") for doc_id in range(200)] + [
        (200, "a " * 80, "small"),
        (201, "b " * 150, "tiny"),
    ]
    docs = inline_table(spark, rows := [*rows, (202, "c", "trace")], SCHEMA)
    mix = plan_mix(docs, assign_cyclic_weights(docs))
    assert_near_targets(mix.usage().collect(), rows, {"abs": 0.5})
    block_counts = dict(mix.quotas.groupBy("block_words").sum("blocks").collect())
    assert block_counts[1024] == 780 and block_counts[32] + block_counts[1] < 4 * 64


def test_quotas_match_sequential_sainte_lague_apportionment(mix):
    remaining, quotas = {
        row.source: row.target for row in mix.targets.orderBy("source").collect()
    }, Counter()
    for block_size, round_fn in ((4, math.floor), (1, math.ceil)):
        allocated, first_shard = Counter(), len({shard for shard, _, _ in quotas})
        for block_index in range(round(sum(remaining.values()) / block_size)):
            if eligible := [
                source
                for source, words in remaining.items()
                if allocated[source] < round_fn(words / block_size)
            ]:
                selected_source = max(
                    eligible,
                    key={
                        source: remaining[source] / (2 * allocated[source] + 1)
                        for source in eligible
                    }.get,
                )
                allocated[selected_source] += 1
                quotas[
                    first_shard + block_index // RECIPE.blocks_per_shard,
                    selected_source,
                    block_size,
                ] += 1
        remaining = {
            source: words - block_size * allocated[source]
            for source, words in remaining.items()
        }
    assert {
        (row.shard, row.source, row.block_words): row.blocks
        for row in mix.quotas.collect()
    } == quotas


def test_each_slot_contains_one_full_block_of_planned_words(mix, docs):
    words = {
        (doc_id, source): split_words(text) for doc_id, text, source in make_rows()
    }
    slots = defaultdict(list)
    for segment in mix.texts(docs).collect():
        assert (
            split_words(segment.text)
            == words[segment.doc_id, segment.source][
                segment.start : segment.start + segment.words
            ]
        )
        slots[segment.shard, segment.slot] += range(
            segment.position, segment.position + segment.words
        )
    shards = mix.quotas.groupBy("shard", "block_words").sum("blocks").collect()
    expected = {
        (shard, slot): list(range(block_size))
        for shard, block_size, num_blocks in shards
        for slot in range(num_blocks)
    }
    assert {slot: sorted(positions) for slot, positions in slots.items()} == expected


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix, docs):
    weights_df = assign_cyclic_weights(docs)
    shuffled_df = inline_table(spark, make_rows()[::-1], SCHEMA).repartition(7)
    assert rows_of(plan_mix(shuffled_df, weights_df, RECIPE).usage()) == rows_of(
        mix.usage()
    )
    reseeded = plan_mix(
        docs, weights_df, MixConfig(max_block_words=4, blocks_per_shard=100, seed=1)
    )
    assert rows_of(reseeded.quotas) == rows_of(mix.quotas) and rows_of(
        reseeded.usage()
    ) != rows_of(mix.usage())


def test_partially_samples_long_text_and_skips_unweighted_source(spark):
    docs = inline_table(
        spark,
        [(1, "word " * 204_800, "long"), (2, "word " * 51_200, "unlisted")],
        SCHEMA,
    )
    weights_df = inline_table(
        spark, [("long", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    usage_df = plan_mix(docs, weights_df, MixConfig(share=0.4)).usage()
    assert rows_of(usage_df.select("doc_id", "taken")) == [(1, 102_400), (2, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_table_or_null_text(spark, rows):
    docs = inline_table(spark, rows, SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs)).usage().collect() == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(rows)
