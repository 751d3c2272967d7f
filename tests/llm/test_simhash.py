"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force all-pairs implementation."""

import random

import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    join_words,
    generate_words,
    split_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from wardline.llm.jobs import near_duplicates
from wardline.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from wardline.operators.frames import inline_table


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for u, v in edges:
        if components[u] is not components[v]:
            components |= dict.fromkeys(merged := components[u] | components[v], merged)
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_radius(fingerprints, radius=4):
    pairs = (
        (left, right) for left in fingerprints for right in fingerprints if left < right
    )
    return [
        pair
        for pair in pairs
        if ((fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64).bit_count()
        <= radius
    ]


def brute_force_simhash_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_connected_components(
        texts, find_pairs_within_radius(fingerprints)
    )
    return sorted(
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_sample_documents(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_data, "documents")
    }
    assert sorted(
        near_duplicates(spark, sample_data).collect()
    ) == brute_force_simhash_groups(texts)


def test_edge_case_texts(spark):
    long_text = join_words(generate_words("long", 70_000))
    edge_cases = [
        None,
        "",
        " \n",
        "ONE",
        "one",
        "É",
        "é",
        "a b\tc",
        "a\xa0b c",
        "a b c d e",
        "x " * 300,
    ]
    texts = dict(enumerate([*edge_cases, long_text, long_text + " end"]))
    assert sorted(
        near_duplicate_groups(create_texts_df(spark, texts)).collect()
    ) == brute_force_simhash_groups(texts)


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(),
        SimHashConfig(cell_size=8, tile_size=5),
        SimHashConfig(radius=3, key_fields=0, cell_size=40, tile_size=7),
    ],
)
def test_partitioned_search_preserves_connected_components(spark, simhash):
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [
        0,
        0b1111,
        0b11111 << 20,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(150)),
    ]
    for _ in range(300):
        values.append(flip_random_bits(rng.choice(values), rng.randint(3, 5)))
    values += [flip_random_bits(values[9], 3) for _ in range(200)]
    signed_values = {value - 2**63 for value in values}

    fingerprints_df = inline_table(
        spark, [(value,) for value in signed_values], "fingerprint bigint"
    )
    expected = find_pairs_within_radius(
        {value: value for value in signed_values}, simhash.radius
    )
    assert reference_connected_components(
        signed_values, find_spanning_edges(fingerprints_df, simhash).collect()
    ) == reference_connected_components(signed_values, expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (
        join_words(generate_words(seed, 400)) for seed in range(3)
    )
    rows = [
        (5, text_a, "en", "a", 1),
        (2, text_a.upper(), "en", "b", 2),
        (None, text_a, None, None, None),
    ]
    rows += [
        (7, text_b, "en", "a", 3),
        (7, text_b, "en", "a", 3),
        (7, text_b, "de", None, 3),
    ]
    rows += [(7, "same id", "en", "a", 4)]
    rows += [
        (None, text_c, "en", "a", 5),
        (None, text_c, "en", "a", 5),
        (8, None, "en", "a", 6),
        (9, "", "en", "a", 7),
    ]
    docs = with_conflicting_columns(inline_table(spark, rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.n_chars for row in deduplicated_df.collect()) == [2, 3, 4, 5, 6]
    group_sizes_df = near_duplicate_groups(docs).groupBy("component_id").count()
    assert dict(group_sizes_df.collect()) == {2: 3, 7: 4, None: 2, 8: 2}


def test_empty_table(spark):
    assert near_duplicate_groups(create_texts_df(spark, {})).collect() == []
