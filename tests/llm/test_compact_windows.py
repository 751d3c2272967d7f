"""Test that compact windows cover all passages and the search finds injected near duplicates with no false positives."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    get_covered_positions,
    jaccard,
    join_words,
    generate_words,
    shingle_set,
    split_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from wardline.llm import window_tiles
from wardline.llm.compact_windows import (
    build_cartesian_trees,
    near_repeated_spans,
    find_similar_passages,
)
from wardline.llm.documents import read_corpus
from wardline.llm.jobs import near_repeated_passages, repeated_passages
from wardline.llm.passages import PassageSearchConfig, find_similar_spans
from wardline.llm.spans import removal_report


def get_removed_spans_by_id(docs, config=PassageSearchConfig()):
    return {
        row.doc_id: row.removed_spans
        for row in removal_report(docs, near_repeated_spans(docs, config)).collect()
    }


@pytest.mark.parametrize("distinct_values", [1, 3, 10**6])
def test_each_long_passage_maps_to_one_window_rooted_at_its_minimum(distinct_values):
    values = (
        np.random.default_rng(0).integers(distinct_values, size=90).astype(np.uint64)
        << 32
    )
    starts = np.array([0, 40, 43, 43])
    ends = np.array([38, 43, 39, 90])
    nodes = list(zip(*build_cartesian_trees(values, starts, ends, 6), strict=True))
    for start, end in zip(starts, ends, strict=True):
        for span_start in range(start, end):
            for span_end in range(span_start + 6, end + 1):
                (node,) = (
                    node
                    for _, node, left, right in nodes
                    if left <= span_start <= node < span_end <= right
                )
                assert values[node] == values[span_start:span_end].min()


def test_matches_lightly_edited_but_not_heavily_edited_passages(spark):
    texts, expected = {}, {}
    for case in range(60):
        passage = generate_words(("passage", case), 120)
        variants = [
            [*passage[:40], "changed", *passage[41:80], "changed", *passage[81:]],
            [*passage[:55], "two", "more", *passage[55:]],
            passage[:60] + passage[63:],
            ["changed" if pos % 12 == 6 else word for pos, word in enumerate(passage)],
        ]
        edited = variants[case % 4]
        texts[case] = join_words(
            generate_words(("a", case), case), passage, generate_words(("b", case), 70)
        )
        texts[100 + case] = join_words(
            generate_words(("c", case), 90), edited, generate_words(("d", case), case)
        )
        expected |= {
            case: [],
            100 + case: [(90, 90 + len(edited))] if case % 4 < 3 else [],
        }
    assert get_removed_spans_by_id(create_texts_df(spark, texts)) == expected


def test_frequent_passage_pairs_with_first_occurrence_instead_of_all_duplicates(spark):
    texts = {
        n: join_words(
            generate_words(n, 30),
            generate_words("hot" if n % 3 == 0 else -n, 60),
            generate_words(n + 0.5, 30),
        )
        for n in range(300)
    }
    pairs = find_similar_passages(create_texts_df(spark, texts)).select(
        "doc_order", "source_doc_order", "start", "end"
    )
    assert sorted(pairs.filter("source_doc_order = 0").collect()) == [
        (n, 0, 30, 90) for n in range(3, 300, 3)
    ]
    # A min-hash at the passage boundary may first occur in a later duplicate, which also produces a valid pair.
    extra_pairs = pairs.filter("source_doc_order > 0").collect()
    assert len(extra_pairs) < 20 and all(
        n % 3 == m % 3 == 0 and end - start >= 50 for n, m, start, end in extra_pairs
    )


def test_finds_duplicate_passage_despite_earlier_partial_matches(spark):
    texts = {}
    for case in range(30):
        passage = generate_words(case, 60)
        texts |= {
            10 * case
            + n: join_words(
                generate_words((case, n), 50), passage[15 * n : 15 * n + 19]
            )
            for n in range(4)
        }
        texts |= {
            10 * case
            + n: join_words(
                generate_words((case, n), 20), passage, generate_words((n, case), 20)
            )
            for n in (4, 5)
        }
    removed = {
        doc_id: spans
        for doc_id, spans in get_removed_spans_by_id(
            create_texts_df(spark, texts)
        ).items()
        if spans
    }
    assert removed == {10 * case + 5: [(20, 80)] for case in range(30)}


@pytest.mark.parametrize(
    ("stock_words", "search"),
    [
        (45, PassageSearchConfig()),
        (49, PassageSearchConfig()),
        (49, PassageSearchConfig(crowd=32)),
    ],
)
def test_finds_duplicate_passage_with_common_boilerplate_prefix(
    spark, stock_words, search
):
    texts = {}
    for case in range(20):
        passage = generate_words(("passage", case), 52)
        for n in range(32):
            shared = passage[:stock_words] if n < 30 else passage
            texts[100 * case + n] = join_words(
                (f"a{case}-{n}-{pos}" for pos in range(30)), shared, [f"b{case}-{n}"]
            )
    removed = {
        doc_id: spans
        for doc_id, spans in get_removed_spans_by_id(
            create_texts_df(spark, texts), search
        ).items()
        if spans
    }
    assert removed == {100 * case + 31: [(30, 82)] for case in range(20)}


def test_bucket_size_threshold_does_not_affect_results(spark):
    texts, expected = {}, {}
    for case in range(4000):
        # One substitution in 50 words gives a similarity of 41 / 51, just above the threshold.
        passage = generate_words(case, 50)
        texts |= {
            case: join_words(passage),
            4000 + case: join_words(passage[:25], ["changed"], passage[26:]),
        }
        expected |= {case: [], 4000 + case: [(0, 50)]}
    for bucket_threshold in (1, 24, 10_000):
        assert (
            get_removed_spans_by_id(
                create_texts_df(spark, texts),
                PassageSearchConfig(crowd=bucket_threshold),
            )
            == expected
        )


@pytest.mark.parametrize("crowd", [24, 10_000])
def test_finds_sources_anywhere_in_large_bucket(spark, crowd):
    boilerplate = generate_words("stock", 49)
    texts = {}
    for n in range(300):
        # Documents from id 200 on reuse an earlier document's context words; those with odd ids also have an edit.
        case = n - 100 if n >= 200 else n
        context_words = [f"own{case}-{pos}" for pos in range(6)]
        phrase = (
            [*boilerplate[:20], f"changed{n}", *boilerplate[21:]]
            if n >= 200 and n % 2
            else boilerplate
        )
        texts[n] = join_words(
            [f"a{n}"],
            context_words[: case % 7],
            phrase,
            context_words[case % 7 :],
            [f"b{n}"],
        )
    removed = get_removed_spans_by_id(
        create_texts_df(spark, texts), PassageSearchConfig(crowd=crowd)
    )
    assert removed == {n: [(1, 56)] if n >= 200 else [] for n in texts}


@pytest.mark.parametrize("runs_in_memory", [0, 2**20])
@pytest.mark.parametrize("vocabulary", [2, 4, 10**6])
def test_bucket_index_matches_all_pairs_comparison(
    monkeypatch, vocabulary, runs_in_memory
):
    monkeypatch.setattr(window_tiles, "RUNS_IN_MEMORY", runs_in_memory)
    rng, rows = np.random.default_rng(vocabulary), []
    original = rng.integers(vocabulary, size=165)

    def apply_random_edits(words):
        words = np.where(
            rng.random(len(words)) < 0.02, rng.integers(10**6, size=len(words)), words
        )
        words = np.repeat(words, rng.choice(3, len(words), p=[0.01, 0.98, 0.01]))
        return np.roll(words, rng.choice([0, 0, 0, 30]))

    for n in range(40):
        prefix = apply_random_edits(original[:80])
        codes = (
            np.concatenate([prefix, original[80:85], apply_random_edits(original[85:])])
            .astype(np.uint32)
            .tobytes()
        )
        location = {
            "signature": 0,
            "tile": 0,
            "doc_order": n,
            "doc_digest": 0,
            "start": 0,
            "node": len(prefix),
        }
        rows.append(
            location
            | {"codes": codes, "settled": None, "is_source": True, "is_unsettled": True}
        )
    tile = window_tiles.Tiles(pa.RecordBatch.from_pylist(rows), PassageSearchConfig())
    matched = {
        (n, pos)
        for n, _, _, _, start, end, *_ in tile.matches()
        for pos in range(start, end)
    }
    tokens = np.split(tile.tokens, tile.bounds[1:-1])
    reference_spans = [
        (n, start, end)
        for n in range(40)
        for source in tokens[:n]
        for start, end, *_ in find_similar_spans(
            tokens[n], source, PassageSearchConfig()
        )
    ]
    required = {
        (n, pos)
        for n, start, end in reference_spans
        if start <= rows[n]["node"] < end
        for pos in range(start, end + 4)
    }
    assert (
        set()
        < required
        <= matched
        <= {
            (n, pos)
            for n, start, end in reference_spans
            for pos in range(start, end + 4)
        }
    )


def test_batched_tile_search_matches_per_tile_search():
    rng, tiles = np.random.default_rng(3), []
    original = rng.integers(10**6, size=120)
    for tile in range(12):
        tiles.append([])
        for n in range(3 * tile + 1):
            is_edited = (rng.random(120) < 0.02) & (abs(np.arange(120) - 62) > 2)
            codes = (
                np.where(is_edited, rng.integers(10**6, size=120), original)
                .astype(np.uint32)
                .tobytes()
            )
            location = {
                "signature": tile // 2,
                "tile": tile % 2,
                "doc_order": n // 2,
                "doc_digest": 0,
                "start": 0,
            }
            flags = {
                "is_source": bool(rng.random() < 0.7),
                "is_unsettled": bool(rng.random() < 0.7),
            }
            tiles[-1].append(
                location | flags | {"node": 60, "codes": codes, "settled": None}
            )

    def find_matches(rows):
        return list(
            window_tiles.Tiles(
                pa.RecordBatch.from_pylist(rows), PassageSearchConfig()
            ).matches()
        )

    per_tile_matches = [match for rows in tiles for match in find_matches(rows)]
    assert (
        len(per_tile_matches) > 50
        and find_matches([row for rows in tiles for row in rows]) == per_tile_matches
    )


def test_finds_near_duplicates_across_cumulative_edits(spark):
    rng = random.Random(2)
    versions = {}
    expected = set()
    for case in range(12):
        passage = generate_words(case, 60)
        ids = rng.sample(range(100 * case, 100 * case + 100), 20)
        for step, doc_id in enumerate(ids):
            passage[6 + 6 * (step % 8)] = f"changed{doc_id}"
            versions[doc_id] = join_words(
                generate_words((doc_id, "before"), 30),
                passage,
                generate_words((doc_id, "after"), 30),
            )
        # One edit gives a similarity of 51 / 61, so of two successive versions the higher id is a near duplicate.
        expected |= set(map(max, ids, ids[1:]))
    matched_ids = {
        doc_id
        for doc_id, spans in get_removed_spans_by_id(
            create_texts_df(spark, versions)
        ).items()
        if spans
    }
    assert len(matched_ids & expected) >= 0.98 * len(expected)


def test_recall_against_brute_force_aligned_windows(spark):
    rng, texts, expected = random.Random(1), {}, {}
    for case in range(150):
        original = generate_words(case, rng.randint(50, 130))
        edited = [
            f"changed{pos}" if rng.random() < 0.025 else word
            for pos, word in enumerate(original)
        ]
        texts |= {case: join_words(original), 1000 + case: join_words(edited)}
        windows = (
            (pos, edited[pos : pos + 50], original[pos : pos + 50])
            for pos in range(len(edited) - 49)
        )
        expected[1000 + case] = get_covered_positions(
            (pos, pos + 50)
            for pos, left, right in windows
            if (left[:5], left[-5:]) == (right[:5], right[-5:])
            and jaccard(shingle_set(left), shingle_set(right)) >= 0.8
        )
    removed = get_removed_spans_by_id(create_texts_df(spark, texts))
    true_positives = sum(
        len(positions & get_covered_positions(removed[doc_id]))
        for doc_id, positions in expected.items()
    )
    assert true_positives >= 0.98 * sum(map(len, expected.values()))


def test_reported_similarity_matches_exact_jaccard_on_sample(spark, sample_data):
    words_by_id = {
        row["doc_id"]: split_words(row["text"])
        for row in read_table_rows(sample_data, "documents")
    }
    pairs = find_similar_passages(read_corpus(spark, sample_data)).collect()
    assert pairs
    for pair in pairs:
        passage = words_by_id[pair.doc_order][pair.start : pair.end]
        source = words_by_id[pair.source_doc_order][pair.source_start : pair.source_end]
        assert (
            pair.source_doc_order < pair.doc_order
            and min(len(passage), len(source)) >= 50
        )
        assert (
            pair.similarity == jaccard(shingle_set(passage), shingle_set(source)) >= 0.8
        )


def test_finds_exact_duplicates_in_sample(spark, sample_data):
    exact, near = (
        {
            (row.doc_id, pos)
            for row in job(spark, sample_data).collect()
            for pos in get_covered_positions(row.removed_spans)
        }
        for job in (repeated_passages, near_repeated_passages)
    )
    assert len(exact & near) >= 0.99 * len(exact)


def test_edge_case_rows(spark):
    passage = generate_words("passage", 60)
    unshared = generate_words("own", 60)
    rows = [
        (1, join_words(passage)),
        (1, join_words(passage)),
        (2, None),
        (3, ""),
        (4, join_words(unshared, unshared)),
        (5, "la " * 50_000),
    ]
    rows += [
        (6, "la " * 70),
        (None, join_words(generate_words("long", 200_000), passage)),
    ]
    docs = with_conflicting_columns(create_texts_df(spark, rows))
    report = removal_report(docs, near_repeated_spans(docs)).select(
        "doc_id", "removed_words"
    )
    assert report.orderBy("doc_id").collect() == [
        (None, 60),
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
        (6, 70),
    ]


def test_empty_table(spark):
    assert get_removed_spans_by_id(create_texts_df(spark, {})) == {}
