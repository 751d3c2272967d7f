"""Tests that the sparse suffix array finds the same repeated windows as brute-force enumeration."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_covered_positions,
    join_words,
    generate_words,
    split_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from wardline.llm.jobs import repeated_passages
from wardline.llm.spans import removal_report, remove_spans
from wardline.llm.suffix_arrays import repeated_spans
from wardline.operators.frames import inline_table
from wardline.scratch import discarding_intermediates


def assert_matches_brute_force(report_df, texts, window_size):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    occurrences_by_hash = defaultdict(list)
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - window_size + 1):
            occurrences_by_hash[hash(tuple(words[start : start + window_size]))].append(
                (doc_id, start)
            )
    shared = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        matches
        for matches in occurrences_by_hash.values()
        if matches[0][0] != matches[-1][0]
    ):
        for doc_id, start in occurrences:
            shared[doc_id].update(range(start, start + window_size))
            removed[doc_id].update(
                range(start, start + window_size) if doc_id != occurrences[0][0] else ()
            )

    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(removed.values())
    for row in rows:
        assert (
            get_covered_positions(row.shared_spans),
            get_covered_positions(row.removed_spans),
        ) == (shared[row.doc_id], removed[row.doc_id])
        assert row.removed_words == len(removed[row.doc_id])
        remaining_words = [
            word
            for i, word in enumerate(words_by_doc[row.doc_id])
            if i not in removed[row.doc_id]
        ]
        assert split_words(row.text) == remaining_words


@pytest.mark.parametrize(("seed_words", "lane_size"), [(2, 1000), (4, 3), (11, 1)])
def test_two_word_vocabulary_with_frequent_seed_collisions(
    spark, seed_words, lane_size
):
    rng = random.Random(seed_words)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randint(0, 40)))
        for doc_id in range(-5, 60)
    }
    docs = create_texts_df(spark, texts)
    assert_matches_brute_force(
        removal_report(docs, repeated_spans(docs, 12, seed_words, lane_size)), texts, 12
    )


def test_sample_documents(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_data, "documents")
    }
    assert_matches_brute_force(repeated_passages(spark, sample_data), texts, 50)


def test_removal_threshold_is_50_words_even_at_end_of_long_text(spark):
    passage = generate_words("passage", 50)
    texts = {
        1: join_words(generate_words(1, 9), passage),
        2: join_words(passage[:49], generate_words(2, 9)),
    }
    texts[3] = join_words(generate_words(3, 300_000), passage)
    docs = create_texts_df(spark, texts)
    report_df = removal_report(docs, repeated_spans(docs)).select(
        "doc_id", "removed_spans"
    )
    assert dict(report_df.collect()) == {1: [], 2: [], 3: [(300_000, 300_050)]}


def test_edge_case_rows(spark):
    passage = join_words(generate_words("passage", 60))
    single_doc_passage = join_words(generate_words("own", 60))
    unchanged_rows = [
        (1, passage, "en", "a", 7),
        (1, passage, "en", "a", 7),
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, f"{single_doc_passage} {single_doc_passage}", "en", "a", None),
    ]
    duplicate_passage_rows = [
        (5, passage, "en", "a", 1),
        (None, f"first\n{passage} last", None, None, None),
    ]
    docs = with_conflicting_columns(
        inline_table(spark, unchanged_rows + duplicate_passage_rows, DOCUMENT_SCHEMA)
    )
    result_df = remove_spans(docs, repeated_spans(docs))
    assert result_df.dtypes == docs.dtypes
    expected = [*unchanged_rows, (None, "first\nlast", None, None, 10)]
    assert sorted((row[:5] for row in result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_keeps_exactly_one_passage_copy_when_texts_share_doc_id(spark):
    docs = create_texts_df(
        spark,
        [
            (7, join_words(generate_words(seed, 5), generate_words("passage", 50)))
            for seed in (1, 2)
        ],
    )
    assert sorted(
        row.removed_words
        for row in removal_report(docs, repeated_spans(docs)).collect()
    ) == [0, 50]


def test_empty_table(spark):
    docs = create_texts_df(spark, {})
    assert removal_report(docs, repeated_spans(docs)).collect() == []


def test_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with discarding_intermediates():
        spans_df = repeated_spans(
            create_texts_df(
                spark, dict.fromkeys((1, 2), join_words(generate_words(0, 50)))
            )
        )
        assert (
            spans_df.count() == 2
            and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths
