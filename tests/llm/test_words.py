"""Tests for Spark and NumPy tokenization parity, span merging and span removal."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import split_words
from tests.support import evaluate
from wardline.llm.arrays import iter_chunk_slices, rebatch_by_key
from wardline.llm.expressions import split_words_with_whitespace, word_count
from wardline.llm.spans import SPANS_TYPE, merged, without
from wardline.llm.words import TokenizedTexts

TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two\x0bwords\r\n",
    "no\xa0break é 😀 \x1f",
    "nul\x00 nul",
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab \n\x00é\xa0", max_size=40), min_size=1, max_size=6)
)
def test_words_map_one_to_one_to_codes(texts):
    tokens = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert [
        bytes(tokens.data[start:end]).decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert list(tokens.bounds[1:] - tokens.bounds[:-1]) == [
        len(split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, tokens.codes(), strict=True)))
        == len(set(expected))
        == len(set(tokens.codes()))
    )


def test_word_count_matches_reference(spark):
    assert evaluate(spark, word_count, "text string", TEXTS) == [
        len(split_words(text)) for text in TEXTS
    ]


def test_split_words_with_whitespace_round_trips(spark):
    assert (
        evaluate(
            spark,
            lambda text: F.array_join(split_words_with_whitespace(text), ""),
            "text string",
            TEXTS[3:],
        )
        == TEXTS[3:]
    )


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    (result,) = evaluate(
        spark,
        merged,
        f"spans {SPANS_TYPE}",
        [[(20, 22), (0, 9), (2, 3), (9, 11), (12, 21)]],
    )
    assert result == [(0, 11), (12, 22)]


def test_span_removal_preserves_remaining_whitespace(spark):
    rows = [
        (" a  b\nc d\te", [(1, 2), (4, 5)]),
        ("a b", [(0, 2)]),
        (" a ", []),
        (None, None),
    ]
    assert evaluate(spark, without, f"text string, spans {SPANS_TYPE}", rows) == [
        " a  c d\t",
        "",
        " a ",
        None,
    ]


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * 2**20, None, *["y"] * 10_000])
    chunks = [
        range(len(texts))[chunk_slice] for chunk_slice in iter_chunk_slices(texts)
    ]
    assert [row for chunk in chunks for row in chunk] == list(range(len(texts)))
    assert max(map(len, chunks)) <= 4096


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [3])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"])] == [
        [1, 1, 1],
        [2, 2],
        [3],
    ]
