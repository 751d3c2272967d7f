"""Test that infilling examples match a list-based reference implementation and round-trip to the original text."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_matches_duckdb,
    join_words,
    generate_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from wardline.llm.infilling import InfillingConfig, build_infilling_examples
from wardline.llm.jobs import fill_in_middle
from wardline.llm.jobs_sql import FILL_IN_MIDDLE

SPLITTERS = {
    "word": re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+").findall,
    "line": lambda text: [line for line in re.split(r"(?<=\n)", text) if line],
    "character": list,
}


def reference_infilling_example(doc_id, text, config):
    text, (prefix_sentinel, middle_sentinel, suffix_sentinel) = (
        text or "",
        config.sentinels,
    )
    units = SPLITTERS[config.unit](text)
    digest = hashlib.sha256(
        f"{config.seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or hash_values[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", text, text
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    prefix = prefix_sentinel + "".join(units[:middle_start])
    suffix = suffix_sentinel + "".join(units[middle_end:])
    is_suffix_first = hash_values[3] % 100 < config.suffix_first_percent
    form, context = (
        ("spm", suffix + prefix) if is_suffix_first else ("psm", prefix + suffix)
    )
    return (
        doc_id,
        len(units),
        form,
        context + middle_sentinel + "".join(units[middle_start:middle_end]),
        text,
    )


def assert_matches_reference_examples(spark, rows, config):
    examples = build_infilling_examples(
        with_conflicting_columns(create_texts_df(spark, rows)), config
    )
    expected = [reference_infilling_example(*row, config) for row in rows]
    assert_same_rows(
        examples.withColumn("restored", config.restore(F.col("text"), F.col("form"))),
        expected,
    )
    return Counter(form for _, _, form, _, _ in expected)


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("line", 90, 50, seed=7),
        InfillingConfig("character", 100, 50, sentinels=("[$1]", "[\\]", "2§")),
    ],
)
def test_matches_reference_on_special_characters(spark, infilling):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x00\x85\xa0\u2028<>PSM\\é😀",
        "word",
        "$1",
        "<P",
        "S>",
        "e\u0301",
        "%s",
        "  ",
    ]
    rows = [
        (n - 300, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for n in range(1500)
    ]
    assert set(assert_matches_reference_examples(spark, rows, infilling)) == {
        "plain",
        "psm",
        "spm",
    }


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "has <M> inside"),
        (5, "a b c"),
        (5, "a b c"),
        (5, "d e f"),
    ]
    rows += [(None, "no id here"), (None, None), (-(2**63), "least id")]
    assert (
        assert_matches_reference_examples(spark, rows, InfillingConfig(percent=100))[
            "plain"
        ]
        == 4
    )
    assert not assert_matches_reference_examples(spark, [], InfillingConfig())


@pytest.mark.parametrize("unit", SPLITTERS)
def test_very_long_texts_do_not_cause_stack_overflow(spark, unit):
    texts = [
        join_words(generate_words("long", 300_000)),
        "😀\n" * 300_000,
        "x" * 10**6,
        "x" + " " * 10**6,
    ]
    assert "plain" not in assert_matches_reference_examples(
        spark, list(enumerate(texts)), InfillingConfig(unit, percent=100)
    )


def test_matches_duckdb_on_sample_without_python_udf_or_shuffle(spark, sample_data):
    result = fill_in_middle(spark, sample_data)
    assert_matches_duckdb(result, FILL_IN_MIDDLE, sample_data, "documents")
    plan = get_physical_plan(result)
    assert plan.count("regexp_replace") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("", "<M>", "<S>"), ("|P|", "|M|", "|S|")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=sentinels)
