"""Test that MinHash fingerprints give unbiased Jaccard similarity estimates for both long and short texts."""

import statistics
import struct
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    jaccard,
    join_words,
    generate_words,
    shingle_set,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import evaluate, get_physical_plan
from wardline.llm.expressions import shingle_hashes, words
from wardline.llm.fingerprints import DIRECT_PROBES, MinHasher, as_hex
from wardline.llm.jobs import document_fingerprints


def compute_similarities(spark, pairs, hasher=MinHasher()):
    return evaluate(
        spark,
        lambda *texts: hasher.likeness(*map(hasher.fingerprint, texts)),
        "a string, b string",
        pairs,
    )


@pytest.mark.parametrize(("length", "bits"), [(8, 4), (40, 1), (40, 8), (3000, 4)])
def test_estimates_are_accurate_and_unbiased(spark, length, bits):
    pairs = [
        (
            generate_words(n, length),
            generate_words(n, 3 * length // 4) + generate_words(-n, length // 4),
        )
        for n in range(1, 61)
    ]
    estimates = compute_similarities(
        spark,
        [(join_words(left), join_words(right)) for left, right in pairs],
        MinHasher(bits=bits),
    )
    errors = [
        estimate - jaccard(*map(shingle_set, pair))
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert abs(statistics.mean(errors)) < 0.02 and statistics.stdev(errors) < 0.07


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    def compute_hashes_and_fingerprint(text):
        return F.struct(
            shingle_hashes(words(text), 5), as_hex(MinHasher().fingerprint(text))
        )

    ((hashes, hex_digits),) = evaluate(
        spark,
        compute_hashes_and_fingerprint,
        "text string",
        [join_words(generate_words(0, 400))],
    )
    min_hashes = {(value >> 56) + 128: value for value in sorted(hashes, reverse=True)}
    assert len(hex_digits) == 256 > len(min_hashes)
    assert all(
        int(hex_digits[bin_no], 16) == value % 16
        for bin_no, value in min_hashes.items()
    )


@pytest.mark.parametrize("length", [1, 12, 400])
def test_densification_uses_first_non_empty_bin_in_probe_order(spark, length):
    def compute_hashes_and_fingerprint(text):
        return F.struct(
            shingle_hashes(words(text), 5), as_hex(MinHasher().fingerprint(text))
        )

    def get_direct_probes(bin_no):
        return F.array(
            *(
                F.pmod(F.hash(bin_no, F.lit(attempt)), F.lit(256))
                for attempt in range(DIRECT_PROBES)
            )
        )

    def compute_chained_hash(format_codes, *values):
        parts = map(struct.pack, (f"<{code}" for code in format_codes), values)
        return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)

    ((hashes, hex_digits),) = evaluate(
        spark,
        compute_hashes_and_fingerprint,
        "text string",
        [join_words(generate_words(0, length))],
    )
    min_hashes = {(value >> 56) + 128: value for value in sorted(hashes, reverse=True)}
    expected = []
    for bin_no, probes in enumerate(
        evaluate(spark, get_direct_probes, "bin_no int", range(256))
    ):
        priorities = {
            candidate: (compute_chained_hash("ii", bin_no, candidate) + 2**31) % 2**32
            for candidate in range(256)
        }
        source_bin = next(
            candidate
            for candidate in [bin_no, *probes, *sorted(priorities, key=priorities.get)]
            if candidate in min_hashes
        )
        expected.append(
            min_hashes[source_bin]
            if source_bin == bin_no
            else compute_chained_hash("qi", min_hashes[source_bin], bin_no)
        )
    assert hex_digits == "".join(f"{value % 16:x}" for value in expected)


def test_unrelated_single_words_have_low_similarity(spark):
    assert (
        max(
            compute_similarities(spark, [(f"left{n}", f"right{n}") for n in range(100)])
        )
        < 0.1
    )


def test_edge_case_texts(spark):
    long_text = join_words(generate_words("long", 200_000))
    pairs = [
        (None, ""),
        (" \n", ""),
        ("Two  Words", "two\nwords"),
        (long_text, long_text),
    ]
    pairs += [(None, "word"), (long_text, long_text[:-700_000])]
    *equivalent_scores, unrelated_score, truncated_score = compute_similarities(
        spark, pairs
    )
    assert (
        equivalent_scores == [1.0] * 4
        and unrelated_score < 0.1
        and 0.45 < truncated_score < 0.7
    )


def test_fingerprint_handles_conflicting_columns_duplicates_and_empty_input(spark):
    fingerprint = MinHasher().fingerprint(F.col("text"))
    docs = with_conflicting_columns(
        create_texts_df(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    )
    assert [count for _, count in docs.groupBy(fingerprint).count().collect()] == [3]
    assert create_texts_df(spark, {}).select(fingerprint).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, sample_data):
    plan = get_physical_plan(document_fingerprints(spark, sample_data))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
