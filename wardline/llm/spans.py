"""Utilities for merging and removing word spans, given as zero-based, half-open ``[start, end)`` intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.documents import KEY, attach
from wardline.llm.expressions import slice_words, let, split_words_with_whitespace
from wardline.operators.frames import with_pushdown_barrier

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans_by_document(passages: DataFrame) -> DataFrame:
    """Aggregate each document's ``(KEY, start, end, is_repeat)`` rows into ``shared_spans`` and ``removed_spans``.

    ``shared_spans`` covers all of the document's passages; ``removed_spans`` covers only duplicates of earlier ones.
    """
    span = F.struct("start", "end")
    return passages.groupBy(*KEY).agg(
        merged(F.collect_set(span)).alias("shared_spans"),
        merged(F.collect_set(F.when(F.col("is_repeat"), span))).alias("removed_spans"),
    )


def removal_report(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, and shared and removed spans and word counts per row of ``docs``."""
    shared, removed = (
        F.coalesce(name, F.array().cast(SPANS_TYPE))
        for name in ("shared_spans", "removed_spans")
    )
    return attach(docs.select("doc_id", "text"), spans).select(
        "doc.doc_id",
        without(F.col("doc.text"), removed).alias("text"),
        count_covered_words(shared).alias("shared_words"),
        count_covered_words(removed).alias("removed_words"),
        shared.alias("shared_spans"),
        removed.alias("removed_spans"),
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Strip ``removed_spans`` from ``docs``, dropping rows that become empty and updating ``n_chars`` if present."""
    has_removals = F.coalesce(F.size("removed_spans") > 0, F.lit(False))
    remaining_text = without(F.col("doc.text"), F.col("removed_spans"))
    joined = attach(docs, spans).select(
        "doc",
        with_pushdown_barrier(
            [has_removals.alias("is_cut"), remaining_text.alias("rest")]
        ),
    )
    doc = F.col("doc").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        length = F.length("rest").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(F.col("is_cut"), length).otherwise(F.col("doc.n_chars"))
        )
    return (
        joined.filter(~F.col("is_cut") | (F.col("rest") != ""))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    After sorting starts and ends independently, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(sorted_bounds, merge_sorted_bounds)


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must already be merged."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def without(text: Column, spans: Column) -> Column:
    """Remove already merged ``spans`` from ``text``, preserving the whitespace after each remaining word."""

    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.array_join(
            F.zip_with(starts, ends, lambda start, end: slice_words(words, start, end)),
            "",
        )

    return F.when(
        F.size(spans) > 0, let(split_words_with_whitespace(text), join_remaining_words)
    ).otherwise(text)
