"""Exact duplicate passage detection using a sparse suffix array.

Each window of ``min_words`` words selects a *minimiser*: its ``seed_words``-word n-gram with the smallest hash.
Selection depends only on the window's content, so identical windows select the same seed, and adjacent windows
usually select the same position. Only suffixes that start at a minimiser are indexed, one in sixteen by default.
The suffixes are sorted, adjacent entries are compared, and matches are extended in both directions to a full
window. Every duplicate window is found, and overlapping windows are merged into passages.

Words are compared by 32-bit hash, so windows that differ in one word collide about once in four billion times.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    columns,
    enumerate_groups,
    flatten_lists,
    is_run_start,
    generate_salts,
    splitmix64,
    taken,
    iter_text_chunks,
    rebatch_by_key,
)
from wardline.llm.documents import (
    KEY,
    KEY_SCHEMA,
    keyed_texts,
    stored,
    storing_only_result,
)
from wardline.llm.spans import merge_spans_by_document
from wardline.llm.words import TokenizedTexts, rolling_hashes, encode_words
from wardline.operators.joins import join_lookup

SUFFIX_SCHEMA = (
    f"{KEY_SCHEMA}, seed bigint, position int, first_window int, last_window int"
)
# A row with a ``window`` hash is only a candidate: a first occurrence in its lane, yet to be matched across lanes.
MATCH_SCHEMA = f"{KEY_SCHEMA}, start int, end int, is_repeat boolean, window bigint"


@storing_only_result
def repeated_spans(
    docs: DataFrame, min_words: int = 50, seed_words: int = 20, lane_size: int = 500
) -> DataFrame:
    """Find passages of at least ``min_words`` words that appear verbatim in multiple documents.

    Returns one row per matching document, for ``spans.remove_spans`` or ``spans.removal_report``. Each passage is
    retained in the earliest document. Matching is sensitive to case and punctuation but not to whitespace type.

    Null, empty and shorter texts produce no spans, nor do repeats within a single text or duplicate rows with the
    same id. Null ids sort last, and other columns are ignored. Texts are not truncated, and empty input produces
    an empty result.

    A seed with more than ``lane_size`` suffixes is split into salt buckets (lanes). Matching runs within each lane,
    then across lanes using first occurrences. Neither ``lane_size`` nor ``seed_words`` affects the result.
    """
    if not 0 < seed_words < min_words:
        raise ValueError("seed_words must be positive and less than min_words")
    matcher = _WindowMatcher(min_words, seed_words)
    texts = keyed_texts(docs)
    suffixes = stored(
        _filter_shared_seeds(
            stored(texts.mapInArrow(matcher.suffixes, SUFFIX_SCHEMA)), lane_size
        )
    )

    position = F.col("position")
    first_window = F.col("first_window")
    last_window = F.col("last_window")
    with_context = suffixes.join(encode_words(texts), list(KEY)).select(
        *KEY,
        "seed",
        "position",
        F.pmod("doc_digest", "lanes").alias("lane"),
        (F.col("lanes") > 1).alias("has_other_lanes"),
        F.reverse(F.slice("codes", first_window + 1, position - first_window)).alias(
            "before"
        ),
        F.slice(
            "codes", position + seed_words + 1, last_window - position + matcher.reach
        ).alias("after"),
    )
    suffix_array = with_context.repartition("seed", "lane").sortWithinPartitions(
        "seed", "lane", "after"
    )
    matches = stored(suffix_array.mapInArrow(matcher.matches, MATCH_SCHEMA))

    local_matches = matches.filter(F.col("window").isNull()).drop("window")
    return merge_spans_by_document(
        local_matches.unionByName(
            _match_across_salts(matches.filter(F.col("window").isNotNull()))
        )
    )


def _filter_shared_seeds(suffixes: DataFrame, lane_size: int) -> DataFrame:
    """Keep suffixes whose seed is in multiple documents, as no others can match, and add the salt count ``lanes``."""
    seed_stats = suffixes.groupBy("seed").agg(
        F.ceil(F.count("*") / lane_size).alias("lanes"),
        (F.min("doc_digest") < F.max("doc_digest")).alias("is_shared"),
    )
    return join_lookup(
        suffixes, seed_stats.filter("is_shared").drop("is_shared"), ["seed"], "inner"
    ).distinct()


def _match_across_salts(first_occurrences: DataFrame) -> DataFrame:
    """Return the per-lane first occurrences whose window also appears in another lane.

    Each window is aggregated into one summary row keyed by its earliest document, so a document with no summary row
    holds a duplicate. This avoids a skewed join on frequent windows.
    """
    doc_key = F.struct(*KEY)
    is_shared = F.col("is_shared")
    summaries = first_occurrences.groupBy("window").agg(
        F.min(doc_key).alias("earliest"),
        (F.min(doc_key) < F.max(doc_key)).alias("is_shared"),
    )
    combined = first_occurrences.unionByName(
        summaries.select("earliest.*", "window", is_shared), allowMissingColumns=True
    )
    flagged = combined.withColumn(
        "is_shared", F.max(is_shared).over(Window.partitionBy(*KEY, "window"))
    )
    shared = flagged.filter(
        F.col("start").isNotNull() & (is_shared.isNull() | is_shared)
    )
    return shared.select(*KEY, "start", "end", is_shared.isNull().alias("is_repeat"))


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side suffix extraction and matching for windows of ``size`` words."""

    size: int
    seed_words: int

    @property
    def reach(self) -> int:
        """The number of words in a window outside its seed, counting both sides."""
        return self.size - self.seed_words

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each minimiser with the start offsets of the first and last windows that select it."""
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            seeds = rolling_hashes(words.codes(), self.seed_words)
            text_idx, window_starts = enumerate_groups(
                np.maximum(np.diff(words.bounds) - self.size + 1, 0)
            )
            minimisers = _leftmost_minima(seeds, self.reach + 1)[
                words.bounds[text_idx] + window_starts
            ]
            is_first = is_run_start(minimisers)
            first = np.flatnonzero(is_first)
            last = np.flatnonzero(np.roll(is_first, -1))
            yield pa.record_batch(
                taken(chunk, KEY, text_idx[first])
                | {
                    "seed": seeds[minimisers[first]].view(np.int64),
                    "position": (
                        minimisers[first] - words.bounds[text_idx[first]]
                    ).astype(np.int32),
                    "first_window": window_starts[first].astype(np.int32),
                    "last_window": window_starts[last].astype(np.int32),
                }
            )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans shared by sorted suffixes within each lane, plus candidates for cross-lane matching."""
        for suffixes in rebatch_by_key(batches, ["seed", "lane"]):
            (before, left_lengths), (after, right_lengths) = (
                _pad_sequences(suffixes[side], self.reach)
                for side in ("before", "after")
            )
            # Column ``n`` of these matrices represents the window with ``n`` words to the left of the seed.
            left = np.arange(self.reach + 1)
            is_valid = (left <= left_lengths[:, None]) & (
                self.reach - left <= right_lengths[:, None]
            )
            has_earlier, has_later = self._extend(suffixes, before, after, is_valid)
            yield self._spans(suffixes, *_true_runs(has_earlier), is_repeat=True)
            yield self._spans(
                suffixes, *_true_runs(has_later & ~has_earlier), is_repeat=False
            )

            seed, has_other_lanes = columns(suffixes, "seed", "has_other_lanes")
            rows, left = np.nonzero(is_valid & ~has_earlier & has_other_lanes[:, None])
            if len(rows):
                left_hashes = splitmix64(
                    seed.view(np.uint64)[rows] + _prefix_hashes(before)[rows, left]
                )
                window_hashes = splitmix64(
                    left_hashes + _prefix_hashes(after)[rows, self.reach - left]
                )
                yield self._spans(
                    suffixes,
                    rows,
                    left,
                    left,
                    is_repeat=False,
                    window=window_hashes.view(np.int64),
                )

    def _extend(
        self,
        suffixes: pa.RecordBatch,
        before: np.ndarray,
        after: np.ndarray,
        is_valid: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks marking each suffix's windows that also occur in an earlier or a later document.

        Suffixes with a common right context are adjacent in the suffix array. Those with a common left context are
        adjacent when sorted by their preceding words. Identical windows fall in the same group in both orderings.
        """
        lane_ids = np.cumsum(is_run_start(*columns(suffixes, "seed", "lane")))
        left_order = np.lexsort((before.view(f"S{before.strides[0]}")[:, 0], lane_ids))
        right_lcp = _common_prefix_lengths(lane_ids, after)
        left_lcp = _common_prefix_lengths(lane_ids[left_order], before[left_order])
        left_ranks = np.argsort(left_order)
        doc_ranks = _dense_ranks(*columns(suffixes, *KEY))

        has_earlier = np.zeros_like(is_valid)
        has_later = np.zeros_like(is_valid)
        for left in range(self.reach + 1):
            rows = np.flatnonzero(is_valid[:, left])
            right_groups = np.cumsum(right_lcp < self.reach - left)[rows]
            left_groups = np.cumsum(left_lcp < left)[left_ranks[rows]]
            distinct, window_ids = np.unique(
                right_groups << 32 | left_groups, return_inverse=True
            )
            earliest = np.full(len(distinct), len(doc_ranks))
            latest = np.zeros(len(distinct), np.int64)
            np.minimum.at(earliest, window_ids, doc_ranks[rows])
            np.maximum.at(latest, window_ids, doc_ranks[rows])
            has_earlier[rows, left] = earliest[window_ids] < doc_ranks[rows]
            has_later[rows, left] = latest[window_ids] > doc_ranks[rows]
        return has_earlier, has_later

    def _spans(
        self,
        suffixes: pa.RecordBatch,
        rows: np.ndarray,
        min_left: np.ndarray,
        max_left: np.ndarray,
        is_repeat: bool,
        window: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        position = suffixes["position"].to_numpy()[rows]
        return pa.record_batch(
            taken(suffixes, KEY, rows)
            | {
                "start": (position - max_left).astype(np.int32),
                "end": (position - min_left + self.size).astype(np.int32),
                "is_repeat": np.full(len(rows), is_repeat),
                "window": pa.nulls(len(rows), pa.int64()) if window is None else window,
            }
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _pad_sequences(sequences: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded matrix of word codes and the original lengths. Padding sorts first to preserve list order."""
    values, lengths = flatten_lists(sequences)
    matrix = np.full((len(sequences), width), np.iinfo(np.int32).min, np.int32)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix, lengths


def _common_prefix_lengths(lane_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or -1 for a lane's first row."""
    lengths = np.logical_and.accumulate(codes == np.roll(codes, 1, axis=0), axis=1).sum(
        axis=1
    )
    return np.where(is_run_start(lane_ids), -1, lengths)


def _dense_ranks(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    order = np.lexsort((minor, major))
    return np.cumsum(is_run_start(major[order], minor[order]))[np.argsort(order)]


def _true_runs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first column and last column of each run of true values."""
    rows, edges = np.nonzero(np.diff(matrix, axis=1, prepend=False, append=False))
    return rows[::2], edges[::2], edges[1::2] - 1


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Return a matrix whose column ``n`` holds the hash of each row's first ``n`` codes."""
    terms = splitmix64(codes.view(np.uint32) + generate_salts(codes.shape[1]))
    return np.pad(np.cumsum(terms, axis=1), ((0, 0), (1, 0)))
