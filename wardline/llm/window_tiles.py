"""Match compact windows against earlier windows in the same tile, within a single task.

An inverted index of the tile's tokens finds the runs shared by two windows. These give an upper bound on similarity,
so only the few pairs that can reach the threshold need an exact comparison, with no false negatives.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.arrays import (
    columns,
    enumerate_groups,
    is_run_start,
    iter_slices_by_size,
    rebatch_by_key,
)
from wardline.llm.documents import KEY
from wardline.llm.passages import (
    DOCUMENT_PAIR,
    LOCATION,
    SOURCE_LOCATION,
    PassageSearchConfig,
    find_similar_spans,
)
from wardline.llm.words import rolling_hashes

TILE = ("signature", "tile")

# Small tiles are searched together in batches of about this many windows, so the arrays fit in the CPU cache.
WINDOWS_AT_ONCE = 256
# A window sharing more token runs than this with a lane falls back to scanning every source, which needs no extra memory.
RUNS_IN_MEMORY = 2**20


def search_tiles(
    batches: Iterator[pa.RecordBatch], config: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield matches as ``MATCH_SCHEMA`` batches. Input windows must be sorted by ``TILE``, then by document."""
    types = dict.fromkeys(DOCUMENT_PAIR, pa.int64()) | dict.fromkeys(
        (*LOCATION[2:], *SOURCE_LOCATION[2:]), pa.int32()
    )
    schema = pa.schema(types | {"similarity": pa.float64()})
    chunks = (
        batch[offset : offset + WINDOWS_AT_ONCE]
        for batch in batches
        for offset in range(0, len(batch), WINDOWS_AT_ONCE)
    )
    for tiles in rebatch_by_key(chunks, TILE):
        if matches := list(Tiles(tiles, config).matches()):
            yield pa.record_batch(
                list(map(list, zip(*matches, strict=True))), schema=schema
            )


class _RunEndpoints(NamedTuple):
    """Endpoints of shared runs on one side. ``firsts`` and ``counts`` define two ranges of ``places`` per token."""

    places: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


class Tiles:
    """A batch of complete tiles, with each tile's windows in document order and all tokens in one flat array.

    Each tile has its own token ids, so many small tiles can share one index and one search without cross-tile matches.
    """

    def __init__(self, windows: pa.RecordBatch, config: PassageSearchConfig) -> None:
        self.search = config
        self.settled = windows["settled"]
        self.keys = np.column_stack(columns(windows, *KEY))
        self.starts, nodes = columns(windows, "start", "node")
        self.is_source, is_unresolved = columns(windows, "is_source", "is_unsettled")
        indices = np.arange(len(windows))
        tile_keys = columns(windows, *TILE)
        self.tile_start = np.maximum.accumulate(indices * is_run_start(*tile_keys))
        self.earlier_windows = np.maximum.accumulate(
            indices * is_run_start(*tile_keys, *self.keys.T)
        )

        word_counts = pc.binary_length(windows["codes"]).to_numpy() // 4
        token_counts = word_counts - config.shingle_words + 1
        self.window, word_offsets = _expand_ranges(
            np.cumsum(word_counts) - word_counts, token_counts
        )
        self.bounds = np.append(0, np.cumsum(token_counts))
        hashes = rolling_hashes(
            np.frombuffer(b"".join(windows["codes"].to_pylist()), np.uint32),
            config.shingle_words,
        )
        self.tokens = np.unique(
            hashes[word_offsets].view(np.int64) + self.tile_start[self.window],
            return_inverse=True,
        )[1]

        node_tokens = self.tokens[self.bounds[:-1] + nodes - self.starts]
        node_positions = np.flatnonzero(self.tokens == node_tokens[self.window])
        self.first_node, self.last_node = _first_and_last_per_key(
            node_positions, self.window[node_positions]
        )

        first_source = np.full(len(self.tokens), len(windows))
        in_source = self.is_source[self.window]
        np.minimum.at(first_source, self.tokens[in_source], self.window[in_source])
        in_earlier_source = (
            first_source[self.tokens] < self.earlier_windows[self.window]
        )
        has_min_overlap = (
            np.add.reduceat(in_earlier_source, self.bounds[:-1])
            >= config.min_shared_tokens
        )
        self.known = np.flatnonzero(
            in_earlier_source & (is_unresolved & has_min_overlap)[self.window]
        )

    def matches(self) -> Iterator[tuple]:
        """Yield similar passages for unresolved (``is_unsettled``) windows as ``MATCH_SCHEMA`` rows."""
        shingle_overlap = self.search.shingle_words - 1
        for window, sources, starts, ends in self._candidates():
            offset = self.bounds[window]
            for source, *bounds, similarity in self._matches_of(
                window, sources, starts - offset, ends - offset
            ):
                word_bounds = (
                    self.starts[[window, window, source, source]]
                    + bounds
                    + [0, shingle_overlap, 0, shingle_overlap]
                )
                yield *self.keys[window], *self.keys[source], *word_bounds, similarity

    def _of(self, window: int) -> np.ndarray:
        return self.tokens[self.bounds[window] : self.bounds[window + 1]]

    def _matches_of(
        self, window: int, sources: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Compare a window with each source that could cover unmatched words, highest potential gain first."""
        tokens = self._of(window)
        shingle_overlap = self.search.shingle_words - 1
        is_unmatched = np.ones(len(tokens) + shingle_overlap, bool)
        for span in self.settled[window].as_py() or ():
            is_unmatched[
                max(span["start"] - self.starts[window], 0) : span["end"]
                - self.starts[window]
            ] = False

        def count_unmatched_words() -> np.ndarray:
            prefix_counts = np.append(0, np.cumsum(is_unmatched))
            return prefix_counts[ends + shingle_overlap] - prefix_counts[starts]

        gains = count_unmatched_words()
        while gains[best := gains.argmax()]:
            gains[best] = 0
            for start, end, *rest in find_similar_spans(
                tokens, self._of(sources[best]), self.search
            ):
                if is_unmatched[start : end + shingle_overlap].any():
                    is_unmatched[start : end + shingle_overlap] = False
                    gains = np.minimum(gains, count_unmatched_words())
                    yield sources[best], start, end, *rest

    def _candidates(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each window, the earlier sources that may match around its node, and the widest token range for each."""
        if not len(self.known) or not len(query_positions := self._sought()):
            return
        left_endpoints = self._run_ends(query_positions, -1)
        right_endpoints = self._run_ends(query_positions, 1)
        first_idx, last_idx = _first_and_last_per_key(
            np.arange(len(query_positions)), self.window[query_positions]
        )
        run_counts = np.add.reduceat(left_endpoints.counts.ravel(), 2 * first_idx)

        for first, last in query_positions[
            np.column_stack([first_idx, last_idx])[run_counts > RUNS_IN_MEMORY]
        ]:
            window = self.window[first]
            earlier = np.arange(self.tile_start[window], self.earlier_windows[window])
            sources = earlier[self.is_source[earlier]]
            yield window, sources, np.full_like(sources, first), np.full_like(
                sources, last + 1
            )

        first_idx, last_idx, run_counts = (
            values[run_counts <= RUNS_IN_MEMORY]
            for values in (first_idx, last_idx, run_counts)
        )
        for chunk in iter_slices_by_size(run_counts * query_positions.itemsize):
            _, rows = _expand_ranges(
                first_idx[chunk], last_idx[chunk] + 1 - first_idx[chunk]
            )
            sources, starts, ends = self._pairs(
                *(
                    self._in_earlier(endpoints, query_positions, rows)
                    for endpoints in (left_endpoints, right_endpoints)
                )
            )
            by_window = np.argsort(self.window[starts], kind="stable")
            for group in np.split(
                by_window, np.flatnonzero(is_run_start(self.window[starts[by_window]]))
            )[1:]:
                yield self.window[starts[group[0]]], sources[group], starts[
                    group
                ], ends[group]

    def _sought(self) -> np.ndarray:
        """Return the ``known`` positions that could match a best-case source containing exactly those tokens."""
        positions = self.known
        indices = np.arange(len(self.known))
        first_idx, last_idx = _first_and_last_per_key(
            indices, positions - indices, self.window[positions]
        )
        first_run, last_run = self._reaches(
            self.window[positions[first_idx]],
            positions[first_idx],
            positions[last_idx] + 1,
            first_idx,
            last_idx + 1,
        )
        return positions[
            _expand_ranges(
                first_idx[first_run], last_idx[last_run] + 1 - first_idx[first_run]
            )[1]
        ]

    @cached_property
    def _is_outermost(self) -> dict[int, np.ndarray]:
        """Masks for the first (side -1) and last (side 1) occurrence of each token within its window."""
        size = len(self.tokens)
        order = np.sort(self.tokens * size + np.arange(size)) % size
        is_group_start = is_run_start(self.tokens[order], self.window[order])
        is_first, is_last = np.zeros((2, size), bool)
        is_first[order], is_last[order] = is_group_start, np.roll(is_group_start, -1)
        return {-1: is_first, 1: is_last}

    @cached_property
    def _distinct_before(self) -> np.ndarray:
        return np.append(0, np.cumsum(self._is_outermost[-1]))

    def _run_ends(self, query_positions: np.ndarray, side: int) -> _RunEndpoints:
        """Index source tokens by their neighbour on ``side`` and find those whose neighbour differs from the query's.

        A token repeated within a source is indexed once, without neighbours, and forms its own run.
        """
        tokens, size = self.tokens, len(self.tokens)
        is_query_token = np.zeros(size, bool)
        is_query_token[tokens[query_positions]] = True
        postings = np.flatnonzero(
            is_query_token[tokens]
            & self.is_source[self.window]
            & self._is_outermost[-side]
        )
        is_unique = self._is_outermost[side][postings]
        neighbours = np.full(len(postings), size)
        neighbours[is_unique] = self._neighbours(postings[is_unique], side, size)
        index_keys = tokens[postings] * (size + 2) + neighbours
        order = np.argsort(index_keys)

        base_keys = tokens[query_positions] * (size + 2)
        query_keys = base_keys + self._neighbours(query_positions, side, size + 1)
        bounds = np.searchsorted(
            index_keys[order],
            np.column_stack(
                [base_keys, query_keys, query_keys + 1, base_keys + size + 2]
            ),
        )
        return _RunEndpoints(
            postings[order], bounds[:, ::2], bounds[:, 1::2] - bounds[:, ::2]
        )

    def _neighbours(
        self, positions: np.ndarray, side: int, otherwise: int
    ) -> np.ndarray:
        """Return each position's adjacent token if it is in ``positions`` and the same window, else ``otherwise``."""
        shifted = np.roll(positions, -side)
        is_adjacent = (shifted == positions + side) & (
            self.window[shifted] == self.window[positions]
        )
        return np.where(is_adjacent, self.tokens[shifted], otherwise)

    def _in_earlier(
        self, endpoints: _RunEndpoints, query_positions: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return window and source endpoints of runs that query ``rows`` share with earlier sources, sorted by source."""
        range_ids, posting_idx = _expand_ranges(
            endpoints.firsts[rows].ravel(), endpoints.counts[rows].ravel()
        )
        window_positions = query_positions[rows][range_ids >> 1]
        source_positions = endpoints.places[posting_idx]
        sources = self.window[source_positions]
        valid_idx = np.flatnonzero(
            sources < self.earlier_windows[self.window[window_positions]]
        )
        valid_idx = valid_idx[
            np.argsort(
                sources[valid_idx] * len(self.tokens) + window_positions[valid_idx]
            )
        ]
        return window_positions[valid_idx], source_positions[valid_idx]

    def _pairs(
        self,
        left_endpoints: tuple[np.ndarray, ...],
        right_endpoints: tuple[np.ndarray, ...],
    ) -> tuple[np.ndarray, ...]:
        """Return the source and the window's widest token range for each pair whose shared runs allow a match."""
        (starts, source_starts), (last_positions, source_last_positions) = (
            left_endpoints,
            right_endpoints,
        )
        sources = self.window[source_starts]
        pair_ids = np.cumsum(is_run_start(sources, self.window[starts]))
        valid_idx = np.flatnonzero(
            np.bincount(pair_ids, last_positions + 1 - starts)[pair_ids]
            >= self.search.min_shared_tokens
        )
        source_counts = (
            self._distinct_before[source_starts[valid_idx]],
            self._distinct_before[source_last_positions[valid_idx] + 1],
        )
        first_run, last_run = self._reaches(
            pair_ids[valid_idx],
            starts[valid_idx],
            last_positions[valid_idx] + 1,
            *source_counts,
        )
        return (
            sources[valid_idx[first_run]],
            starts[valid_idx[first_run]],
            last_positions[valid_idx[last_run]] + 1,
        )

    def _reaches(
        self,
        pair_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        source_start_counts: np.ndarray,
        source_end_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last candidate run for each pair that may match around its window's node.

        Runs must be sorted. Each has a pair id, a start and end in the window, and the source's cumulative distinct
        token counts at its start and end. Between any two runs, the intersection is never underestimated and the
        union is never overestimated, so there are no false negatives.
        """
        cum_distinct = self._distinct_before
        threshold = self.search.similarity
        min_tokens = self.search.min_tokens
        cum_shared = np.append(0, np.cumsum(ends - starts))
        double_counted = np.append(
            0, np.cumsum(cum_distinct[ends] - cum_distinct[starts])
        )
        start_scores = cum_shared[:-1] - threshold * (
            cum_distinct[starts] + source_start_counts - double_counted[:-1]
        )
        end_scores = cum_shared[1:] - threshold * (
            cum_distinct[ends] + source_end_counts - double_counted[1:]
        )

        # Quantize to hundredths of a token, rounding in favour of a match. Offset each pair below all previous pairs.
        start_scores = np.floor(100 * start_scores).astype(np.int64)
        end_scores = np.ceil(100 * end_scores).astype(np.int64) + 1
        score_offsets = pair_ids * (
            end_scores.max(initial=0) - start_scores.min(initial=0) + 1
        )
        start_scores = start_scores - score_offsets
        end_scores = end_scores - score_offsets
        sentinel = np.iinfo(np.int64).max
        max_end_scores = np.append(
            np.maximum.accumulate(end_scores[::-1])[::-1], -sentinel
        )
        min_start_scores = np.append(sentinel, np.minimum.accumulate(start_scores))

        pair_offsets = pair_ids << 32
        window = self.window[starts]
        first_node = self.first_node[window]
        last_node = self.last_node[window]
        first_end = np.searchsorted(
            pair_offsets + ends,
            pair_offsets + np.maximum(starts + min_tokens, first_node + 1),
        )
        last_start = np.searchsorted(
            pair_offsets + starts,
            pair_offsets + np.minimum(ends - min_tokens, last_node),
            "right",
        )
        start_runs = np.flatnonzero(
            (starts <= last_node) & (max_end_scores[first_end] >= start_scores)
        )
        end_runs = np.flatnonzero(
            (ends > first_node) & (min_start_scores[last_start] <= end_scores)
        )
        return (
            _first_and_last_per_key(start_runs, pair_ids[start_runs])[0],
            _first_and_last_per_key(end_runs, pair_ids[end_runs])[1],
        )


def _first_and_last_per_key(
    values: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each run of equal keys."""
    is_group_start = is_run_start(*keys)
    return values[is_group_start], values[np.roll(is_group_start, -1)]


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges, returning the range index and value of each element."""
    range_ids, offsets = enumerate_groups(counts)
    return range_ids, starts[range_ids] + offsets
