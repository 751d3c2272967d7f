"""Near-duplicate passage detection using compact windows (Peng, Wang and Deng, SIGMOD 2023).

A text is treated as a sequence of tokens, one per word shingle. For a given hash function, its Cartesian tree has the
minimum token at the root and the tokens on either side in the two subtrees. All passages that lie within a node's
subtree and include the node have the node's token as their min-hash. One *compact window* represents all of them,
and a text has only about two windows per minimum passage length.

Windows are grouped by min-hash. Two passages form a candidate pair where their windows overlap under enough hash
functions, and each candidate is verified by checking its exact Jaccard similarity against the threshold.

Groups can be heavily skewed (one may hold a third of the corpus), so all-pairs comparison is avoided. Each window is
first linked to the earliest window in its group, and an interval join on those links resolves most of them. Regardless
of group size, the rest are then compared with all earlier windows in their group through a token index, which prunes
only windows that cannot contribute another duplicate word.
"""

from collections.abc import Iterator
from contextvars import copy_context
from itertools import batched, chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    columns,
    enumerate_groups,
    is_run_start,
    generate_salts,
    splitmix64,
    iter_slices_by_size,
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
from wardline.llm.passages import (
    CANDIDATE_SCHEMA,
    DOCUMENT_PAIR,
    MATCH_SCHEMA,
    LOCATION,
    SOURCE_LOCATION,
    PassageSearchConfig,
    find_similar_spans,
)
from wardline.llm.spans import merged, merge_spans_by_document
from wardline.llm.window_groups import PACKED_SCHEMA, link_to_earliest, pack_windows
from wardline.llm.window_tiles import TILE, search_tiles
from wardline.llm.words import TokenizedTexts, rolling_hashes
from wardline.operators.joins import join_lookup
from wardline.scratch import discarding_intermediates
from wardline.session import get_shuffle_partitions

# Number of text chunks (about 600,000 windows) checked together for duplicates on the map side, before the shuffle.
CHUNKS_COMPARED_IN_TASK = 32
# After the shuffle, a task holds entire min-hash buckets in memory, each at most 40 MB.
WINDOWS_PER_BUCKET = 2**20
# Equal tokens are ranked by their position times this odd number, which keeps trees shallow on repetitive text.
TIE_BREAKER = 0x9E3779B1
LOW_32_BITS_MASK = 2**32 - 1


def find_similar_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Pair passages (``LOCATION``) with similar ones in earlier documents (``SOURCE_LOCATION``), scored by ``similarity``.

    A passage shared by many documents is paired with its first occurrence, and with few others if any.
    Null, empty and short texts have no passages. A document is never paired with itself, including duplicate rows
    with the same id. Null ids sort last, and other columns are ignored. Texts are not truncated, and empty input
    returns no rows.
    """
    texts = keyed_texts(docs)
    caller_context = copy_context()
    with discarding_intermediates():
        linked_windows = link_to_earliest(_pack_windows(texts, search))
        verified_matches = caller_context.run(
            _verify_links, linked_windows.filter(_has_earlier_source()), texts, search
        )
        unresolved_groups = caller_context.run(
            stored, _get_unresolved_groups(linked_windows, verified_matches, search)
        )
    return verified_matches.union(
        _match_within_groups(unresolved_groups, texts, search)
    ).distinct()


@storing_only_result
def near_repeated_spans(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Group ``find_similar_passages`` results by document, for ``spans.remove_spans`` or ``spans.removal_report``."""
    pairs = find_similar_passages(docs, search)
    duplicates = pairs.select(*LOCATION, F.lit(True).alias("is_repeat"))
    return merge_spans_by_document(
        duplicates.union(pairs.select(*SOURCE_LOCATION, F.lit(False)))
    )


def build_cartesian_trees(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build the Cartesian trees of the sequences ``hashes[start:end]`` top-down, level by level.

    Returns the sequence, position, subtree start and subtree end of each node whose subtree has at least ``min_width``
    values, sorted by position. Values are compared by their upper 32 bits. The first sequence must start at 0.
    """
    _, position = enumerate_groups(np.diff(starts, append=len(hashes)))
    ranks = np.append(
        hashes >> 32 << 32 | position.view(np.uint64) * TIE_BREAKER & LOW_32_BITS_MASK,
        np.uint64(0),
    )
    subtrees = np.column_stack([np.arange(len(starts)), starts, ends])
    levels = [np.empty((4, 0), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 2] - subtrees[:, 1] >= min_width]):
        sequence, start, end = subtrees.T
        min_rank = np.minimum.reduceat(ranks[: end[-1] + 1], subtrees[:, 1:].ravel())[
            ::2
        ]
        root = starts[sequence] + (
            min_rank * pow(TIE_BREAKER, -1, 2**32) & LOW_32_BITS_MASK
        ).view(np.int64)
        levels.append(np.stack([sequence, root, start, end]))
        subtrees = np.column_stack(
            [sequence, start, root, sequence, root + 1, end]
        ).reshape(-1, 3)
    nodes = np.concatenate(levels, axis=1)
    return tuple(nodes[:, np.argsort(nodes[1])])


def _pack_windows(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Generate all windows and pack them into small buckets. The bucket count is a multiple of the partition count."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    # Each hash function yields two windows per minimum passage length, and a word takes at least two bytes.
    max_windows = text_bytes * search.hashes / search.min_tokens
    num_buckets = num_partitions * ceil(
        max_windows / WINDOWS_PER_BUCKET / num_partitions
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_windows(
            map(
                pa.concat_batches,
                batched(_generate_windows(batches, search), CHUNKS_COMPARED_IN_TASK),
            ),
            num_buckets,
        )

    # Sort so that a retried task produces the same chunks regardless of input row order.
    return texts.sortWithinPartitions(*KEY).mapInArrow(pack_partition, PACKED_SCHEMA)


def _generate_windows(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the compact windows of each text as word spans.

    Consecutive nodes with the same token are merged into one window, so repetitive text produces few windows.
    """
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        tokens = rolling_hashes(words.codes(), search.shingle_words)
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - search.shingle_words + 1
        trees = []
        for salt in generate_salts(search.hashes):
            hashes = splitmix64(tokens + salt)
            text_idx, node, start, end = build_cartesian_trees(
                hashes, starts, ends, search.min_tokens
            )
            is_first = is_run_start(text_idx, hashes[node])
            text_idx = text_idx[is_first]
            node = node[is_first]
            start = start[is_first]
            end = end[np.roll(is_first, -1)]
            trees.append(
                np.stack([text_idx, node, start, end, hashes[node].view(np.int64)])
            )
        nodes = np.concatenate(trees, axis=1)
        text_idx, node, start, end, signature = nodes[:, np.argsort(nodes[1])]
        yield pa.record_batch(
            taken(chunk, KEY, text_idx)
            | {
                "start": (start - starts[text_idx]).astype(np.int32),
                "node": (node - starts[text_idx]).astype(np.int32),
                "end": (end - starts[text_idx] + search.shingle_words - 1).astype(
                    np.int32
                ),
                "signature": signature,
            }
        )


def _has_earlier_source() -> Column:
    return F.struct(*(F.col(f"source.{name}") for name in KEY)) < F.struct(*KEY)


def _get_unresolved_groups(
    linked_windows: DataFrame, matches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return all windows in groups with an unresolved window, each resized to the comparison span around its node.

    A window is unresolved (``is_unsettled``) if it is not the earliest in its group and no match covers its node.
    Windows contained in an exact duplicate are dropped, since the original window represents them. The rest carry the
    nearby matched spans (``settled``) and the number of salt buckets needed for their group's unresolved windows
    (``lanes``) and for the whole group (``source_lanes``).
    """
    start = F.col("start")
    node = F.col("node")
    end = F.col("end")
    span = F.struct("start", "end")
    by_document = matches.groupBy("doc_digest").agg(
        merged(F.collect_set(span)).alias("settled"),
        F.collect_set(F.when(F.col("similarity") == 1, span)).alias("exact"),
    )
    is_resolved = F.exists(
        "settled", lambda match: node.between(match["start"], match["end"] - 1)
    ).eqNullSafe(True)
    is_exact_duplicate = F.exists(
        "exact", lambda match: (match["start"] <= start) & (end <= match["end"])
    ).eqNullSafe(True)
    comparison_columns = {
        "start": F.greatest(start - search.margin, node - search.reach, F.lit(0)),
        "end": F.least(end + search.margin, node + search.shingle_words + search.reach),
        "is_unsettled": _has_earlier_source() & ~is_resolved,
    }
    overlapping_spans = F.when(
        F.col("is_unsettled"),
        F.filter(
            "settled", lambda match: (match["start"] < end) & (match["end"] > start)
        ),
    )
    windows = (
        linked_windows.join(by_document, "doc_digest", "left")
        .filter(~is_exact_duplicate)
        .withColumns(comparison_columns)
    )
    windows = stored(
        windows.select(
            "signature",
            *LOCATION,
            "node",
            "is_unsettled",
            overlapping_spans.alias("settled"),
        )
    )
    salt_counts = windows.groupBy("signature").agg(
        F.ceil(F.count_if("is_unsettled") / search.crowd).alias("lanes"),
        F.ceil(F.count("*") / search.crowd).alias("source_lanes"),
    )
    return windows.join(stored(salt_counts.filter(F.col("lanes") > 0)), "signature")


def _match_within_groups(
    windows: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find similar passages between unresolved windows and all earlier windows with the same min-hash.

    Both sides are salted: each ``tile`` pairs one bucket of a group's unresolved windows with one of the whole group.
    """
    salt, source_salt = (
        F.pmod(F.xxhash64(*LOCATION), count_col)
        for count_col in ("lanes", "source_lanes")
    )
    salts, source_salts = (
        F.sequence(F.lit(0), F.col(count_col) - 1)
        for count_col in ("lanes", "source_lanes")
    )
    source_tiles = F.transform(
        salts, lambda other_salt: other_salt * F.col("source_lanes") + source_salt
    )
    unresolved_tiles = F.transform(
        source_salts, lambda other_salt: salt * F.col("source_lanes") + other_salt
    )
    tiles = F.when(
        F.col("is_unsettled"), F.array_union(source_tiles, unresolved_tiles)
    ).otherwise(source_tiles)
    role_flags = {
        "is_source": F.col("tile") % F.col("source_lanes") == source_salt,
        "is_unsettled": F.col("is_unsettled")
        & (F.floor(F.col("tile") / F.col("source_lanes")) == salt),
    }
    tiled_windows = (
        _extract_passages(windows, texts)
        .withColumn("tile", F.explode(tiles))
        .withColumns(role_flags)
    )
    by_tile = (
        tiled_windows.drop("lanes", "source_lanes")
        .repartition(*TILE)
        .sortWithinPartitions(*TILE, *LOCATION)
    )
    return stored(
        by_tile.mapInArrow(lambda batches: search_tiles(batches, search), MATCH_SCHEMA)
    )


@storing_only_result
def _verify_links(
    links: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Build candidate pairs from the links between windows and their ``source``, and return the verified matches."""
    flat_links = links.select(*LOCATION, "source.*").toDF(*LOCATION, *SOURCE_LOCATION)
    by_pair = flat_links.repartition(*DOCUMENT_PAIR).sortWithinPartitions(
        F.xxhash64(*DOCUMENT_PAIR)
    )
    candidates = stored(
        by_pair.mapInArrow(
            lambda batches: _interval_join(batches, search), CANDIDATE_SCHEMA
        )
    )
    with_codes = _with_word_codes(candidates, texts)
    return with_codes.mapInArrow(
        lambda batches: _verify_batches(batches, search), MATCH_SCHEMA
    )


def _interval_join(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Merge each document pair's links into candidates wherever enough of them overlap, checking each side in turn.

    A candidate covers its links plus a margin, since a match may extend into text whose min-hashes link elsewhere.
    """
    margin = search.margin
    for links in rebatch_by_key(batches, DOCUMENT_PAIR):
        group_ids = np.cumsum(is_run_start(*columns(links, *DOCUMENT_PAIR)))
        link_idx = np.arange(len(links))
        for location in (LOCATION, SOURCE_LOCATION):
            start, end = columns(links, *location[2:])
            start_upper_bound = end[link_idx] - search.min_words + 1
            group_ids, member_idx = _find_overlap_regions(
                group_ids, start[link_idx], start_upper_bound, search.min_agreeing
            )
            link_idx = link_idx[member_idx]
        if len(link_idx):
            group_starts = np.flatnonzero(is_run_start(group_ids))
            bounds = {}
            for start, end in (LOCATION[2:], SOURCE_LOCATION[2:]):
                bounds[start] = np.maximum(
                    np.minimum.reduceat(links[start].to_numpy()[link_idx], group_starts)
                    - margin,
                    0,
                )
                bounds[end] = (
                    np.maximum.reduceat(links[end].to_numpy()[link_idx], group_starts)
                    + margin
                )
            yield pa.record_batch(
                taken(links, DOCUMENT_PAIR, link_idx[group_starts]) | bounds
            )


def _find_overlap_regions(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find regions covered by at least ``min_depth`` intervals of a group. Return each overlap's region and interval index."""
    starts = group_ids << 32 | starts
    ends = group_ids << 32 | ends
    points = np.sort(np.concatenate([starts, ends]))
    depth = np.searchsorted(np.sort(starts), points, "right") - np.searchsorted(
        np.sort(ends), points, "right"
    )
    region_starts, region_ends = (
        points[np.diff(depth >= min_depth, prepend=False)].reshape(-1, 2).T
    )
    first_region = np.searchsorted(region_ends, starts, "right")
    interval_idx, offset = enumerate_groups(
        np.searchsorted(region_starts, ends) - first_region
    )
    region_idx = first_region[interval_idx] + offset
    order = np.argsort(region_idx, kind="stable")
    return region_idx[order], interval_idx[order]


def _with_word_codes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``codes`` and ``source_codes`` of both passages. Each distinct passage is extracted only once."""
    locations = candidates.select(*LOCATION).union(candidates.select(*SOURCE_LOCATION))
    passages = stored(_extract_passages(locations, texts))
    with_codes = join_lookup(candidates, passages, LOCATION, "inner")
    return join_lookup(
        with_codes,
        passages.toDF(*SOURCE_LOCATION, "source_codes"),
        SOURCE_LOCATION,
        "inner",
    )


def _extract_passages(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct rows of ``locations``, each with the ``codes`` of the words at its ``LOCATION``."""
    span_attributes = locations.drop(*KEY)
    field_names = span_attributes.columns

    def extract_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, spans = TokenizedTexts.of(chunk["text"]), chunk["spans"].flatten()
            codes, text_idx = (
                np.split(words.codes(), words.bounds[1:-1]),
                chunk["spans"].value_parent_indices().to_numpy(),
            )
            bounds = (spans.field(name).to_numpy() for name in ("start", "end"))
            passages = [
                codes[row][start:end].tobytes()
                for row, start, end in zip(text_idx, *bounds, strict=True)
            ]
            fields = {name: spans.field(name) for name in field_names}
            yield pa.record_batch(
                taken(chunk, KEY, text_idx) | fields | {"codes": passages}
            )

    spans = locations.groupBy(*KEY).agg(
        F.collect_set(F.struct(*field_names)).alias("spans")
    )
    texts_with_spans = texts.join(spans, list(KEY)).dropDuplicates(list(KEY))
    return texts_with_spans.mapInArrow(
        extract_codes,
        ", ".join([KEY_SCHEMA, *map(" ".join, span_attributes.dtypes), "codes binary"]),
    )


def _verify_batches(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    shingle_overlap = search.shingle_words - 1

    def hash_shingles(passages: pa.Array) -> Iterator[np.ndarray]:
        hashes = rolling_hashes(
            np.frombuffer(b"".join(passages.to_pylist()), np.uint32),
            search.shingle_words,
        )
        bounds = [0, *np.cumsum(pc.binary_length(passages).to_numpy() // 4)]
        return (
            hashes[start : end - shingle_overlap] for start, end in pairwise(bounds)
        )

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = sum(
            pc.binary_length(batch[side]).to_numpy()
            for side in ("codes", "source_codes")
        )
        return (batch[row_slice] for row_slice in iter_slices_by_size(sizes))

    for batch in chain.from_iterable(map(iter_chunks, batches)):
        pairs = enumerate(
            zip(
                hash_shingles(batch["codes"]),
                hash_shingles(batch["source_codes"]),
                strict=True,
            )
        )
        if matches := [
            (row, *match)
            for row, pair in pairs
            for match in find_similar_spans(*pair, search)
        ]:
            row, start, end, source_start, source_end, similarity = map(
                np.array, zip(*matches, strict=True)
            )
            offset, source_offset = (
                values[row] for values in columns(batch, "start", "source_start")
            )
            yield pa.record_batch(
                taken(batch, DOCUMENT_PAIR, row)
                | {
                    "start": (offset + start).astype(np.int32),
                    "end": (offset + end + shingle_overlap).astype(np.int32),
                    "source_start": (source_offset + source_start).astype(np.int32),
                    "source_end": (source_offset + source_end + shingle_overlap).astype(
                        np.int32
                    ),
                    "similarity": similarity,
                }
            )
