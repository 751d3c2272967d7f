"""Match criteria and exact similarity verification for near-duplicate passages."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardline.llm.arrays import is_run_start
from wardline.llm.documents import KEY, KEY_SCHEMA

LOCATION = (*KEY, "start", "end")
SOURCE_LOCATION = tuple(f"source_{name}" for name in LOCATION)
DOCUMENT_PAIR = (*LOCATION[:2], *SOURCE_LOCATION[:2])

CANDIDATE_SCHEMA = (
    f"{KEY_SCHEMA}, source_doc_order bigint, source_doc_digest bigint, "
    "start int, end int, source_start int, source_end int"
)
MATCH_SCHEMA = f"{CANDIDATE_SCHEMA}, similarity double"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and search settings for near-duplicate passage detection.

    Two passages of at least ``min_words`` words match if they start and end on shared shingles and their shingle sets
    meet the Jaccard ``similarity`` threshold. A passage is compared in full against a first occurrence that agrees
    with it on ``min_agreeing`` of the ``hashes`` hash functions. Anything still unresolved is compared within
    ``reach`` of each MinHash value shared with any earlier text. With the defaults, the false negative rate is below
    1 in 10,000 for minimum-length passages at the similarity threshold.

    Groups of more than ``crowd`` windows are split into sub-buckets of about that size, and each task holds two at a
    time. This only affects performance: no window is dropped, regardless of group size.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_agreeing: int = 2
    crowd: int = 4096

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_agreeing <= self.hashes
        ):
            raise ValueError(
                "shingle_words must be from 1 to min_words, and min_agreeing from 1 to hashes"
            )

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared_tokens(self) -> float:
        return self.similarity * self.min_tokens

    @property
    def margin(self) -> int:
        """Number of words a match can extend beyond its windows."""
        return self.min_words // 2

    @property
    def reach(self) -> int:
        """Number of words compared on each side of an unresolved window's node."""
        return self.min_words + self.margin

    @property
    def min_shared_share(self) -> float:
        """Minimum fraction of tokens that two equal-length passages must share to match."""
        return 2 * self.similarity / (1 + self.similarity)


def find_similar_spans(
    tokens: np.ndarray, source_tokens: np.ndarray, config: PassageSearchConfig
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield a candidate pair's matching spans as a token range on each side and their exact Jaccard similarity.

    Both sides are trimmed to their shared tokens. Below the threshold, retry on the dense spans of the later passage,
    or else split the side with the widest gap at that gap. Gaps of half the minimum passage length are never bridged.
    """
    all_tokens = np.concatenate([tokens, source_tokens])
    order = all_tokens.argsort()
    token_ids = np.empty(len(all_tokens), np.int64)
    token_ids[order] = is_run_start(all_tokens[order]).cumsum()
    tokens, source_tokens = token_ids[: len(tokens)], token_ids[len(tokens) :]

    def to_mask(ids: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(all_tokens) + 1, bool)
        mask[ids] = True
        return mask

    pending = [(np.arange(len(tokens)), np.arange(len(source_tokens)))]
    while pending:
        indices, source_indices = pending.pop()
        indices = indices[to_mask(source_tokens[source_indices])[tokens[indices]]]
        if len(indices) < config.min_shared_tokens:
            continue
        source_indices = source_indices[
            to_mask(tokens[indices])[source_tokens[source_indices]]
        ]
        passage = tokens[indices[0] : indices[-1] + 1]
        source_passage = source_tokens[source_indices[0] : source_indices[-1] + 1]
        if min(len(passage), len(source_passage)) < config.min_tokens:
            continue
        passage_mask = to_mask(passage)
        source_mask = to_mask(source_passage)
        similarity = np.count_nonzero(passage_mask & source_mask) / np.count_nonzero(
            passage_mask | source_mask
        )
        gaps = _gaps_before(indices)
        if 2 * gaps.max() >= config.min_tokens:
            pending += [
                (span, source_indices)
                for span in np.split(
                    indices, np.flatnonzero(2 * gaps >= config.min_tokens)
                )
            ]
        elif similarity >= config.similarity:
            yield indices[0], indices[-1] + 1, source_indices[0], source_indices[
                -1
            ] + 1, similarity
        elif len(indices) < config.min_shared_share * len(passage):
            pending += [
                (span, source_indices)
                for span in _find_dense_spans(indices, config)
                if len(span) < len(indices)
            ]
        elif gaps.max() >= (source_gaps := _gaps_before(source_indices)).max():
            pending += [
                (indices[: gaps.argmax()], source_indices),
                (indices[gaps.argmax() :], source_indices),
            ]
        else:
            pending += [
                (indices, source_indices[: source_gaps.argmax()]),
                (indices, source_indices[source_gaps.argmax() :]),
            ]


def _find_dense_spans(
    positions: np.ndarray, config: PassageSearchConfig
) -> Iterator[np.ndarray]:
    """Yield a small set of spans of shared ``positions`` that covers every span long and dense enough to match."""
    min_density = config.min_shared_share
    surplus = np.arange(len(positions)) - min_density * positions
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    farthest_ends = np.searchsorted(-suffix_max, 1 - min_density - surplus, "right") - 1
    starts = np.flatnonzero(
        positions[farthest_ends] - positions + 1 >= config.min_tokens
    )
    starts = starts[is_run_start(np.maximum.accumulate(farthest_ends[starts]))]
    idx = 0
    while idx < len(starts):
        stop = farthest_ends[starts[idx]] + 1
        yield positions[starts[idx] : stop]
        idx = max(idx + 1, starts.searchsorted(stop, "right") - 1)


def _gaps_before(positions: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], positions[1:] - positions[:-1] - 1])
