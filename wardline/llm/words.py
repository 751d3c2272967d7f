"""Vectorized word tokenization and hashing with NumPy. Word boundaries match ``expressions.words`` exactly."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardline.llm.arrays import enumerate_groups, splitmix64, iter_text_chunks
from wardline.llm.documents import KEY, KEY_SCHEMA

SPACE_BYTE = 0x20
# 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split UTF-8 texts on ASCII whitespace, treating nulls as empty."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
        data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        is_space = (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def codes(self) -> np.ndarray:
        """Compute a 32-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        word_idx, block_idx = enumerate_groups((self.ends - self.starts + 7) >> 3)
        offsets = self.starts[word_idx] + 8 * block_idx
        excess_bits = 8 * np.maximum(offsets + 8 - self.ends[word_idx], 0).view(
            np.uint64
        )
        block_hashes = splitmix64(
            (uint64_view[offsets] << excess_bits)
            + (block_idx.view(np.uint64) * HASH_MULTIPLIER + excess_bits)
        )
        word_hashes = np.diff(
            np.cumsum(block_hashes)[offsets + 8 >= self.ends[word_idx]],
            prepend=np.uint64(0),
        )
        return (word_hashes >> 32).astype(np.uint32)


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` codes starting at each position. Hashes crossing a text boundary are invalid."""
    padded = np.concatenate([codes.view(np.uint32), np.zeros(width, np.uint32)]).astype(
        np.uint64
    )
    hashes = np.zeros(len(codes), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(codes)]
        hashes *= HASH_MULTIPLIER
    return splitmix64(hashes)


def encode_words(texts: DataFrame) -> DataFrame:
    """Return one row per document from ``keyed_texts``, with its word hashes in ``codes`` for downstream slicing."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            codes = pa.ListArray.from_arrays(words.bounds, words.codes().view(np.int32))
            yield chunk.select(KEY).append_column("codes", codes)

    return texts.mapInArrow(encode, f"{KEY_SCHEMA}, codes array<int>").dropDuplicates(
        list(KEY)
    )
