"""NumPy helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of their text, so a task takes a batch in chunks of about this much.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**12


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch of texts into chunks. No text is cut, so a task's memory follows its longest text."""
    return iter_slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy())


def iter_slices_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Cut rows with the given numbers of bytes into chunks."""
    sizes = np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS)
    chunk_no = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    return (
        slice(start, stop)
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(chunk_no)), len(sizes)]
        )
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches with a ``text`` column, chunk by chunk."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that the rows with the same integer keys are in one batch."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last_group = np.flatnonzero(is_run_start(*columns(rows, *keys)))[-1]
        unfinished = [rows[last_group:]]
        if last_group:
            yield rows[:last_group]
    yield from unfinished


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def taken(
    batch: pa.RecordBatch, names: Sequence[str], rows: np.ndarray
) -> dict[str, pa.Array]:
    """The named columns at the given rows, to build an output batch from."""
    return {name: batch[name].take(rows) for name in names}


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and the length of each list."""
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each position is the first or differs from the one before in any key."""
    opens = np.zeros(len(keys[0]), bool)
    opens[:1] = True
    for key in keys:
        opens[1:] |= key[1:] != key[:-1]
    return opens


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end, each member's group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values. The constants are those of the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def generate_salts(count: int) -> np.ndarray:
    """A fixed sequence of unrelated unsigned 64-bit values."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64))
