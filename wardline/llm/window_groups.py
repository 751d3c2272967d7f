"""Group compact windows by min-hash and link each to the earliest window in its group.

Windows are small and numerous, and most groups are singletons. They are therefore shuffled as packed columns, one row
per min-hash bucket, and unpacked into individual rows only when they share a min-hash with another window.

When a task finds local duplicates, only the earliest needs to be grouped globally. The rest (``is_spare``) are spread
evenly across all buckets and get their group's earliest window from a join, so frequent min-hashes cause no bucket skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import is_run_start, rebatch_by_key
from wardline.llm.documents import KEY, KEY_SCHEMA, stored
from wardline.llm.passages import LOCATION
from wardline.session import get_shuffle_partitions

WINDOW_TYPES = dict.fromkeys(("signature", *KEY), np.int64) | dict.fromkeys(
    ("start", "node", "end"), np.int32
)
PACKED_TYPES = WINDOW_TYPES | dict.fromkeys(("is_spare", "has_spares"), np.bool_)
PACKED_SCHEMA = ", ".join(["bucket int", *(f"{name} binary" for name in PACKED_TYPES)])
# Local duplicates are assigned to buckets in consecutive runs, which compress well.
SPARES_PER_RUN = 1024

_MATCHED_WINDOW_SCHEMA = (
    f"signature bigint, {KEY_SCHEMA}, start int, node int, end int, is_spare boolean, leads_spares boolean, "
    f"source struct<{KEY_SCHEMA}, start int, end int>"
)


def pack_windows(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack a task's windows into ``PACKED_SCHEMA`` rows. Given the same batches, a retry assigns the same buckets."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in filter(len, batches):
        windows = {name: batch[name].to_numpy() for name in WINDOW_TYPES}
        is_duplicate, has_duplicates = np.zeros((2, len(batch)), bool)
        members, earliest = _group_by_minhash(
            windows, np.arange(len(batch)), has_duplicates
        )
        is_duplicate[members], has_duplicates[earliest] = members != earliest, True

        bucket_ids = (windows["signature"] % buckets).astype(
            np.min_scalar_type(buckets)
        )
        num_duplicates = is_duplicate.sum()
        bucket_ids[is_duplicate] = rng.integers(
            buckets, size=num_duplicates // SPARES_PER_RUN + 1
        ).repeat(SPARES_PER_RUN)[:num_duplicates]
        order = np.argsort(bucket_ids, kind="stable")
        bounds = np.append(np.flatnonzero(is_run_start(bucket_ids[order])), len(order))
        flagged = windows | {"is_spare": is_duplicate, "has_spares": has_duplicates}
        yield pa.record_batch(
            {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32)}
            | {
                name: _to_binary_array(values[order], bounds)
                for name, values in flagged.items()
            }
        )


def link_to_earliest(packed_windows: DataFrame) -> DataFrame:
    """Return windows from ``pack_windows`` that share a min-hash, with the group's minimum ``LOCATION`` as ``source``."""
    by_bucket = packed_windows.repartitionById(
        get_shuffle_partitions(packed_windows.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    matched = stored(
        by_bucket.mapInArrow(_match_windows_in_buckets, _MATCHED_WINDOW_SCHEMA)
    )
    source_lookup = stored(matched.filter("leads_spares").select("signature", "source"))
    duplicates = stored(
        matched.filter("is_spare")
        .select(*WINDOW_TYPES)
        .join(source_lookup, "signature")
    )
    return (
        matched.filter(~F.col("is_spare")).select(*duplicates.columns).union(duplicates)
    )


def _match_windows_in_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, ["bucket"]):
        windows = {
            name: np.frombuffer(b"".join(batch[name].to_pylist()), dtype)
            for name, dtype in PACKED_TYPES.items()
        }
        is_duplicate = windows["is_spare"]
        has_duplicates = windows["has_spares"]
        members, earliest = _group_by_minhash(
            windows, np.flatnonzero(~is_duplicate), has_duplicates
        )
        source_idx, is_duplicate_source = np.full(len(is_duplicate), -1), np.zeros(
            len(is_duplicate), bool
        )
        source_idx[members], is_duplicate_source[earliest[has_duplicates[members]]] = (
            earliest,
            True,
        )

        matched_idx = np.flatnonzero(is_duplicate | (source_idx >= 0))
        source_locations = [windows[name][source_idx[matched_idx]] for name in LOCATION]
        yield pa.record_batch(
            {name: windows[name][matched_idx] for name in WINDOW_TYPES}
            | {
                "is_spare": is_duplicate[matched_idx],
                "leads_spares": is_duplicate_source[matched_idx],
            }
            | {
                "source": pa.StructArray.from_arrays(
                    source_locations, LOCATION, mask=pa.array(is_duplicate[matched_idx])
                )
            }
        )


def _group_by_minhash(
    windows: dict[str, np.ndarray], rows: np.ndarray, has_duplicates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``rows`` that share a min-hash or have duplicates elsewhere and, for each, its group's earliest row."""
    rows = rows[np.argsort(windows["signature"][rows])]
    is_group_start = is_run_start(windows["signature"][rows])
    is_member = ~(is_group_start & np.roll(is_group_start, -1)) | has_duplicates[rows]
    members = rows[is_member]
    group_ids = np.cumsum(is_group_start[is_member]) - 1

    tied = np.arange(len(members))
    for name in LOCATION:
        values = windows[name][members[tied]]
        group_minima = np.minimum.reduceat(
            values, np.flatnonzero(is_run_start(group_ids[tied]))
        )
        tied = tied[values == group_minima[group_ids[tied]]]
    return members, members[tied[is_run_start(group_ids[tied])]][group_ids]


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one element per slice of ``values`` between consecutive ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
