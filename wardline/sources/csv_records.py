"""Parallel reader for delimited text files of any size, including those with multiline quoted fields.

Spark's CSV source reads a multiline file in a single task, because a task starting mid-file cannot tell whether it
is inside quotes. This module instead uses Spark's text source to get line-aligned splits (the ``piece`` column):

1. Each split is scanned once for both possible initial quote states (outside and inside quotes), giving the number
   of records that start in it and its final quote state.
2. A prefix scan over these summaries, one row per split, resolves each split's actual initial state and its record
   and line offsets.
3. Lines are assembled into records within each partition. Only fragments of records that cross a boundary are
   shuffled.

Quoting follows RFC 4180 and is as lenient as common CSV readers: a quote opens a quoted field only at the start of the
field, so a stray quote, as in ``5'10" tall``, is literal. ``spark.sql.files.maxPartitionBytes`` sets the split size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.joins import join_lookup
from wardline.scratch import materialize, materialize_with_counts

PIECE = ("file_path", "piece")
# A longer record implies an unterminated quote. Raise an error rather than risk crashing an executor.
MAX_RECORD_BYTES = 2**27

# Schema of a segment: consecutive lines of one record. ``opened`` is the running count of records started in the split.
# Arrays are indexed by the split's initial quote state (0 = outside quotes, 1 = inside).
_STRETCH = (
    "file_path string, piece bigint, text string, first_line bigint, last_line bigint, "
    "opened array<bigint>, opens array<boolean>, closes array<boolean>"
)
_QUOTED_TEXT = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options: the field separator and whether fields may be quoted."""

    separator: str = ","
    quoted: bool = True

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                "the separator must be one character, and neither a quote nor a line break"
            )

    def fields(self, record: Column) -> Column:
        """Split a record into an array of unquoted field values."""

        def unquote(field: Column) -> Column:
            inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
            return F.when(
                field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
            ).otherwise(field)

        terminated_record = F.concat(record, F.lit(self.separator))
        raw_fields = F.regexp_extract_all(
            terminated_record, F.lit(rf"\G({self._field}){self._separator}"), 1
        )
        has_quotes = record.contains('"') & self.quoted
        return F.when(has_quotes, F.transform(raw_fields, unquote)).otherwise(
            F.split(record, self._separator)
        )

    def ends_in_quotes(self, line: Column, starts_in_quotes: bool) -> Column:
        """Return whether the line ends inside a quoted field."""
        if not self.quoted:
            return F.lit(False)
        rest_of_field = (
            f'{_QUOTED_TEXT}(?:\\z|"[^{self._separator}]*+{self._separator}'
            if starts_in_quotes
            else "(?:"
        )
        pattern = (
            rf'\A{rest_of_field}(?:{self._field}{self._separator})*+"{_QUOTED_TEXT}\z)'
        )
        return F.when(line.contains('"'), line.rlike(pattern)).otherwise(
            starts_in_quotes
        )

    @property
    def _separator(self) -> str:
        return rf"\x{{{ord(self.separator):x}}}"

    @property
    def _field(self) -> str:
        return f'(?:"{_QUOTED_TEXT}"|(?!"))[^{self._separator}]*+'


class RecordScan:
    """Record reader for a file, directory or glob. The input is read once and materialized in the scratch directory.

    Each record has a ``file_path``, a per-file ``record_no``, a 1-based ``first_line``, and its ``text`` without the
    line terminator. ``is_closed`` is false if the file ends inside one of its quoted fields. Lines end with LF or
    CRLF, and blank lines between records are skipped. The result does not depend on split boundaries.
    """

    def __init__(
        self, spark: SparkSession, path: str, dialect: CsvDialect = CsvDialect()
    ):
        lines_df = spark.read.text(path, lineSep="\n").select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("piece"),
            F.col("value").alias("text"),
            dialect.ends_in_quotes(F.col("value"), False).alias("from_outside"),
            dialect.ends_in_quotes(F.col("value"), True).alias("from_inside"),
        )
        self.dialect = dialect
        self._stretches = materialize(lines_df.mapInArrow(_stretches, _STRETCH))
        is_oversized = F.col("bytes_in_one_record") > MAX_RECORD_BYTES
        has_late_header = (F.col("piece") > 0) & (
            F.col("records_before") <= F.col("start")
        )
        splits_df = _resolve_split_boundaries(self._stretches)
        self.pieces, (n_oversized, n_late_headers) = materialize_with_counts(
            splits_df, is_oversized, has_late_header
        )
        self._may_hold_header = F.lit(True) if n_late_headers else F.col("piece") == 0
        if n_oversized:
            file_path, n_records = (
                self.pieces.filter(is_oversized)
                .select("file_path", "records_before")
                .first()
            )
            raise ValueError(
                f"record {n_records - 1} of {file_path} opens a quote of over {MAX_RECORD_BYTES} bytes"
            )

    def records(self) -> DataFrame:
        """Return all records, numbered from 0 within each file."""
        return self._records(self._stretches)

    def headers(self) -> DataFrame:
        """Return the header (record 0) of each file."""
        return self._records(self._stretches.filter(self._may_hold_header)).filter(
            F.col("record_no") == 0
        )

    def rows(self) -> DataFrame:
        """Return the non-header records, numbered from 1 within each file."""
        return self.records().filter(F.col("record_no") > 0)

    def _records(self, segments_df: DataFrame) -> DataFrame:
        record_count, is_start, is_end = (
            F.col(name)[F.col("start")] for name in ("opened", "opens", "closes")
        )
        joined_df = join_lookup(segments_df, self.pieces, PIECE, "inner").filter(
            ~(is_start & F.col("text").isin("", "\r"))
        )
        numbered_df = joined_df.select(
            "file_path",
            (F.col("records_before") + record_count - 1).alias("record_no"),
            (F.col("lines_before") + F.col("first_line")).alias("first_line"),
            "text",
            is_end.alias("is_closed"),
            (is_start & is_end).alias("is_whole"),
        )
        reassembled_df = (
            numbered_df.filter(~F.col("is_whole"))
            .groupBy("file_path", "record_no")
            .agg(
                F.min("first_line").alias("first_line"),
                F.array_join(
                    F.sort_array(F.collect_list(F.struct("first_line", "text")))[
                        "text"
                    ],
                    "\n",
                ).alias("text"),
                F.bool_or("is_closed").alias("is_closed"),
            )
        )
        records_df = (
            numbered_df.filter("is_whole").drop("is_whole").unionByName(reassembled_df)
        )
        text = F.col("text")
        return records_df.withColumn(
            "text",
            F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
                text
            ),
        )


def _resolve_split_boundaries(segments_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, record count, and record and line offsets.

    ``start`` is 1 if the split begins inside quotes, otherwise 0. A split either resets the quote state to a fixed
    value, preserves it, or toggles it, so its final state follows from the parity of the toggles since the last reset.
    """
    splits_df = segments_df.groupBy(*PIECE).agg(
        F.max("last_line").alias("lines"),
        F.sum(F.octet_length("text")).alias("bytes"),
        F.array(*(F.max(F.col("opened")[state]) for state in (0, 1))).alias("opened"),
        *(
            F.max_by(~F.col("closes")[state], "last_line")
            .cast("int")
            .alias(f"end_{state}")
            for state in (0, 1)
        ),
    )
    file_window = Window.partitionBy("file_path").orderBy("piece")
    prefix_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(name: str) -> Column:
        return F.zeroifnull(F.sum(name).over(prefix_window))

    toggles_df = splits_df.withColumn("flips", sum_preceding("end_0"))
    toggles_at_reset = F.zeroifnull(
        F.max(F.when(F.col("end_0") == F.col("end_1"), F.col("flips"))).over(
            prefix_window
        )
    )
    states_df = toggles_df.withColumn(
        "start", ((F.col("flips") - toggles_at_reset) % 2).cast("int")
    )
    counts_df = states_df.withColumn("records", F.col("opened")[F.col("start")])
    offsets_df = counts_df.withColumns(
        {f"{name}_before": sum_preceding(name) for name in ("records", "lines")}
    )
    record_window = Window.partitionBy("file_path", "records_before")
    record_bytes = (
        F.sum(F.when(F.col("records") == 0, F.col("bytes")))
        .over(record_window)
        .alias("bytes_in_one_record")
    )
    return offsets_df.select(
        *PIECE, "start", "records", "records_before", "lines_before", record_bytes
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive lines into a segment when they belong to the same record under both initial quote states.

    The two states usually converge quickly, after which a segment is a full record unless it hits a batch boundary.
    """
    current_split = None
    for lines in _group_batches_by_split(batches):
        if (batch_split := lines.select(PIECE)[:1].to_pylist()) != current_split:
            current_split = batch_split
            line_offset = 0
            state = np.array([False, True])
            record_counts = np.zeros((1, 2), np.int64)
        transitions = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("from_outside", "from_inside")
        )
        end_states = _compute_quote_states(*transitions, state)
        is_start = ~np.vstack([state, end_states[:-1]])
        is_blank = pc.is_in(lines["text"], pa.array(["", "\r"])).to_numpy(
            zero_copy_only=False
        )
        record_counts = record_counts[-1] + np.cumsum(
            is_start & ~is_blank[:, None], axis=0
        )

        offsets = np.array(
            [0, *np.flatnonzero(is_start[1:].any(axis=1)) + 1, len(lines)], np.int32
        )
        first_idx, last_idx = (
            offsets[:-1].astype(np.int64),
            offsets[1:].astype(np.int64) - 1,
        )
        state_cols = {
            "opened": record_counts[first_idx],
            "opens": is_start[first_idx],
            "closes": ~end_states[last_idx],
        }
        pair_offsets = 2 * np.arange(len(offsets))
        yield pa.record_batch(
            {name: lines[name].take(first_idx) for name in PIECE}
            | {
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, lines["text"]), "\n"
                )
            }
            | {
                "first_line": line_offset + first_idx + 1,
                "last_line": line_offset + last_idx + 1,
            }
            | {
                name: pa.ListArray.from_arrays(pair_offsets, pairs.ravel())
                for name, pairs in state_cols.items()
            }
        )
        line_offset = line_offset + len(lines)
        state = end_states[-1]


def _compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, initial_states: np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside quotes, with one column per initial state.

    ``_resolve_split_boundaries`` applies the same prefix scan to splits.
    """
    toggles = np.cumsum(from_outside)
    is_reset = from_outside == from_inside
    parity = (
        toggles - np.maximum.accumulate(is_reset * (toggles - from_outside))
    ) % 2 == 1
    return parity[:, None] ^ (
        initial_states & ~np.logical_or.accumulate(is_reset)[:, None]
    )


def _group_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches at split boundaries. A task reads its splits sequentially, so one batch may span several."""
    for batch in filter(len, batches):
        is_new_split = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in PIECE)
        )
        boundaries = (i + 1 for i in pc.indices_nonzero(is_new_split).to_pylist())
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )
