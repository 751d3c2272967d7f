"""Near-duplicate document detection using 64-bit SimHash and exact, tiled Hamming distance comparison.

Distinct fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared with a vectorized XOR
and bit count. Pairs whose popcounts differ by more than the radius cannot contain a match and are skipped.

Comparing all tiles across the corpus would still be quadratic, so fingerprints are first hashed into buckets
(*cells*), once for each combination of a few bit fields. Any two fingerprints within the radius agree on every field
of at least one combination, so they share a bucket and no match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import iter_chunk_slices, enumerate_groups
from wardline.llm.documents import KEY, attach, document_key, stored
from wardline.llm.expressions import null_to_empty
from wardline.llm.words import SPACE_BYTE, TokenizedTexts
from wardline.operators.components import connected_components, label_components
from wardline.operators.joins import join_lookup

SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Shingles have ``shingle_words`` words, and fingerprints match within Hamming ``radius``.

    The other settings only affect performance. Buckets are keyed by ``key_fields`` of ``radius + key_fields`` bit
    fields. Two keep buckets near ``cell_size`` up to a few billion distinct fingerprints; three scale much further.
    Buckets over twice that size are salted into sub-buckets, and each pair of sub-buckets is a separate work unit.
    """

    shingle_words: int = 4
    radius: int = 4
    key_fields: int = 2
    cell_size: int = 2048
    tile_size: int = 256

    def fingerprint(self, text: Column) -> Column:
        """Compute a text's 64-bit SimHash. Each bit is set if it is set in more than half of the shingle hashes.

        ASCII letters are lowercased, and each shingle is joined with single spaces and hashed with XXH64. Duplicate
        shingles count. A text shorter than a shingle forms one shingle. Null or wordless texts have fingerprint 0.
        """

        @F.arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            hashed = (
                _shingle_hashes(TokenizedTexts.of(texts[rows]), self.shingle_words)
                for rows in iter_chunk_slices(texts)
            )
            return pa.array(
                np.concatenate([_majority_bits(*chunk) for chunk in hashed])
            )

        return simhash(null_to_empty(text))

    def key_masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of ``key_fields`` bit fields."""
        count = max(self.radius + self.key_fields, 1)
        fields = [
            (1 << end) - (1 << start)
            for start, end in pairwise(64 * n // count for n in range(count + 1))
        ]
        return [
            (sum(subset) + 2**63) % 2**64 - 2**63
            for subset in combinations(fields, self.key_fields)
        ]


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, the hexadecimal ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, or null if all of its ids are null. Null or
    wordless texts have fingerprint 0 and are matched normally, as are rows with a null id. Duplicate rows are
    preserved, other columns are ignored, and empty input produces no rows.
    """
    return _with_group_representative(docs, config).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each of the ``near_duplicate_groups``.

    Null ids sort last. Ties, including duplicate rows, are resolved to one row by hashing the text and other columns.
    """
    rows = _with_group_representative(docs, config)
    representatives = rows.filter(F.struct(*KEY, "doc_id") == F.col("first"))
    keys = stored(
        representatives.groupBy(*KEY).agg((F.count("*") > 1).alias("is_repeated"))
    )
    unique_keys, duplicate_keys = (
        keys.filter(F.col("is_repeated") == value).select(*KEY)
        for value in (False, True)
    )
    row_hash = F.xxhash64(F.to_json("doc"))
    duplicates = attach(docs, stored(duplicate_keys), "left_semi").groupBy(
        "doc.doc_id", F.xxhash64("doc.text")
    )
    deduplicated = duplicates.agg(F.min_by("doc", row_hash).alias("doc")).select("doc")
    return attach(docs, unique_keys, "left_semi").union(deduplicated).select("doc.*")


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(source, target)`` edges that span the connected components of distinct, matching fingerprints.

    Each work unit emits at most one edge per ``fingerprint``, regardless of how many pairs match.
    """
    buckets_per_mask = fingerprints.count() // config.cell_size + 1
    masks = F.array(*(F.lit(mask).cast("bigint") for mask in config.key_masks()))
    masked = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("mask_no", "mask")
    )
    key = F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask")))
    bucket = F.col("mask_no").cast("bigint") * buckets_per_mask + F.pmod(
        key, F.lit(buckets_per_mask)
    )
    bucketed = masked.select("fingerprint", bucket.alias("cell"))

    salt_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * config.cell_size)).alias("lanes")
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    salted = join_lookup(
        bucketed, stored(salt_counts.filter(F.col("lanes") > 1)), ["cell"]
    ).select(
        "fingerprint",
        "cell",
        F.pmod(F.xxhash64("fingerprint", "cell"), num_salts).alias("lane"),
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("other_lane"),
    )
    is_left = F.col("lane") <= F.col("other_lane")
    work_units = salted.groupBy(
        "cell", F.least("lane", "other_lane"), F.greatest("lane", "other_lane")
    ).agg(
        F.collect_list(F.when(is_left, F.col("fingerprint"))).alias("left"),
        F.collect_list(F.when(~is_left, F.col("fingerprint"))).alias("right"),
    )

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                source, target = _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), config
                )
                yield pa.record_batch({"source": source, "target": target})

    return (
        work_units.select("left", "right")
        .mapInArrow(compute_edges, "source bigint, target bigint")
        .distinct()
    )


def _with_group_representative(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``KEY`` and ``fingerprint``, with its representative's key and id in ``first``."""
    rows = stored(
        docs.select(
            "doc_id",
            *document_key(),
            config.fingerprint(F.col("text")).alias("fingerprint")
        )
    )
    fingerprints = stored(
        rows.groupBy("fingerprint").agg(F.min(F.struct(*KEY, "doc_id")).alias("first"))
    )
    components = connected_components(find_spanning_edges(fingerprints, config)).toDF(
        "fingerprint", "component"
    )
    labelled = fingerprints.join(components, "fingerprint", "left")
    labelled = stored(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return join_lookup(
        rows,
        join_lookup(labelled.drop("first"), representatives, ["component"]),
        ["fingerprint"],
    )


def _shingle_hashes(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle in a chunk of texts, and the shingle count per text."""
    data = np.frombuffer(words.data.tobytes().lower(), np.uint8).copy()
    keep_mask = (data != SPACE_BYTE) & ((data < 0x09) | (data > 0x0D))
    keep_mask[words.ends], data[words.ends] = True, SPACE_BYTE
    normalized = data[keep_mask].tobytes()
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_idx, shingle_idx = enumerate_groups(shingle_counts)
    first_word = words.bounds[text_idx] + shingle_idx
    starts = offsets[first_word]
    ends = (
        offsets[np.minimum(first_word + shingle_words, words.bounds[text_idx + 1])] - 1
    )
    digest = xxhash.xxh64_intdigest
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    hashes = (digest(normalized[start:end], SHINGLE_SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(starts)), shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each consecutive group of hashes, with group sizes given by ``counts``."""
    fingerprints = np.zeros(len(counts), np.uint64)
    is_nonempty = counts > 0
    group_starts = (np.cumsum(counts) - counts)[is_nonempty]
    thresholds = counts[is_nonempty] / 2
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, group_starts)
        fingerprints[is_nonempty] |= (votes > thresholds).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, config: SimHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning edges for matches between ``left`` and ``right``, or within ``left`` if ``right`` is empty."""
    sides = [side.view(np.uint64) for side in (left, right)]
    values = np.concatenate(
        [side[np.lexsort((side, np.bitwise_count(side)))] for side in sides]
    )
    popcounts = np.bitwise_count(values).tolist()
    left_tiles, right_tiles = (
        list(pairwise([*range(start, end, config.tile_size), end]))
        for start, end in ((0, len(left)), (len(left), len(values)))
    )
    roots = np.arange(len(values))
    for tile_idx, (start, end) in enumerate(left_tiles):
        for other_start, other_end in right_tiles or left_tiles[tile_idx:]:
            min_distance = max(
                popcounts[other_start] - popcounts[end - 1],
                popcounts[start] - popcounts[other_end - 1],
            )
            if min_distance > config.radius:
                continue
            distances = np.bitwise_count(
                values[start:end, None] ^ values[other_start:other_end]
            )
            row, column = np.divmod(
                np.flatnonzero(distances <= config.radius), other_end - other_start
            )
            left_roots = roots[start + row]
            right_roots = roots[other_start + column]
            if (left_roots != right_roots).any():
                roots = label_components(len(values), left_roots, right_roots)[roots]
    is_non_root = roots != np.arange(len(values))
    return values[is_non_root].view(np.int64), values[roots[is_non_root]].view(np.int64)
