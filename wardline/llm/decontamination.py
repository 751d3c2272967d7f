"""Detect benchmark contamination with size-partitioned MinHash containment search, using built-in Spark functions.

A short item and a long document have a low Jaccard similarity even if the document contains the entire item, so no
single signature length suits all sizes. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size
and each partition is tuned separately:

- An item's signature is its smallest shingle hashes (a bottom-k MinHash). A partition's signatures are longer than the
  number of missing shingles allowed for its largest item, so a document that contains an item must match some of them.
- A document's size determines which partitions have items that fit in it. Its signature is its smallest hashes, up
  to the largest min-hash of those partitions, and so grows with its length.

Pairs with enough matching min-hashes are verified against their full shingle sets. There are no false negatives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardline.llm.documents import (
    KEY,
    attach,
    document_key,
    keyed_texts,
    stored,
    storing_only_result,
)
from wardline.llm.expressions import let, shingle_hashes, words
from wardline.operators.joins import join_lookup

# Unicode blocks of scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and ideographs.
UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3005}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{323AF}"
)
# Leaked items often differ in case or punctuation, so terms are lowercased runs of letters and digits. In unspaced
# scripts, each character is a term. The ASCII alternative comes first purely as a fast path.
TERM_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]\p{{M}}*+"
# Number of min-hashes in a signature beyond those that a matching document is allowed to miss.
EXTRA_SIGNATURE_HASHES = 3
# Broadcast benchmarks with at most this many shingles (16 MB of hashes). Larger ones use a shuffle join.
MAX_BROADCAST_SHINGLES = 2_000_000


@storing_only_result
def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    max_broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Find documents that contain at least ``min_containment`` of a benchmark item's distinct shingles.

    ``benchmark`` must have ``item_id`` and ``text``. Returns one row per matching document, with its ``KEY`` and sorted
    ``items`` as ``(item_id, containment)`` structs, for use with ``contamination_report`` or ``drop_contaminated``.

    Passage removal can leave most of an item in a document but push it below the threshold. If ``uncut`` provides the
    original texts, items that matched the original are also reported, as long as at least one shingle remains.

    Items shorter than one shingle are matched as a single phrase. Null texts, texts without words and empty tables
    produce no matches on either side. Null IDs are treated like any other ID, duplicate rows count once, and other
    columns are ignored. Texts are never truncated.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    index = _ItemIndex(
        stored(_build_item_signatures(benchmark, min_containment, shingle_words)),
        max_broadcast_shingles,
    )
    texts = keyed_texts(docs)
    candidates = index.candidates(texts, min_containment)
    if uncut is not None:
        originals = _find_superseded_versions(
            keyed_texts(uncut), keys := stored(texts.select(*KEY).distinct())
        )
        prior_matches = (
            index.verified(originals, index.candidates(originals, min_containment))
            .select("doc_order", "item")
            .distinct()
        )
        candidates = candidates.unionByName(
            keys.join(prior_matches, "doc_order").withColumn("needed", F.lit(0.0))
        )
    matches_by_doc = index.verified(texts, candidates).groupBy(*KEY)
    return matches_by_doc.agg(
        F.sort_array(F.collect_set(F.struct("item_id", "containment"))).alias("items")
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the maximum ``containment`` and matched ``item_ids`` per row of ``docs``."""
    return join_lookup(docs.select("doc_id", *document_key()), matches, KEY).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce(F.array_max("items.containment"), F.lit(0.0)).alias("containment"),
        F.coalesce("items.item_id", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    return attach(docs, matches.select(*KEY), "left_anti").select("doc.*")


class _ItemIndex:
    """Index of benchmark items and their MinHash signatures for containment search."""

    def __init__(self, items: DataFrame, max_broadcast_shingles: int):
        self.items = items
        self.partitions = _size_partitions(items)
        can_broadcast = (
            sum(partition.shingles for partition in self.partitions)
            <= max_broadcast_shingles
        )
        self.join_hint = "broadcast" if can_broadcast else "merge"

    def candidates(self, texts: DataFrame, min_containment: float) -> DataFrame:
        """Return document-item pairs with enough matching min-hashes, and their containment threshold as ``needed``."""
        signatures = self.items.select(
            "item", "min_agreeing", F.explode("signature").alias("min_hash")
        )
        probes = texts.select(
            *KEY,
            F.explode(_document_hashes(self.partitions, signature_only=True)).alias(
                "min_hash"
            ),
        )
        return (
            probes.join(signatures.hint(self.join_hint), "min_hash")
            .groupBy(*KEY, "item", "min_agreeing")
            .agg(F.count_distinct("min_hash").alias("agreeing"))
            .filter(F.col("agreeing") >= F.col("min_agreeing"))
            .select(*KEY, "item", F.lit(float(min_containment)).alias("needed"))
        )

    def verified(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the candidates that share a shingle and whose exact ``containment`` meets their threshold.

        Both sides are exploded into shingles, so each document is hashed once regardless of how many candidate items
        it has, and verification is spread across tasks.
        """
        candidates = stored(candidates)
        item_shingle = F.explode("shingles").alias("shingle")
        items = self.items.select(
            "item", "item_id", "shingles", F.size("shingles").alias("size")
        )
        item_shingles = (
            candidates.join(items.hint(self.join_hint), "item")
            .select("*", item_shingle)
            .drop("shingles")
        )
        candidate_texts = texts.join(candidates, list(KEY), "left_semi")
        # Explode inline: with a separate hash column, Spark would run an emptiness check on every text before the join.
        doc_shingle = F.explode(
            _document_hashes(self.partitions, signature_only=False)
        ).alias("shingle")
        benchmark_shingles = items.select(item_shingle).distinct().hint(self.join_hint)
        doc_shingles = (
            candidate_texts.select(*KEY, doc_shingle)
            .join(benchmark_shingles, "shingle", "left_semi")
            .distinct()
        )
        shared_by_pair = item_shingles.join(
            doc_shingles.hint("merge"), [*KEY, "shingle"]
        ).groupBy(*candidates.columns, "item_id", "size")
        scored = shared_by_pair.agg((F.count("*") / F.col("size")).alias("containment"))
        return scored.filter(F.col("containment") >= F.col("needed"))


def _find_superseded_versions(uncut: DataFrame, current_keys: DataFrame) -> DataFrame:
    """Return the original versions of documents whose ID remains but whose text changed, comparing keys only."""
    missing_keys = (
        uncut.select(*KEY).distinct().join(current_keys, list(KEY), "left_anti")
    )
    changed_keys = missing_keys.join(
        current_keys.select("doc_order").distinct(), "doc_order", "left_semi"
    )
    return stored(uncut.join(stored(changed_keys), list(KEY), "left_semi"))


def _build_item_signatures(
    benchmark: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Compute the shingles, size partition and signature of each distinct benchmark item."""
    items = benchmark.select(
        "item_id", words(F.lower("text"), TERM_PATTERN).alias("terms")
    ).filter(F.size("terms") > 0)
    shingled = items.distinct().select(
        "item_id",
        F.xxhash64("item_id", "terms").alias("item"),
        F.least(F.size("terms"), F.lit(shingle_words)).alias("width"),
        F.sort_array(
            F.array_distinct(shingle_hashes(F.col("terms"), shingle_words))
        ).alias("shingles"),
    )

    def max_missing(shingle_count: Column) -> Column:
        # The epsilon keeps floating-point error from making the result one too low, which could cause a false negative.
        return F.floor(shingle_count * (1 - min_containment) + 1e-6).cast("int")

    size = F.size("shingles")
    size_limit = F.pow(2, F.ceil(F.log2(size)))
    signature = F.slice("shingles", 1, max_missing(size_limit) + EXTRA_SIGNATURE_HASHES)
    return shingled.select(
        "*",
        size_limit.alias("size_limit"),
        (size - max_missing(size)).alias("min_shared"),
        signature.alias("signature"),
        (F.size(signature) - max_missing(size)).alias("min_agreeing"),
    )


def _size_partitions(items: DataFrame) -> list[Row]:
    """Collect statistics per shingle width and power-of-two size limit, which yields a few dozen rows at most."""
    summary = items.groupBy("width", "size_limit").agg(
        F.max(F.array_max("signature")).alias("greatest_min_hash"),
        F.min("min_shared").alias("min_shared"),
        F.sum(F.size("shingles")).alias("shingles"),
    )
    return sorted(summary.collect())


def _document_hashes(partitions: Sequence[Row], signature_only: bool) -> Column:
    """Hash the shingles of ``text`` at every width in the index, optionally keeping only the signature hashes."""

    def hashes_for_width(terms: Column, width: int) -> Column:
        hashes = shingle_hashes(terms, width)
        if not signature_only:
            return hashes
        limits = (
            F.when(
                F.size(terms) - width + 1 >= partition.min_shared,
                partition.greatest_min_hash,
            )
            for partition in partitions
            if partition.width == width
        )
        return let(
            reduce(F.greatest, limits),
            lambda limit: F.filter(hashes, lambda value: value <= limit),
        )

    if not partitions:
        return F.array().cast("array<bigint>")
    widths = sorted({partition.width for partition in partitions})
    return let(
        words(F.lower("text"), TERM_PATTERN),
        lambda terms: F.concat(*(hashes_for_width(terms, width) for width in widths)),
    )
