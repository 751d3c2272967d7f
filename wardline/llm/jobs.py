"""Corpus jobs that read ``documents``, ``pages``, ``benchmark`` and ``embeddings`` from a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.clustering import KMeansConfig, cluster_vectors
from wardline.llm.compact_windows import near_repeated_spans
from wardline.llm.credentials import MASK, MAX_LINK_DISTANCE, STRONG_RULES, scan_secrets
from wardline.llm.decontamination import contained_items, contamination_report
from wardline.llm.documents import read_corpus
from wardline.llm.fingerprints import MinHasher, as_hex
from wardline.llm.infilling import InfillingConfig, build_infilling_examples
from wardline.llm.language import TrainingConfig, fit_language_model
from wardline.llm.licenses import scan_licenses
from wardline.llm.main_text import extract_main_text, fit_block_labeller
from wardline.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from wardline.llm.passages import PassageSearchConfig
from wardline.llm.simhash import SimHashConfig, near_duplicate_groups
from wardline.llm.spans import removal_report
from wardline.llm.suffix_arrays import repeated_spans
from wardline.llm.token_counts import length_histogram


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in each document."""
    return scan_licenses(read_corpus(spark, data_dir))


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, bins: int = 256, bits: int = 4
) -> DataFrame:
    """Compute a MinHash fingerprint per document for estimating pairwise similarity."""
    fingerprint = as_hex(MinHasher(bins, bits).fingerprint(F.col("text")))
    return read_corpus(spark, data_dir).select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def language_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    examples_per_language: int = 3000,
) -> DataFrame:
    """Predict the language of each document, holding one fold out of training so that accuracy can be measured."""
    docs = read_corpus(spark, data_dir)
    model = fit_language_model(
        docs.filter(~_is_held_out(folds)), TrainingConfig(examples_per_language)
    )
    predictions = docs.select(
        "doc_id",
        _is_held_out(folds).alias("held_out"),
        model.predict(F.col("text")).alias("best"),
    )
    return predictions.select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove passages that are exact duplicates of text in an earlier document."""
    docs = read_corpus(spark, data_dir)
    return removal_report(
        docs, repeated_spans(docs, min_words, seed_words=max(2 * min_words // 5, 1))
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = (1, 2, 3),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources, assigning ``weights`` cyclically in name order, and report how much of each document is used."""
    docs = read_corpus(spark, data_dir)
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, weights),
        MixConfig(share, max_repeats, seed=seed),
    ).usage()


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, min_containment: float = 0.8
) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return contamination_report(docs, contained_items(docs, benchmark, min_containment))


def near_repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Remove passages that are near-duplicates of text in an earlier document."""
    docs = read_corpus(spark, data_dir)
    return removal_report(
        docs,
        near_repeated_spans(
            docs, PassageSearchConfig(min_words, similarity=similarity)
        ),
    )


def page_main_text(
    spark: SparkSession, data_dir: str, *, sample_pages: int = 2000
) -> DataFrame:
    """Extract the main text of each page, dropping menus, ads, comments and other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages, sample_pages))


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group near-duplicate documents, linking those whose SimHash fingerprints are within a small Hamming distance."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimHashConfig(shingle_words, radius)
    )


def token_lengths(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Build a histogram of document token counts, with totals, quantiles and tokens retained at each length limit."""
    return length_histogram(read_corpus(spark, data_dir), vocabulary)


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
    start: str | None = None,
    centroids: str | None = None,
) -> DataFrame:
    """Run k-means and return each embedding's cluster and distance, along with the inertia and its centroid's digest.

    ``centroids`` is a new output directory for the final centroids. Pass it as ``start`` to warm-start a later run.
    """
    config = KMeansConfig(clusters, rounds, dimensions, scale, seed)
    initial_centroids = spark.read.parquet(start) if start else None
    clustering = cluster_vectors(
        read_corpus(spark, data_dir, "embeddings"), config, initial_centroids
    )
    if centroids:
        clustering.clusters.write.parquet(centroids)
    cluster_stats = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    with_stats = clustering.assignments.join(F.broadcast(cluster_stats), "cluster")
    return with_stats.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def secret_scan(
    spark: SparkSession, data_dir: str, *, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Locate the secrets in each document, along with their associated usernames, passwords and hosts.

    Spans are formatted as ``kind:start:end``. The counts and digest cover only ``STRONG_RULES`` matches, which are
    reported even without a linked match.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [rule.name for rule in STRONG_RULES]
    return scan_secrets(read_corpus(spark, data_dir), reach=reach).findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def redacted_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    reach: int = MAX_LINK_DISTANCE,
    mask: str = MASK,
) -> DataFrame:
    """Return the documents with every span reported by ``secret_scan`` replaced by ``mask``."""
    docs = read_corpus(spark, data_dir)
    return scan_secrets(docs, reach=reach).redacted(docs, mask)


def fill_in_middle(
    spark: SparkSession,
    data_dir: str,
    *,
    unit: str = "word",
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    with_texts: bool = False,
) -> DataFrame:
    """Convert a percentage of the documents to fill-in-the-middle examples, with digests for round-trip verification.

    Returns each example's prefix and middle lengths, its digest and the digest of the restored text. If ``with_texts``
    is set, the example text is included too.
    """
    config = InfillingConfig(unit, percent, suffix_first_percent, seed)
    example = F.col("text")
    form = F.col("form")
    lengths = {
        name: F.length(config.part(name, example, form)).cast("bigint")
        for name in ("prefix", "middle")
    }
    return build_infilling_examples(read_corpus(spark, data_dir), config).select(
        "doc_id",
        F.col("units").alias("n"),
        form,
        *(length.alias(f"{name}_chars") for name, length in lengths.items()),
        F.sha2(example, 256).alias("output_sha256"),
        F.sha2(config.restore(example, form), 256).alias("restored_sha256"),
        *([example] if with_texts else []),
    )


def _is_held_out(folds: int) -> Column:
    """Flag rows in the holdout fold. Rows with a null ID have no fold and are not trained on, so are flagged too."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True)
    )
