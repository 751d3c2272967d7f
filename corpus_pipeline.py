"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

``DATA_DIR`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``benchmark.parquet`` (item_id,
text). Each stage consumes the full output of the previous one, and all but the last preserve their input columns.
Every stage returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.decontamination import contained_items, drop_contaminated
from wardline.llm.documents import read_corpus, storing_only_result
from wardline.llm.language import fit_language_model, filter_by_language
from wardline.llm.mixing import assign_cyclic_weights, plan_mix
from wardline.llm.simhash import drop_near_duplicates
from wardline.llm.spans import remove_spans
from wardline.llm.suffix_arrays import repeated_spans
from wardline.scratch import discarding_intermediates
from wardline.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on labelled rows and drop texts that are null, have no letters or match no language."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of near duplicates.

    Exact duplicate rows form a group, as do all null, empty and blank texts. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document. Drop a row only if all words are removed.

    Null and empty texts are left unchanged, and rows with a null id sort last.
    """
    return remove_spans(docs, repeated_spans(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, or the remainder of one they contained before passage removal.

    Null and empty texts never match. Duplicate rows get the same result, and null is treated as a regular id.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    original_docs = read_corpus(spark, sf_dir)
    return drop_contaminated(
        docs, contained_items(docs, benchmark, uncut=original_docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign cyclic weights 1, 2, 3 to the sources and return each text chunk with its position in the sharded mix.

    Null and empty texts produce no chunks. Null is a regular source, and duplicate rows are separate documents.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).texts(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = storing_only_result(stage)(spark, docs, sf_dir)
    return docs


@discarding_intermediates()
def main() -> None:
    """Run the pipeline and write the mix in reading order."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    mix = run(build_session(), args.data_dir)
    mix.repartitionByRange("shard").sortWithinPartitions(
        "shard", "slot", "position"
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
