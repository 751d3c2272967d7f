"""Tests that each pipeline stage processes the previous stage's output and leaves clean documents unchanged."""

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    join_words,
    generate_words,
    with_conflicting_columns,
)
from wardline.llm.documents import read_corpus, stored
from wardline.operators.frames import inline_table

CLEAN_DOCS = {doc_id: join_words(generate_words(doc_id, 300)) for doc_id in range(12)}
ITEM = generate_words("item", 30)
PASSAGE = generate_words(3, 70)
DIRTY_DOCS = {
    20: None,
    21: "",
    22: "12345 !?",
    23: CLEAN_DOCS[1],
    24: CLEAN_DOCS[2].upper().replace(" ", "\n"),
    25: join_words(generate_words(25, 200), PASSAGE),
    26: join_words(generate_words(26, 200), ITEM),
}


def write_data_dir(spark, data_dir, rows, benchmark_item=ITEM):
    inline_table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = inline_table(
        spark, [(1, join_words(benchmark_item))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = (
        CLEAN_DOCS | DIRTY_DOCS | {None: join_words(generate_words("no id", 30_000))}
    )
    rows = [
        (
            doc_id,
            text,
            "aa" if doc_id else None,
            f"s{doc_id % 3}" if doc_id else None,
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    data_dir = write_data_dir(spark, tmp_path, [*rows, rows[5]])
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    input_dtypes, dropped_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        unmatched_ids = [row.doc_id for row in docs.collect()]
        docs = stored(stage(spark, docs, data_dir))
        for row in docs.collect():
            unmatched_ids.remove(row.doc_id)
        dropped_by_stage.append(sorted(unmatched_ids))
        assert docs.dtypes == input_dtypes
    assert dropped_by_stage == [[20, 21, 22], [5, 23, 24], [], [26]]

    retained_texts = {
        row.doc_id: row.text for row in docs.collect() if row.n_chars == len(row.text)
    }
    assert retained_texts == CLEAN_DOCS | {
        25: join_words(generate_words(25, 200)) + " ",
        None: texts[None],
    }
    segments = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {segment.source for segment in segments} == {"s0", "s1", "s2", None}
    assert all(segment.text in retained_texts[segment.doc_id] for segment in segments)


def test_decontamination_detects_benchmark_item_truncated_by_deduplication(
    spark, tmp_path
):
    benchmark_item = generate_words("long item", 200)
    texts = {
        1: join_words(generate_words(1, 300), benchmark_item[:60]),
        2: join_words(generate_words(2, 300), benchmark_item),
        3: CLEAN_DOCS[3],
    }
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [(doc_id, text, "aa", "web", len(text)) for doc_id, text in texts.items()],
        benchmark_item,
    )
    deduplicated_df = stored(
        corpus_pipeline.cut_repeated_passages(
            spark, read_corpus(spark, data_dir), data_dir
        )
    )
    assert (
        join_words(benchmark_item[60:])
        in (remaining_text := deduplicated_df.filter("doc_id = 2").first().text)
        and join_words(benchmark_item) not in remaining_text
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.decontaminate(
            spark, deduplicated_df, data_dir
        ).collect()
    ) == [1, 3]


def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path):
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (3, " ", "aa", "web", 1),
        (None, "a", None, None, 1),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)
    results = (
        stage(spark, read_corpus(spark, data_dir), data_dir)
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    retained_ids = [
        [row.doc_id for row in result_df.orderBy("doc_id").collect()]
        for result_df in results
    ]
    assert retained_ids == [[None, 1], [None, 1, 2, 3], [None, 1, 2, 3], [None]]


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
