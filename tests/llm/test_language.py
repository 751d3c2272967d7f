"""Tests for the language classifier: held-out accuracy, sparsity, calibration and determinism."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    join_words,
    generate_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import evaluate, read_table_rows
from wardline.functions.numbers import uniform_hash
from wardline.llm.jobs import language_predictions
from wardline.llm.language import (
    FEATURES,
    TrainingConfig,
    fit_language_model,
    filter_by_language,
)
from wardline.operators.frames import inline_table

# Synthetic languages.
SYLLABLES = {"aa": "ba ko mi tu ren", "bb": "ба ко ми ту рен", "cc": "sch ung ei ko tz"}
FAST_TRAINING_CONFIG = TrainingConfig(examples_per_language=48, shards=2, epochs=2)


def generate_text(lang, seed, num_words=30):
    return join_words(generate_words(seed, num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(lang, n), lang, "web", None)
        for lang in SYLLABLES
        for n in range(80)
    ]
    rows += [
        (None, None, "null text", None, None),
        (1, "12 !", "no letter", None, 4),
        (2, "no label", None, None, 8),
    ]
    return inline_table(spark, rows + rows[:1] * 100, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_conflicting_columns(labelled), FAST_TRAINING_CONFIG)


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_data, "documents")
    }
    rows = language_predictions(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def reference_ngram_counts(text):
    padded = f" {' '.join(text.lower().split())} "
    counts = Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for character in padded[start : start + 4]:
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash >> 14] += 1
    return counts


def reference_ftrl(shards, languages, config):
    """Return FTRL weights by (feature, language), given shards of (TF-IDF values, language) in training order."""

    def compute_weight(z, n):
        thresholded_z = math.copysign(max(abs(z) - config.l1, 0), z)
        return -thresholded_z / ((config.beta + n**0.5) / config.alpha + config.l2)

    global_state = {}
    for _ in range(config.epochs):
        states = [defaultdict(lambda: (0.0, 0.0), global_state) for _ in shards]
        for state, shard in zip(states, shards, strict=True):
            for values, label in shard:
                logits = {
                    lang: sum(
                        compute_weight(*state[key, lang]) * x
                        for key, x in values.items()
                    )
                    for lang in languages
                }
                exp_logits = {lang: math.exp(logit) for lang, logit in logits.items()}
                for key, lang in product(values, languages):
                    (z, n), gradient = state[key, lang], values[key] * (
                        exp_logits[lang] / sum(exp_logits.values()) - (lang == label)
                    )
                    sigma = ((n + gradient**2) ** 0.5 - n**0.5) / config.alpha
                    state[key, lang] = (
                        z + gradient - sigma * compute_weight(z, n),
                        n + gradient**2,
                    )
        global_state = {
            key: tuple(np.mean([state[key] for state in states], axis=0))
            for key in set().union(*states)
        }
    return {
        key: compute_weight(*accumulators) for key, accumulators in global_state.items()
    }


def test_weights_match_reference_tf_idf_and_ftrl(spark):
    rows = [
        (generate_text(lang, n, 6).title(), lang)
        for lang in SYLLABLES
        for n in range(5)
    ]
    train_df = inline_table(spark, rows, "text string, lang string")
    text_hashes = dict(
        train_df.select(
            "text", uniform_hash(FAST_TRAINING_CONFIG.seed, F.col("text"))
        ).collect()
    )
    doc_frequency = Counter(
        key for text, _ in rows for key in reference_ngram_counts(text)
    )

    def compute_tf_idf(text):
        counts = reference_ngram_counts(text)
        idf = {
            key: 1 + math.log((1 + len(rows)) / (1 + doc_frequency[key]))
            for key in counts
        }
        raw = {key: (1 + math.log(count)) * idf[key] for key, count in counts.items()}
        return {
            key: value / math.hypot(*raw.values()) for key, value in raw.items()
        } | {FEATURES: 0.1}

    ranks = {
        text: sum(
            text_hashes[other_text] <= text_hashes[text]
            for other_text, other_lang in rows
            if other_lang == lang
        )
        for text, lang in rows
    }
    sorted_rows = sorted(rows, key=lambda row: (ranks[row[0]], text_hashes[row[0]]))
    shards = [
        [
            (compute_tf_idf(text), lang)
            for text, lang in sorted_rows
            if ranks[text] % 2 == shard
        ]
        for shard in range(2)
    ]
    expected = reference_ftrl(shards, list(SYLLABLES), FAST_TRAINING_CONFIG)
    model = fit_language_model(train_df, FAST_TRAINING_CONFIG)
    fitted = dict(
        zip(
            product(model.features, model.languages),
            model.weights.T.ravel(),
            strict=True,
        )
    )
    assert dict.fromkeys(expected, 0.0) | fitted == pytest.approx(expected, abs=1e-5)


def test_breaks_ties_by_language_sort_order(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert evaluate(
        spark, zero_weight_model.predict, "text string", [generate_text("cc", 0)]
    ) == [("aa", pytest.approx(1 / 3))]


def test_raises_when_labels_exceed_max_languages(labelled):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(labelled, replace(FAST_TRAINING_CONFIG, max_languages=2))


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    relabelled_df = labelled.withColumn(
        "lang", F.when(is_held_out, "secret").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in language_predictions(spark, str(tmp_path)).collect()
    } == {*SYLLABLES, "und"}


def test_edge_case_texts(spark, model):
    long_mixed_text = f"{generate_text('aa', 0, 5)} {generate_text('bb', 0, 200_000)}"
    predictions = evaluate(
        spark,
        model.predict,
        "text string",
        [None, "", "1 2 ? 😀", "SCHUNG", long_mixed_text],
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [row.lang for row in predictions[3:]] == ["cc", "bb"]


def test_training_is_independent_of_row_order_and_partitioning(labelled, model):
    refitted_model = fit_language_model(
        labelled.orderBy(F.desc("text")).repartition(5), FAST_TRAINING_CONFIG
    )
    assert refitted_model.languages == model.languages == tuple(SYLLABLES)
    assert (
        np.array_equal(refitted_model.weights, model.weights)
        and refitted_model.temperature == model.temperature
    )


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparser_model = fit_language_model(labelled, replace(FAST_TRAINING_CONFIG, l1=0.1))
    assert (
        0
        < np.count_nonzero(sparser_model.weights)
        < np.count_nonzero(model.weights) / 2
    )


def test_calibrated_scores_match_accuracy_with_noisy_labels(spark):
    def make_noisy_rows(seeds):
        pairs = [("aa", "bb"), ("bb", "aa")]
        return [
            (generate_text(lang, n), wrong_lang if n % 4 == 0 else lang)
            for lang, wrong_lang in pairs
            for n in seeds
        ]

    model = fit_language_model(
        inline_table(spark, make_noisy_rows(range(1200)), "text string, lang string")
    )
    texts, labels = zip(*make_noisy_rows(range(2000, 2400)), strict=True)
    losses = []
    for candidate in (replace(model, temperature=1.0), model):
        predictions = evaluate(spark, candidate.predict, "text string", texts)
        scores = np.array([row.score for row in predictions])
        is_correct = np.array([row.lang for row in predictions]) == labels
        losses.append(-np.log(np.where(is_correct, scores, 1 - scores)).mean())
    assert losses[1] < losses[0] and scores.mean() == pytest.approx(
        is_correct.mean(), abs=0.06
    )


def test_filter_drops_texts_in_unknown_languages(spark, model):
    known_lang_text = generate_text("aa", "new")
    rows = [
        (1, known_lang_text),
        (1, known_lang_text),
        (None, known_lang_text),
        (2, None),
        (3, "漢字" * 9),
    ]
    docs = with_conflicting_columns(create_texts_df(spark, rows))
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes and [
        row.doc_id for row in filtered_df.orderBy("doc_id").collect()
    ] == [None, 1, 1]


def test_empty_training_set_predicts_undetermined_and_keeps_prose(spark, labelled):
    model = fit_language_model(labelled.limit(0))
    assert evaluate(spark, model.predict, "text string", ["words"]) == [("und", 0.0)]
    assert filter_by_language(
        create_texts_df(spark, {1: "words", 2: "3"}), model
    ).collect() == [(1, "words")]


def test_fits_on_single_example(spark, labelled):
    model = fit_language_model(labelled.limit(1), FAST_TRAINING_CONFIG)
    assert evaluate(spark, model.predict, "text string", ["words"]) == [("aa", 1.0)]
