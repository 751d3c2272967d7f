"""Tests that token counts and histogram statistics match those from tokenizing each text directly."""

import math
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    join_words,
    generate_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import evaluate, read_table_rows
from wardline.llm.jobs import token_lengths
from wardline.llm.token_counts import (
    TOKENIZER_DIR_ENV_VAR,
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  <|endoftext|>\n\n",
    "é 😀 漢字",
    "x" * 20_000,
    join_words(generate_words("long", 50_000)),
]


def vocabulary(filename):
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_tiktoken_and_json_vocabularies_give_same_counts(spark, name):
    counts = evaluate(
        spark,
        lambda text: token_count(text, vocabulary(name)),
        "text string",
        EDGE_CASE_TEXTS,
    )
    assert counts == reference_token_counts(EDGE_CASE_TEXTS)


def test_sentencepiece_model(spark):
    path = vocabulary("piece_bpe_32k.model")
    expected = list(
        map(
            len,
            SentencePieceProcessor(model_file=path).encode(
                [text or "" for text in EDGE_CASE_TEXTS]
            ),
        )
    )
    assert (
        evaluate(
            spark, lambda text: token_count(text, path), "text string", EDGE_CASE_TEXTS
        )
        == expected
    )


def test_handles_long_whitespace_run(spark):
    text = "a" + " " * 2_000_000 + "b"
    assert evaluate(
        spark, token_count, "text string", [text]
    ) == reference_token_counts([text])


def test_sample_histogram_matches_reference_counts(spark, sample_data):
    lengths = reference_token_counts(
        row["text"] for row in read_table_rows(sample_data, "documents")
    )
    rows = token_lengths(spark, sample_data).collect()
    assert sorted(row.length for row in rows for _ in range(row.documents)) == sorted(
        lengths
    )
    for row in rows:
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.length) for length in lengths
        )
        assert row.tokens_at_least == sum(
            length for length in lengths if length >= row.length
        )
        assert row.share_at_most == sum(
            length <= row.length for length in lengths
        ) / len(lengths)


def test_quantiles_and_truncation_limits_between_and_beyond_observed_lengths(spark):
    texts = [" a" * count for count in (2, 2, 2, 5, 9, 9, 30, 31)]
    lengths = reference_token_counts(texts)
    histogram_df = length_histogram(
        with_conflicting_columns(
            create_texts_df(spark, [(None, text) for text in texts])
        )
    )
    probabilities = [0, 0.1, 0.375, 0.376, 0.5, 0.99, 1]
    assert dict(length_quantiles(histogram_df, probabilities).collect()) == {
        probability: lengths[max(math.ceil(probability * len(lengths)) - 1, 0)]
        for probability in probabilities
    }
    assert sorted(truncated_totals(histogram_df, range(34)).collect()) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens := sum(min(n, limit) for n in lengths),
            sum(lengths) - retained_tokens,
        )
        for limit in range(34)
    ]


def test_empty_table(spark):
    assert (
        truncated_totals(length_histogram(create_texts_df(spark, {})), [8]).collect()
        == []
    )


def test_missing_tokenizer_dir_error_names_env_var(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        length_histogram(create_texts_df(spark, {}))
