"""Exact token counts for a corpus, stored as a histogram of document lengths in tokens.

Texts are tokenized once, map-side, and only per-length counts are shuffled. A corpus of N tokens has fewer than
sqrt(2N) + 1 distinct lengths. Suffix sums over the histogram then give totals, quantiles and the number of tokens
retained under any context limit, without rescanning the texts.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import iter_chunk_slices
from wardline.llm.documents import stored
from wardline.llm.expressions import null_to_empty
from wardline.operators.ordering import previous_values, running_totals

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""
# SPLIT_PATTERN overflows on very long whitespace runs, except at the end of a text. To avoid this, split the text
# before the last character of each such run, which is where the pattern would split it anyway.
_LONG_WHITESPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def token_count(text: Column, vocabulary: str | None = None) -> Column:
    """Count the tokens in the full text, returning 0 for null. Special tokens are neither added nor recognized.

    ``vocabulary`` is a driver-local path to a ``.tiktoken`` rank file, a ``.json`` tokenizer or a SentencePiece
    ``.model``. It defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. The file is shipped in the task closure.
    """
    if not (vocabulary or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_VOCABULARY}"
        )
    path = Path(
        vocabulary or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
    )
    builders = {
        ".tiktoken": _build_tiktoken_counter,
        ".json": _build_huggingface_counter,
        ".model": _build_sentencepiece_counter,
    }
    if path.suffix not in builders:
        raise ValueError(f"{path} is none of {', '.join(builders)}")
    build_counter = builders[path.suffix]
    content = path.read_bytes()

    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = build_counter(content)
        for texts in batches:
            yield pa.array(
                [
                    count_tokens(doc)
                    for rows in iter_chunk_slices(texts)
                    for doc in texts[rows].to_pylist()
                ],
                pa.int64(),
            )

    return tokens(null_to_empty(text))


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return one row per distinct token ``length``, with its ``documents`` count and these statistics:

    - ``documents_at_least`` and ``tokens_at_least``: totals over documents of this length or longer;
    - ``total_documents`` and ``total_tokens``: totals over the corpus;
    - ``share_at_most``: the fraction of documents of this length or shorter (the empirical CDF);
    - ``truncated_tokens``: the token total if every document is truncated to this length;
    - ``next_length``: the next larger observed length, or null.

    Null and empty texts have length 0, and all rows are counted, including duplicates. Only ``text`` is read. Empty
    input produces an empty result, here and in ``length_quantiles`` and ``truncated_totals``.
    """
    lengths = docs.select(token_count(F.col("text"), vocabulary).alias("length"))
    counts = stored(lengths.groupBy("length").agg(F.count("*").alias("documents")))
    length = F.col("length")
    doc_count = F.col("documents")
    suffix_sums = {
        "documents_at_least": doc_count,
        "tokens_at_least": doc_count * length,
    }
    cumulative = running_totals(
        previous_values(counts, [], [-length], "length", "next_length"),
        [],
        [-length],
        suffix_sums,
    )
    histogram = cumulative.withColumnsRenamed(
        {
            "documents_at_least_total": "total_documents",
            "tokens_at_least_total": "total_tokens",
        }
    )
    docs_at_most = F.col("total_documents") - _count_longer_documents()
    return histogram.withColumns(
        {
            "share_at_most": docs_at_most / F.col("total_documents"),
            "truncated_tokens": _count_tokens_within_limit(length),
        }
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return, for each ``share``, the smallest ``length`` whose cumulative fraction of documents reaches it."""
    share_below = (F.col("total_documents") - F.col("documents_at_least")) / F.col(
        "total_documents"
    )
    matching_shares = F.filter(
        F.lit([float(share) for share in shares]),
        lambda share: ((share > share_below) | (share_below == 0))
        & (share <= F.col("share_at_most")),
    )
    return histogram.select(F.explode(matching_shares).alias("share"), "length")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    length = F.col("length")
    limit = F.col("context_limit")
    is_shortest = F.col("documents_at_least") == F.col("total_documents")
    matching_limits = F.filter(
        F.lit(list(limits)).cast("array<bigint>"),
        lambda value: ((value >= length) | is_shortest)
        & F.coalesce(value < F.col("next_length"), F.lit(True)),
    )
    return histogram.withColumn("context_limit", F.explode(matching_limits)).select(
        limit,
        F.when(limit < length, F.col("total_documents"))
        .otherwise(_count_longer_documents())
        .alias("documents_cut"),
        _count_tokens_within_limit(limit).alias("tokens_kept"),
        (F.col("total_tokens") - _count_tokens_within_limit(limit)).alias(
            "tokens_lost"
        ),
    )


def _count_longer_documents() -> Column:
    return F.col("documents_at_least") - F.col("documents")


def _count_tokens_within_limit(limit: Column) -> Column:
    """Count the tokens retained under ``limit``, which must lie between the previous and next histogram lengths."""
    shorter_doc_tokens = F.col("total_tokens") - F.col("tokens_at_least")
    return (
        shorter_doc_tokens
        + F.col("documents") * F.least("length", limit)
        + _count_longer_documents() * limit
    )


def _build_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        split_points = [
            match.end() - 1
            for match in _LONG_WHITESPACE.finditer(text)
            if match.end() < len(text)
        ]
        parts = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        return sum(
            len(encoding.encode_to_numpy(part, disallowed_special=())) for part in parts
        )

    return count_tokens


def _build_huggingface_counter(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
