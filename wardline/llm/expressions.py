"""Word tokenization and shingling using built-in Spark expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element when it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.size(words(text)).cast("bigint")


def split_words_with_whitespace(text: Column) -> Column:
    """Split text into words, keeping whitespace after each and before the first so concatenation restores the text."""
    return words(text, rf"\G{WHITESPACE_PATTERN}{WORD_PATTERN}{WHITESPACE_PATTERN}")


def slice_words(tokens: Column, start: Column, end: Column) -> Column:
    """Concatenate the tokens from ``split_words_with_whitespace`` in the zero-based range ``[start, end)``."""
    return F.array_join(
        F.slice(tokens, (start + 1).cast("int"), (end - start).cast("int")), ""
    )


def shingle_hashes(tokens: Column, width: int) -> Column:
    """Return a 64-bit hash per shingle of ``width`` tokens. Shorter input, even if empty, yields a single shingle."""

    def hash_shingles(bound_tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(bound_tokens) - width, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(bound_tokens, start + offset) for offset in range(width))
            ),
        )

    return let(tokens, hash_shingles)
