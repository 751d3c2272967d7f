"""Helpers for string matching, recoding and label formatting."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.numbers import percent, plain_decimal

Scalar = str | int | float


def sql_literal(value: Scalar) -> str:
    """Format a string, integer or double as a Spark SQL literal, for statements that cannot be parameterized."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_missing_text(text: Column, placeholders: Iterable[str] = ("", "None")) -> Column:
    """Check whether a string is null or, after trimming, a missing-value placeholder."""
    return text.isNull() | F.trim(text).isin(*placeholders)


def contains_ignore_case(text: Column, term: str) -> Column:
    """Check whether a string contains ``term`` as a literal substring, ignoring case. Null input yields null."""
    return F.lower(text).contains(F.lower(F.lit(term)))


def map_lookup(key: Column, mapping: Mapping[str, Scalar]) -> Column:
    """Look up a key in a small mapping, returning null if it is absent."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches using ``replacements``, leaving unmapped values unchanged."""
    return F.coalesce(map_lookup(text, replacements), text)


def map_first_matching_term(
    text: Column, mapping: Mapping[str, Scalar], default: Scalar | None = None
) -> Column:
    """Return the value of the first term in ``mapping`` that the string contains, ignoring case, or ``default``."""
    return F.coalesce(
        *(
            F.when(contains_ignore_case(text, term), value)
            for term, value in mapping.items()
        ),
        F.lit(default),
    )


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def format_range(low: Column, high: Column) -> Column:
    """Format a numeric range, e.g. ``18-70``."""
    return F.concat(plain_decimal(low), F.lit("-"), plain_decimal(high))


def count_label(part: Column, whole: Column) -> Column:
    """Format a count with its percentage, e.g. ``1250 (41.50%)``."""
    return F.concat(
        part.cast("string"),
        F.lit(" ("),
        percent(part, whole).cast("string"),
        F.lit("%)"),
    )
