"""Strict parsing of raw strings into typed values. Invalid input yields null instead of raising an error.

Spark's built-in casts are too lenient for data validation: they accept ``2020`` as a date and ``1d`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.numbers import non_finite_to_null
from wardline.functions.text import blank_to_null

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Case-insensitive placeholders that other tools write for missing or non-finite numbers and dates.
MISSING_MARKERS = (
    "",
    "na",
    "nan",
    "nat",
    "null",
    "inf",
    "-inf",
    "infinity",
    "-infinity",
)

_WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.0*)?\z"
_CODE_PREFIX_PATTERN = r"\A(?:\+|-?0[0-9])"
_EXCEEDS_DOUBLE_PRECISION_PATTERN = r"\A-?[0-9]{16,}\z"
_ISO_DATE_OR_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:\z|[ T][0-9]{2}:)"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer within the range of ``data_type``."""
    return F.when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), non_finite_to_null(text.try_cast("double"))
    )


def parse_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, also accepting spreadsheet formats such as ``25.0`` and ``2.5E1``."""
    integer_part = F.substring_index(text, ".", 1)
    number = parse_decimal(text)
    parsed = F.when(text.rlike(_WHOLE_NUMBER_PATTERN), integer_part.try_cast(data_type))
    return parsed.when(number == F.rint(number), number.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the given Spark type. Empty strings yield null for every type."""
    if data_type == "string":
        return blank_to_null(text)
    if data_type in INTEGER_TYPES:
        return parse_whole_number(text, data_type)
    if data_type == "double":
        return parse_decimal(text)
    if data_type == "date":
        return parse_date(text)
    return text.try_cast(data_type)


def is_missing_marker(text: Column) -> Column:
    """Check whether a string is one of the ``MISSING_MARKERS``, ignoring case."""
    return F.lower(text).isin(*MISSING_MARKERS)


def infer_compatible_types(text: Column) -> dict[str, Column]:
    """Return a predicate per type, narrowest first, that checks whether a string parses without information loss.

    Codes and phone numbers (leading zero or plus sign) are not numeric, and long IDs would lose precision as doubles.
    """
    is_number = ~text.rlike(_CODE_PREFIX_PATTERN)
    return {
        "bigint": is_number & parse_integer(text).isNotNull(),
        "double": is_number
        & ~text.rlike(_EXCEEDS_DOUBLE_PRECISION_PATTERN)
        & parse_decimal(text).isNotNull(),
        "boolean": F.lower(text).isin("true", "false"),
        "date": parse_date(text).isNotNull(),
        "timestamp": text.rlike(_ISO_DATE_OR_TIMESTAMP_PATTERN)
        & text.try_cast("timestamp").isNotNull(),
    }
