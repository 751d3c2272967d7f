"""Nine-digit patient IDs, which one health system stores as numbers and the other as ``ddd-dd-dddd``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ID = 999_999_999


def normalize_id(text: Column) -> Column:
    """Parse an ID as a bigint, or null unless exactly nine ASCII digits remain after removing hyphens and spaces."""
    digits = F.translate(text, "- ", "")
    return F.when(digits.rlike(r"\A[0-9]{9}\z"), digits.try_cast("bigint"))


def format_id(number: Column) -> Column:
    """Format an ID as zero-padded ``ddd-dd-dddd``, or null if it is out of range."""
    digits = F.lpad(number.cast("string"), 9, "0")
    formatted = F.concat_ws(
        "-", digits.substr(1, 3), digits.substr(4, 2), digits.substr(6, 4)
    )
    return F.when(number.between(0, MAX_ID), formatted)
