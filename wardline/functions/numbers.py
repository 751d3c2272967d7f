"""Numeric helpers for values that may be missing, infinite or out of range."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.names import quoted

# A double has at most 340 decimal places.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return F.nanvl(value, F.lit(None))


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(value) < math.inf, value)


def round_scaled(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale up in double precision, round half to even, then scale down.

    Spark's ``round`` and ``bround`` use the decimal representation, so they differ on values such as 34.995.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def clip(value: Column, low: float, high: float) -> Column:
    """Clip values to the range ``[low, high]``. Null and NaN yield null."""
    value = nan_to_null(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def row_sum(columns: Iterable[Column], skip_nulls: bool = True) -> Column:
    """Sum columns row-wise. Nulls count as 0, or propagate if ``skip_nulls`` is false."""
    return reduce(
        operator.add,
        (F.coalesce(column, F.lit(0)) if skip_nulls else column for column in columns),
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles, sent to the JVM as one string to avoid per-element Py4J calls."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def is_in_integers(column: str, integers: Iterable[int]) -> Column:
    """Check whether a column's value is in ``integers``. Unlike ``isin``, this sends them to the JVM as one string."""
    in_list = ", ".join(map(str, map(int, integers)))
    return F.expr(f"{quoted(column)} IN ({in_list})") if in_list else F.lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a decimal percentage of ``total``, rounded half up to two places, or null if ``total`` is 0."""
    return F.round(
        F.try_divide(count.cast("decimal(15,0)") * 100, total.cast("decimal(15,0)")), 2
    )


def plain_decimal(value: Column) -> Column:
    """Format a number without scientific notation or trailing fractional zeros, e.g. ``18`` or ``-0.25``."""
    without_negative_zero = value + 0.0
    return F.call_function(
        "format_number", without_negative_zero, F.lit(_PLAIN_DECIMAL_FORMAT)
    )


def uniform_hash(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys to a deterministic pseudo-random number in the open interval (0, 1).

    Unlike ``rand``, the result is unaffected by partitioning, row order and task retries.
    """
    top_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), *keys), 12)
    return (top_bits + 0.5) / 2.0**52
