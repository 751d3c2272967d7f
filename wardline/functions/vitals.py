"""Measures derived from vital signs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.numbers import non_finite_to_null, round_scaled


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """Compute BMI rounded to two decimals, or null unless weight and height are finite and positive.

    Thresholds apply to this rounded value, since it is the one clinicians see.
    """
    height_m = height_cm / 100
    is_valid = (non_finite_to_null(weight_kg) > 0) & (non_finite_to_null(height_cm) > 0)
    return F.when(
        is_valid, round_scaled(F.try_divide(weight_kg, height_m * height_m), 2)
    )
