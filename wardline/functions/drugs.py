"""Standardization of drug names, doses, durations and morphine milligram equivalents (MME)."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.numbers import non_finite_to_null
from wardline.functions.text import (
    map_first_matching_term,
    map_lookup,
    recode,
    normalize_text,
)

# Maps lowercase spelling variants found in the prescription feeds to canonical drug names.
SPELLING_CORRECTIONS = {
    "bupernorphine": "buprenorphine",
    "buprenorphine tablet": "buprenorphine",
    "dihydrocodeine-acetaminophin-caff": "dihydrocodeine",
    "tramadol hcl": "tramadol",
}
# MME per milligram of each opioid, and the inclusive high-dose threshold in daily MME. Not clinical guidance.
MME_FACTORS = {
    "buprenorphine": 30.0,
    "butorphanol": 7.0,
    "dihydrocodeine": 0.25,
    "tramadol": 0.1,
}
HIGH_DOSE_MME = 120.0
# Conversion factors for dose and duration units.
UNITS_PER_MG = {"mg": 1.0, "mcg": 1000.0}
DAYS_PER_UNIT = {"Day": 1, "Week": 7, "Month": 30}


@dataclass(frozen=True)
class DrugRules:
    """Lookup tables for standardizing prescriptions. A drug is treated as an opioid if it has an MME factor."""

    spellings: Mapping[str, str] = field(default_factory=SPELLING_CORRECTIONS.copy)
    factors: Mapping[str, float] = field(default_factory=MME_FACTORS.copy)
    units_per_mg: Mapping[str, float] = field(default_factory=UNITS_PER_MG.copy)
    days_per_unit: Mapping[str, int] = field(default_factory=DAYS_PER_UNIT.copy)
    keep_unknown_units: bool = False

    def clean_name(self, medication: Column) -> Column:
        """Return the canonical drug name. Unmapped names are only trimmed and lowercased."""
        return recode(normalize_text(medication), self.spellings)

    def factor(self, drug: Column) -> Column:
        """Look up the MME factor for a canonical drug name, returning null for non-opioids."""
        return map_lookup(drug, self.factors).cast("double")

    def factor_by_pattern(self, medication: Column) -> Column:
        """Return the MME factor of the first opioid with any known spelling in a raw name, or 0 if none matches."""
        factors_by_term = {
            term: float(factor)
            for drug, factor in self.factors.items()
            for term in (
                drug,
                *(
                    variant
                    for variant, canonical in self.spellings.items()
                    if canonical == drug
                ),
            )
        }
        return map_first_matching_term(medication, factors_by_term, default=0.0)

    def milligrams(self, dose: Column, unit: Column) -> Column:
        """Convert a dose to mg. Non-finite doses yield null, as do unknown units unless ``keep_unknown_units`` is set."""
        return non_finite_to_null(dose) / self._conversion(unit, self.units_per_mg)

    def days(self, duration: Column, unit: Column) -> Column:
        """Convert a duration to days. Unknown units yield null unless ``keep_unknown_units`` is set."""
        return duration.cast("bigint") * self._conversion(unit, self.days_per_unit)

    def _conversion(self, unit: Column, factors_by_unit: Mapping[str, float]) -> Column:
        factor = map_lookup(unit, factors_by_unit)
        return F.coalesce(factor, F.lit(1)) if self.keep_unknown_units else factor


DEFAULT_DRUG_RULES = DrugRules()


def round_mme(mme: Column) -> Column:
    """Round MME to six decimals so that floating-point error cannot misclassify the many doses exactly at a threshold."""
    return F.round(mme, 6)


def ingredients_of(product: Column) -> Column:
    """Split a backslash-separated list into distinct, normalized active ingredients. Null input yields null."""
    ingredients = F.array_distinct(F.split(normalize_text(product), r" *\\ *"))
    # Most products have one ingredient and can skip the regular expression.
    return F.array_remove(
        F.when(~product.contains("\\"), F.array(normalize_text(product))).otherwise(
            ingredients
        ),
        "",
    )
