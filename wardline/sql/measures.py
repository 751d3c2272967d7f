"""Clinical measures as Spark SQL functions.

These are SQL UDFs, which Spark inlines into the calling query, so they run no Python and do not block predicate
pushdown. Each returns the same result as its counterpart in ``wardline.functions`` and uses the same lookup tables.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardline.functions.drugs import DEFAULT_DRUG_RULES, DrugRules
from wardline.functions.questionnaires import (
    LENIENT_MINIMUMS,
    PTSD_CHECKLIST,
    PUBLISHED_MINIMUMS,
    Questionnaire,
)
from wardline.functions.text import Scalar, sql_literal


class Measure(NamedTuple):
    """A scalar SQL function definition. ``purpose`` is the comment shown by ``DESCRIBE FUNCTION EXTENDED``."""

    name: str
    parameters: str
    returns: str
    body: str
    purpose: str


def register_measures(
    spark: SparkSession, rules: DrugRules = DEFAULT_DRUG_RULES
) -> None:
    """Register the measures as temporary SQL functions in the session, replacing any existing definitions."""
    for name, parameters, return_type, body, comment in build_measures(rules):
        signature = f"{name}({parameters}) RETURNS {return_type}"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} COMMENT {sql_literal(comment)} RETURN {body}"
        )


def build_measures(rules: DrugRules = DEFAULT_DRUG_RULES) -> list[Measure]:
    """Build all measure definitions using the given drug rules."""
    unit_fallback = "1" if rules.keep_unknown_units else "NULL"
    drug = _build_lookup_expr(
        "lower(trim(medication))", rules.spellings, otherwise="lower(trim(medication))"
    )
    mme_factor = _build_lookup_expr(drug, rules.factors)
    dose_mg = f"IF({_is_finite('dose')}, dose, NULL) / {_build_lookup_expr('unit', rules.units_per_mg, unit_fallback)}"
    has_bmi_inputs = f"weight_kg > 0 AND height_cm > 0 AND {_is_finite('weight_kg')} AND {_is_finite('height_cm')}"
    digits = "translate(written, '- ', '')"
    return [
        Measure(
            "bmi",
            "weight_kg DOUBLE, height_cm DOUBLE",
            "DOUBLE",
            f"IF({has_bmi_inputs}, rint(try_divide(weight_kg, (height_cm / 100) * (height_cm / 100)) * 100) / 100, NULL)",
            "Body mass index to two places; null unless weight and height are finite and positive.",
        ),
        Measure(
            "ptsd_screen",
            "answers ARRAY<DOUBLE>",
            "INT",
            _build_screening_expr(PTSD_CHECKLIST, LENIENT_MINIMUMS),
            "1 if every symptom cluster of the twenty checklist answers has an endorsed item, else 0.",
        ),
        Measure(
            "ptsd_screen_published",
            "answers ARRAY<DOUBLE>",
            "INT",
            _build_screening_expr(PTSD_CHECKLIST, PUBLISHED_MINIMUMS),
            "The stricter published screen, which needs two endorsed items in each of the last two clusters.",
        ),
        Measure(
            "dose_mg",
            "dose DOUBLE, unit STRING",
            "DOUBLE",
            dose_mg,
            "A dose in milligrams; null if it is not finite or its unit is unknown.",
        ),
        Measure(
            "duration_days",
            "duration BIGINT, unit STRING",
            "BIGINT",
            f"duration * {_build_lookup_expr('unit', rules.days_per_unit, unit_fallback)}",
            "A duration in days; null if its unit is unknown.",
        ),
        Measure(
            "drug_name",
            "medication STRING",
            "STRING",
            drug,
            "The main name of a drug, in lower case.",
        ),
        Measure(
            "is_opioid",
            "medication STRING",
            "BOOLEAN",
            f"{mme_factor} IS NOT NULL",
            "Whether a drug has a factor.",
        ),
        Measure(
            "mme",
            "medication STRING, dose DOUBLE, unit STRING",
            "DOUBLE",
            f"IF({mme_factor} IS NULL, 0, {dose_mg} * {mme_factor})",
            "Morphine milligram equivalents of a raw dose; 0 for anything but an opioid.",
        ),
        Measure(
            "patient_number",
            "written STRING",
            "BIGINT",
            rf"IF({digits} RLIKE r'\A[0-9]{{9}}\z', try_cast({digits} AS BIGINT), NULL)",
            "The number in an id written ddd-dd-dddd; null unless it has exactly nine digits.",
        ),
    ]


def _is_finite(expr: str) -> str:
    return f"abs({expr}) < double('Infinity')"


def _build_lookup_expr(
    key: str, mapping: Mapping[str, Scalar], otherwise: str = "NULL"
) -> str:
    cases = " ".join(
        f"WHEN {sql_literal(k)} THEN {sql_literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {key} {cases} ELSE {otherwise} END" if mapping else otherwise


def _build_screening_expr(questionnaire: Questionnaire, minimums: Sequence[int]) -> str:
    def count_endorsed(first: int, last: int) -> str:
        return " + ".join(
            f"IF(answers[{i}] >= {questionnaire.endorsed_from}, 1, 0)"
            for i in range(first - 1, last)
        )

    clusters = zip(questionnaire.clusters.values(), minimums, strict=True)
    return f"IF({' AND '.join(f'{count_endorsed(*bounds)} >= {minimum}' for bounds, minimum in clusters)}, 1, 0)"
