"""At-risk patient cohorts based on body mass index and age, and their contact lists."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.names import named
from wardline.functions.numbers import any_of
from wardline.functions.text import get_matching_labels
from wardline.functions.vitals import body_mass_index
from wardline.operators.frames import inline_table, union_tagged
from wardline.operators.joins import join_lookup
from wardline.operators.reconcile import compare_row_counts
from wardline.scratch import materialize

# The four cohorts and the cut-offs that define them.
COHORTS = ("Criteria_1", "Criteria_2", "Criteria_3", "Criteria_4")
BMI_CUTOFF = 30.0
HIGH_BMI_CUTOFF = 35.0
AGE_CUTOFF = 60

CONTACT_LIST = {
    "cohort": "string",
    "patient_id": "bigint",
    "phone_no": "string",
    "address": "string",
}


@dataclass(frozen=True)
class CohortThresholds:
    """Inclusive lower bounds for cohort membership."""

    bmi: float = BMI_CUTOFF
    high_bmi: float = HIGH_BMI_CUTOFF
    age: int = AGE_CUTOFF

    def rules(self) -> dict[str, Column]:
        """Return each cohort's predicate: the two BMI thresholds, first without and then with the age threshold."""
        has_elevated_bmi = F.col("bmi") >= self.bmi
        has_high_bmi = F.col("bmi") >= self.high_bmi
        meets_min_age = F.col("age") >= self.age
        return dict(
            zip(
                COHORTS,
                (
                    has_elevated_bmi,
                    has_high_bmi,
                    has_elevated_bmi & meets_min_age,
                    has_high_bmi & meets_min_age,
                ),
                strict=True,
            )
        )


DEFAULT_THRESHOLDS = CohortThresholds()


def select_snapshot(df: DataFrame, snapshot_no: int) -> DataFrame:
    """Return a single snapshot of the measurement or contact sheet."""
    return df.filter(F.col("snapshot_no") == snapshot_no).drop("snapshot_no")


def with_bmi(measurements: DataFrame) -> DataFrame:
    """Add ``bmi`` from ``weight_kg`` and ``height_cm``."""
    return measurements.withColumn(
        "bmi", body_mass_index(F.col("weight_kg"), F.col("height_cm"))
    )


def get_contactable_members(
    measurements: DataFrame,
    contacts: DataFrame,
    thresholds: CohortThresholds = DEFAULT_THRESHOLDS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct contact rows of cohort members, with all contact columns plus ``cohorts``.

    ``scope`` lists additional join key columns, such as the source workbook.
    Measurements are aggregated to one row per patient, so a single join covers all four cohorts.
    """
    join_keys = [*scope, "patient_id"]
    rules = thresholds.rules()
    members = (
        with_bmi(measurements)
        .filter(F.col("patient_id").isNotNull() & any_of(rules.values()))
        .groupBy(*join_keys)
        .agg(
            get_matching_labels(
                {name: F.bool_or(rule) for name, rule in rules.items()}
            ).alias("cohorts")
        )
    )
    return join_lookup(contacts, members, join_keys, "inner").distinct()


def explode_cohorts(members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Explode the output of ``get_contactable_members`` into contact lists, one row per contact and ``cohort``."""
    contact_cols = (
        named(name) for name in members.columns if name not in (*scope, "cohorts")
    )
    return members.select(*scope, F.explode("cohorts").alias("cohort"), *contact_cols)


def diff_contact_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Classify the ``change`` between two lists per cohort and patient: added, removed, updated or unchanged.

    A patient's distinct contact rows are compared by their combined hashes to avoid shuffling the contact text.
    """
    hash_cols = [named(name) for name in old_lists.columns]
    row_hash = F.xxhash64(*hash_cols, *map(F.isnull, hash_cols))
    old_hash, new_hash = (
        F.bit_xor(F.when(F.col("side") == side, row_hash)) for side in ("old", "new")
    )
    change = (
        F.when(old_hash.isNull(), "added")
        .when(new_hash.isNull(), "removed")
        .when(old_hash != new_hash, "updated")
    )
    unioned = union_tagged({"old": old_lists, "new": new_lists}, "side")
    return unioned.groupBy("cohort", "patient_id").agg(
        change.otherwise("unchanged").alias("change")
    )


def compute_list_corrections(delivered: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the distinct rows needed to correct a delivered list, with an ``action`` of ``add`` or ``remove``.

    ``reason`` is ``contact`` if both lists have the patient in that cohort, and ``membership`` otherwise.
    """
    member_keys = ["cohort", "patient_id"]
    is_expected = F.col("new_count") > 0
    is_delivered = F.col("old_count") > 0
    row_counts = materialize(compare_row_counts(delivered, expected))
    membership = row_counts.groupBy(*member_keys).agg(
        (F.bool_or(is_expected) & F.bool_or(is_delivered)).alias("is_on_both")
    )
    return join_lookup(
        row_counts.filter(is_expected != is_delivered), membership, member_keys
    ).select(
        *CONTACT_LIST,
        F.when(is_expected, "add").otherwise("remove").alias("action"),
        F.when(F.col("is_on_both"), "contact").otherwise("membership").alias("reason"),
    )


def summarize_turnover(changes: DataFrame) -> DataFrame:
    """Count each cohort's previous, current, new and dropped members from the output of ``diff_contact_lists``."""
    change = F.col("change")
    counts = changes.groupBy("cohort").agg(
        F.count_if(change != "added").alias("previous_members"),
        F.count_if(change != "removed").alias("members"),
        F.count_if(change == "added").alias("new_members"),
        F.count_if(change == "removed").alias("dropped_members"),
    )
    cohorts = inline_table(
        changes.sparkSession, [(name,) for name in COHORTS], "cohort string"
    )
    return cohorts.join(counts, "cohort", "left").fillna(0)
