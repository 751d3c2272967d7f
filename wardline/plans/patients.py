"""Persist the diagnosis registry and scored study as tables bucketed by patient, for reuse in downstream joins."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.clinical.comorbidity import (
    collect_other_diagnoses,
    outcome_counts,
    patient_outcomes,
    compute_risk_ratios,
)
from wardline.clinical.diagnoses import ADULT_AGE, PTSD_CODES, EligibilityRule
from wardline.clinical.study import with_outcomes
from wardline.scratch import materialize
from wardline.session import run_concurrently, get_shuffle_partitions
from wardline.sources.buckets import BucketedTable, join_bucketed_parts, write_buckets
from wardline.sources.store import Store
from wardline.sources.tables import read_table

PATIENT_TABLES = ("diagnoses", "study")
TABLE_PREFIX = "patient_"


def study_comorbidity_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    diagnoses: str | None = None,
    study: str | None = None,
    store: str | None = None,
    reload: bool = True,
    buckets: int | None = None,
    table_prefix: str = TABLE_PREFIX,
    codes: Sequence[str] = PTSD_CODES,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """Bucket the registry and scored study by patient, and compare outcomes with and without each comorbidity.

    Both tables are written to ``store`` in one commit, superseding earlier runs, and registered in the catalog as
    ``patient_diagnoses`` and ``patient_study``. If ``reload`` is false, stored tables are reused and no input is read.
    """
    table_store = Store(spark, store)
    if reload:
        registry = read_table(spark, data_dir, "diagnoses", diagnoses)
        write_patient_tables(
            table_store,
            registry,
            read_table(spark, data_dir, "study_cohort", study),
            buckets,
        )
    registry_table, study_table = register_patient_tables(table_store, table_prefix)
    comorbidities = registry_table.reduce_by_key(
        lambda df: collect_other_diagnoses(df, EligibilityRule(codes, min_age))
    )
    participants = join_bucketed_parts(
        comorbidities, study_table.reduce_by_key(patient_outcomes), "patient_id"
    )
    return compute_risk_ratios(materialize(outcome_counts(participants)))


def write_patient_tables(
    store: Store, diagnoses: DataFrame, study: DataFrame, buckets: int | None = None
) -> None:
    """Commit diagnoses and scored study rows as bucketed tables, by default with one bucket per shuffle partition."""
    tables = dict(zip(PATIENT_TABLES, (diagnoses, with_outcomes(study)), strict=True))
    buckets = buckets or get_shuffle_partitions(store.spark)
    with store.commit() as commit:
        write = partial(write_buckets, key="patient_id", buckets=buckets)
        run_concurrently(
            store.spark, lambda name: write(tables[name], commit.path(name)), tables
        )


def register_patient_tables(
    store: Store, table_prefix: str = TABLE_PREFIX
) -> list[BucketedTable]:
    """Register the store's latest registry and study tables in the session catalog and return them."""
    latest_commit = store.newest()
    tables = [
        BucketedTable(store.spark, latest_commit.path(name)) for name in PATIENT_TABLES
    ]
    for name, table in zip(PATIENT_TABLES, tables, strict=True):
        table.attach(table_prefix + name)
    return tables
