"""Job that runs a user-supplied SQL script."""

from collections.abc import Mapping
from importlib import resources
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from wardline.filesystem import StoragePath
from wardline.functions.drugs import MME_FACTORS, SPELLING_CORRECTIONS, DrugRules
from wardline.plans.patients import register_patient_tables
from wardline.scratch import discarding_intermediates
from wardline.session import clone_session
from wardline.sources.store import Store
from wardline.sql.measures import register_measures
from wardline.sql.scripts import register_tables, run_script, find_referenced_tables

EXAMPLE_SCRIPT = "measure_frequencies.sql"


@discarding_intermediates()
def clinical_sql_script(
    spark: SparkSession,
    data_dir: str,
    *,
    script: str | None = None,
    tables: Mapping[str, str] = MappingProxyType({}),
    patient_store: str | None = None,
    parameters: Mapping[str, object] = MappingProxyType({}),
    spellings: Mapping[str, str] = SPELLING_CORRECTIONS,
    factors: Mapping[str, float] = MME_FACTORS,
    output: str | None = None,
) -> DataFrame:
    """Run a SQL script with BMI, the PTSD screen, dose, duration and MME registered as SQL functions.

    ``script`` is a file path; the default script tabulates those five measures. The script can query the tables in
    ``data_dir``, additional ``tables`` (a mapping of name to source) and the patient tables in ``patient_store``.
    Writes all results atomically and returns the last one. Views and functions are scoped to the script's session.
    """
    sql_text = (
        StoragePath(spark, script)
        if script
        else resources.files(__package__) / EXAMPLE_SCRIPT
    ).read_text()
    session = clone_session(spark)
    register_tables(session, data_dir, tables, find_referenced_tables(sql_text))
    register_measures(session, DrugRules(spellings, factors))
    if patient_store:
        register_patient_tables(Store(session, patient_store))
    with Store(spark, output).commit() as commit:
        if not (result_names := run_script(session, sql_text, commit, parameters)):
            raise ValueError("the script has no statement that returns rows")
    return spark.read.parquet(commit.path(result_names[-1]))
