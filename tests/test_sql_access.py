"""Tests for clinical measures registered as SQL functions and for persisting SQL script results."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.made_files import write_files
from tests.support import assert_same_rows, get_physical_plan, write_tables
from wardline.functions.drugs import DrugRules
from wardline.functions.identifiers import normalize_id
from wardline.plans.scripts import clinical_sql_script
from wardline.session import clone_session
from wardline.sources.store import Store
from wardline.sql.measures import register_measures
from wardline.sql.scripts import register_tables, split_statements


def answers(*endorsed):
    return f"array({', '.join('2' if item in endorsed else ['1', 'NULL'][item % 2] for item in range(1, 21))})"


def test_sql_measures_match_hand_computed_values(spark):
    cases = {
        "bmi(81, 180)": 25.0,
        "bmi(29.996, 100)": 30.0,
        "bmi(34.995, 100)": 34.99,
        "bmi(70, 0)": None,
        "bmi(double('NaN'), 170)": None,
        f"ptsd_screen({answers(5, 6, 14, 15)})": 1,
        f"ptsd_screen({answers(1, 5, 8, 20)})": 0,
        f"ptsd_screen_published({answers(5, 6, 14, 15)})": 0,
        f"ptsd_screen_published({answers(1, 7, 8, 14, 15, 20)})": 1,
        "dose_mg(250, 'mcg')": 0.25,
        "dose_mg(5, 'MG')": None,
        "duration_days(2, 'Month')": 60,
        "duration_days(2147483647, 'Week')": 15_032_385_529,
        "mme(' Tramadol HCL ', 600, 'mg')": 60.0,
        "mme('BUPERNORPHINE', 4000, 'mcg')": 120.0,
        "mme('butorphanol', 1, 'g')": None,
        "mme('aspirin', NULL, 'mg')": 0.0,
        "mme(NULL, 1, 'mg')": 0.0,
        "is_opioid(NULL)": False,
        "patient_number('000-12-3456')": 123_456,
    }
    register_measures(session := clone_session(spark))
    assert (
        dict(zip(cases, session.sql(f"SELECT {', '.join(cases)}").first(), strict=True))
        == cases
    )


def test_sql_functions_match_column_functions_with_custom_drug_rules(
    spark, awkward_data
):
    rules = DrugRules(
        {"aspirin": "it's \\ odd"},
        {"it's \\ odd": 1e-7, "tramadol": 2},
        keep_unknown_units=True,
    )
    register_measures(session := clone_session(spark), rules)
    register_tables(session, awkward_data, names=["rx_second"])
    sql_df = session.sql(
        "SELECT patient_number(patient_id), drug_name(medication), is_opioid(medication), "
        "dose_mg(medication_dose, medication_dose_unit), duration_days(medication_duration, duration_unit) "
        "FROM rx_second"
    )
    feed_df = session.table("rx_second")
    drug = rules.clean_name(F.col("medication"))
    dose = rules.milligrams(feed_df.medication_dose, feed_df.medication_dose_unit)
    days = rules.days(feed_df.medication_duration, feed_df.duration_unit)
    is_opioid = rules.factor(drug).isNotNull()
    assert_same_rows(
        sql_df,
        feed_df.select(normalize_id(feed_df.patient_id), drug, is_opioid, dose, days),
    )
    assert "Python" not in get_physical_plan(sql_df)


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    parts = [
        "SELECT ';', \"a;\\\";\", `b;` -- it's; no end\nFROM t",
        "SELECT /*+ hint; */ r'\\'",
        "SELECT 'it''s;'",
    ]
    assert (
        split_statements(
            "-- opening; remark\n" + " ;\n;".join(parts) + "; /* closing; */ "
        )
        == parts
    )


def test_created_table_is_visible_to_later_statements_and_replaced_on_rerun(
    spark, tmp_path
):
    script = """
        CREATE TABLE heavy AS SELECT * FROM height_weight;
        create or replace table Heavy as
        SELECT patient_id FROM heavy WHERE bmi(weight_kg, height_cm) >= :cutoff;
        SELECT count(*) FROM heavy;
        SELECT ward FROM heavy JOIN wards USING (patient_id)"""
    # Synthetic test data.
    wards_csv = "Patient ID,Ward\n1,A\n2,B"
    write_files(
        tmp_path,
        {
            "good.sql": script,
            "bad.sql": f"{script}; SELECT typo",
            "wards.csv": wards_csv,
        },
    )
    rows = [
        {"patient_id": i, "height_cm": 100.0, "weight_kg": 25.0 + 5 * i}
        for i in range(3)
    ]
    data_dir = write_tables(tmp_path, height_weight=rows)
    store = Store(spark, tmp_path / "out")

    def run_script(filename, cutoff):
        options = {
            "tables": {"wards": f"{tmp_path}/wards.csv"},
            "parameters": {"cutoff": cutoff},
            "output": store.path,
        }
        return clinical_sql_script(
            spark, data_dir, script=f"{tmp_path}/{filename}", **options
        )

    assert_same_rows(run_script("good.sql", 30), [("A",), ("B",)])
    assert_same_rows(run_script("good.sql", 35), [("B",)])
    with pytest.raises(AnalysisException, match="in statement 5"):
        run_script("bad.sql", 0)
    assert store.latest("heavy").collect() == [(2,)] and store.latest(
        "result_3"
    ).collect() == [(1,)]
    assert not spark.catalog.tableExists("heavy") and not spark.catalog.functionExists(
        "bmi"
    )
