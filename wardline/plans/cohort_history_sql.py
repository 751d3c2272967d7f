"""DuckDB SQL reference query for the contact list history after the default runs."""

from wardline.plans.bmi_sql import MEASURED

BMI_COHORT_HISTORY = f"""
WITH {MEASURED},
runs(run_no, snapshot_no, low, high, old) AS (VALUES (1, 1, 30, 35, 60), (2, 2, 30, 35, 60), (3, 2, 27.5, 40, 65)),
listed AS (
    SELECT DISTINCT run_no, 'Criteria_' || number AS cohort, patient_id, phone_no, address
    FROM runs JOIN measured USING (snapshot_no) JOIN contacts USING (patient_id, snapshot_no),
        range(1, 5) cohorts(number)
    WHERE bmi >= if(number IN (1, 3), low, high) AND (number <= 2 OR age >= old)
)
SELECT cohort, patient_id, phone_no, address, min(run_no) AS first_run, max(run_no) AS last_run
FROM (
    SELECT *, run_no - row_number() OVER (PARTITION BY cohort, patient_id, phone_no, address ORDER BY run_no) AS stretch
    FROM listed
)
GROUP BY cohort, patient_id, phone_no, address, stretch
"""
