"""DuckDB reference query for study outcomes with and without each comorbidity."""

from wardline.plans.study_sql import SCORED_CTE

STUDY_COMORBIDITY_OUTCOMES = f"""
WITH {SCORED_CTE},
coded AS (SELECT *, icd_code IN ('309.81', 'F43.10', 'F43.11', 'F43.12') AS is_study_code FROM diagnoses),
participants AS (
    SELECT patient_id, unnest(['ptsd', 'srb']) AS outcome, unnest([max(ptsd), max(srb)]) AS is_case
    FROM scored WHERE patient_id IN (SELECT patient_id FROM coded WHERE is_study_code AND age >= 18) GROUP BY patient_id
),
everyone AS (SELECT outcome, count(*) AS all_patients, sum(is_case)::BIGINT AS all_cases FROM participants GROUP BY 1),
with_code AS (
    SELECT outcome, icd_code, count(*) AS patients, sum(is_case)::BIGINT AS cases
    FROM participants
    JOIN (SELECT DISTINCT patient_id, icd_code FROM coded WHERE NOT is_study_code AND icd_code <> '') USING (patient_id)
    GROUP BY ALL
)
SELECT outcome, icd_code, patients, cases, all_patients - patients AS other_patients, all_cases - cases AS other_cases,
    (cases / patients) / (nullif(other_cases, 0) / other_patients) AS risk_ratio
FROM with_code JOIN everyone USING (outcome)
"""
