"""DuckDB SQL equivalents of the registry jobs with their default parameters."""

_IS_PTSD = "icd_code IN ('309.81', 'F43.10', 'F43.11', 'F43.12')"
_QUALIFYING_CTE = f"qualifying AS (FROM diagnoses WHERE age >= 18 AND {_IS_PTSD})"

PTSD_ELIGIBLE_PATIENTS = f"""
WITH {_QUALIFYING_CTE}
SELECT patient_id, count(*) AS qualifying_rows, min(age) AS youngest_age,
    string_agg(DISTINCT icd_code, ',' ORDER BY icd_code) AS codes
FROM qualifying GROUP BY patient_id
"""

PTSD_STUDY_ATTRITION = f"""
WITH {_QUALIFYING_CTE}
SELECT
    (SELECT count(*) FROM diagnoses) AS diagnosis_rows,
    (SELECT count(DISTINCT patient_id) FROM diagnoses) AS registry_patients,
    (SELECT count(*) FROM qualifying) AS qualifying_rows,
    (SELECT count(DISTINCT patient_id) FROM qualifying) AS eligible_patients,
    (SELECT count(DISTINCT patient_id) FROM qualifying SEMI JOIN study_cohort USING (patient_id))
        AS followed_patients,
    (SELECT count(DISTINCT patient_id) FROM qualifying ANTI JOIN study_cohort USING (patient_id))
        AS lost_patients,
    (SELECT count(*) FROM study_cohort) AS study_rows,
    (SELECT count(*) FROM study_cohort ANTI JOIN qualifying USING (patient_id)) AS unmatched_study_rows
"""

REPEAT_DIAGNOSIS_ROWS = f"""
SELECT row_no, patient_id, icd_code, age FROM diagnoses WHERE {_IS_PTSD}
QUALIFY count(*) OVER (PARTITION BY patient_id) > 1 AND age >= 18
"""

DIAGNOSIS_PATTERN_AUDIT = f"""
WITH {_QUALIFYING_CTE}
SELECT icd_code, {_IS_PTSD} AS is_exact, count(*) AS row_count, count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) FILTER (patient_id NOT IN (SELECT patient_id FROM qualifying)) AS extra_patients
FROM diagnoses WHERE age >= 18 AND regexp_matches(icd_code, '309.81|F43.10|F43.11|F43.12')
GROUP BY icd_code
"""

DIAGNOSIS_CODE_SEARCH = """
WITH searched AS (SELECT unnest(['traumatic stress', 'mental']) AS keyword, * FROM icd_codes)
SELECT keyword, code_system, icd_code, lower(coalesce(long_description, short_description)) AS description,
    count(row_no) AS diagnosis_rows, count(DISTINCT patient_id) AS patients
FROM searched LEFT JOIN diagnoses USING (icd_code)
WHERE contains(lower(long_description), keyword) OR contains(lower(short_description), keyword)
GROUP BY 1, 2, 3, 4
"""
