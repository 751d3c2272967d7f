"""DuckDB SQL equivalents of the prescription feed jobs with their default parameters."""

_PATIENT_ID_DIGITS = "replace(replace(patient_id, '-', ''), ' ', '')"
_PATIENT_ID_NUMBER = f"CASE WHEN regexp_full_match({_PATIENT_ID_DIGITS}, '[0-9]{{9}}') THEN try_cast({_PATIENT_ID_DIGITS} AS BIGINT) END"
DRUG_NAME_EXPR = """CASE lower(trim(medication, ' '))
    WHEN 'bupernorphine' THEN 'buprenorphine'
    WHEN 'buprenorphine tablet' THEN 'buprenorphine'
    WHEN 'dihydrocodeine-acetaminophin-caff' THEN 'dihydrocodeine'
    WHEN 'tramadol hcl' THEN 'tramadol'
    ELSE lower(trim(medication, ' ')) END"""
MME_FACTOR_EXPR = """CASE drug WHEN 'buprenorphine' THEN 30 WHEN 'butorphanol' THEN 7
    WHEN 'dihydrocodeine' THEN 0.25 WHEN 'tramadol' THEN 0.1 END::DOUBLE"""

CLEAN_RX_CTE = f"""
stacked(feed, patient_id, visit_date, medication, dose, dose_unit, duration, duration_unit, deceased) AS (
    SELECT 'first', patient_id, visit_date, medication, medication_dose, medication_dose_unit,
        medication_duration_value, medication_duration_unit, deceased
    FROM (SELECT DISTINCT * FROM rx_first)
    UNION ALL
    SELECT 'second', {_PATIENT_ID_NUMBER}, visit_date, medication, medication_dose, medication_dose_unit,
        medication_duration, duration_unit, NULL
    FROM (SELECT DISTINCT * FROM rx_second)
),
converted AS (
    SELECT feed, patient_id, visit_date, {DRUG_NAME_EXPR} AS drug,
        CASE WHEN isfinite(dose) THEN dose / CASE dose_unit WHEN 'mg' THEN 1 WHEN 'mcg' THEN 1000 END END
            AS dose_mg,
        duration::BIGINT * CASE duration_unit WHEN 'Day' THEN 1 WHEN 'Week' THEN 7 WHEN 'Month' THEN 30 END
            AS duration_days,
        deceased
    FROM stacked WHERE patient_id IS NOT NULL
),
clean AS (
    SELECT * EXCLUDE (factor), (factor IS NOT NULL)::INTEGER AS opioid,
        if(factor IS NULL, 0, dose_mg * factor) AS mme
    FROM (SELECT *, {MME_FACTOR_EXPR} AS factor FROM converted)
)"""

_DRUG_NAMES_CTE = f"""
names AS (
    SELECT 'first' AS feed, medication, {DRUG_NAME_EXPR} AS drug FROM rx_first
    UNION ALL SELECT 'second', medication, {DRUG_NAME_EXPR} FROM rx_second
)"""

RX_CLEAN_FEEDS = f"""
WITH {CLEAN_RX_CTE}
SELECT feed, patient_id, visit_date, drug, dose_mg, duration_days, opioid, round(mme, 6) AS mme FROM clean
"""

RX_COMPLETENESS_CHECK = f"""
WITH stacked(feed, id, id_number, visit_date, medication, dose, dose_unit, duration, duration_unit) AS (
    SELECT 'first', patient_id::VARCHAR, patient_id, visit_date, medication, medication_dose,
        medication_dose_unit, medication_duration_value, medication_duration_unit
    FROM rx_first
    UNION ALL
    SELECT 'second', patient_id, {_PATIENT_ID_NUMBER}, visit_date, medication, medication_dose,
        medication_dose_unit, medication_duration, duration_unit
    FROM rx_second
),
fields AS (
    SELECT unnest(['first', 'second']) AS feed,
        ['patient_id', 'visit_date', 'medication', 'dose', 'dose_unit', 'duration', 'duration_unit'] AS names
),
cells AS (
    SELECT feed, unnest(names) AS field,
        unnest([id, visit_date::VARCHAR, medication, if(isnan(dose), NULL, dose)::VARCHAR, dose_unit,
            duration::VARCHAR, duration_unit]) AS shown,
        unnest([id_number IS NOT NULL, true, true, isfinite(dose) AND dose > 0, dose_unit IN ('mg', 'mcg'),
            duration > 0, duration_unit IN ('Day', 'Week', 'Month')]) AS usable
    FROM stacked JOIN fields USING (feed)
),
judged AS (SELECT *, coalesce(trim(shown, ' ') IN ('', 'None'), true) AS missing FROM cells)
SELECT feed, field, count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (NOT missing AND NOT usable) AS invalid_rows,
    count(*) FILTER (NOT missing AND usable) AS valid_rows
FROM (SELECT feed, unnest(names) AS field FROM fields) LEFT JOIN judged USING (feed, field)
GROUP BY feed, field
"""

DRUG_RECODE_AUDIT = f"""
WITH {_DRUG_NAMES_CTE}
SELECT feed, medication AS raw_name, drug AS clean_name, row_count,
    coalesce({MME_FACTOR_EXPR}, 0) AS dictionary_factor,
    CASE WHEN medication ILIKE '%buprenorphine%' OR medication ILIKE '%bupernorphine%' THEN 30
         WHEN medication ILIKE '%butorphanol%' THEN 7
         WHEN medication ILIKE '%dihydrocodeine%' THEN 0.25
         WHEN medication ILIKE '%tramadol%' THEN 0.1 ELSE 0 END::DOUBLE AS pattern_factor,
    dictionary_factor = pattern_factor AS factors_agree
FROM (SELECT *, count(*) AS row_count FROM names WHERE medication IS NOT NULL GROUP BY ALL)
"""

DRUG_VOCABULARY_COMPARE = f"""
WITH {_DRUG_NAMES_CTE},
vocabulary AS (
    SELECT drug, bool_or(feed = 'first') AS in_first, bool_or(feed = 'second') AS in_second
    FROM names WHERE drug <> '' GROUP BY drug
)
SELECT *, (
    SELECT CASE WHEN bool_and(in_first AND in_second) THEN 'equal'
                WHEN count(*) FILTER (in_second) > count(*) FILTER (in_first) THEN 'more'
                WHEN count(*) FILTER (in_second) < count(*) FILTER (in_first) THEN 'fewer'
                ELSE 'different' END
    FROM vocabulary
) AS verdict
FROM vocabulary
"""

RX_SIDE_BY_SIDE = f"""
SELECT a.patient_id AS first_id, a.visit_date AS first_date, a.medication AS first_medication,
    b.patient_id AS second_id, b.visit_date AS second_date, b.medication AS second_medication,
    if(a.patient_id = b.id_number, 1, 0) AS dual_enrollment
FROM rx_first a FULL JOIN (SELECT *, {_PATIENT_ID_NUMBER} AS id_number FROM rx_second) b ON a.patient_id = b.id_number
"""

RX_SUPPLY_EXPORT = """
WITH dated AS (
    SELECT DISTINCT *, lpad(patient_id::VARCHAR, 9, '0') AS digits,
        medication_duration_value::BIGINT
            * CASE medication_duration_unit WHEN 'Day' THEN 1 WHEN 'Week' THEN 7 WHEN 'Month' THEN 30 END
            AS supply
    FROM rx_first WHERE visit_date IS NOT NULL AND patient_id BETWEEN 0 AND 999999999
)
SELECT digits[1:3] || '-' || digits[4:5] || '-' || digits[6:9] AS patient_ref, medication,
    visit_date::VARCHAR AS first_day,
    CASE WHEN supply > 0 AND supply - 1 <= DATE '9999-12-31' - visit_date
         THEN (visit_date + (supply - 1)::INTEGER)::VARCHAR END AS last_day,
    (visit_date - (
        SELECT max(earlier.visit_date) FROM dated earlier
        WHERE earlier.patient_id = dated.patient_id AND earlier.visit_date < dated.visit_date
    ))::INTEGER AS days_since_previous
FROM dated
"""
