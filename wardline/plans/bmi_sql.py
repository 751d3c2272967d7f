"""DuckDB SQL reference queries for the clinic jobs with their default parameters."""

MEASURED = """
measured AS (
    SELECT DISTINCT *,
        CASE WHEN isfinite(weight_kg) AND isfinite(height_cm) AND weight_kg > 0 AND height_cm > 0
             THEN round_even(weight_kg / pow(height_cm / 100, 2) * 100, 0) / 100 END AS bmi
    FROM height_weight
)"""

CONTACT_LISTS = f"""{MEASURED},
cohorts(cohort, min_bmi, min_age) AS (
    VALUES ('Criteria_1', 30, NULL), ('Criteria_2', 35, NULL), ('Criteria_3', 30, 60), ('Criteria_4', 35, 60)
),
lists AS (
    SELECT DISTINCT snapshot_no, cohort, patient_id, phone_no, address
    FROM measured
    JOIN contacts USING (patient_id, snapshot_no)
    JOIN cohorts ON bmi >= min_bmi AND (min_age IS NULL OR age >= min_age)
)"""

BMI_COHORT_CONTACTS = f"""
WITH {CONTACT_LISTS}
SELECT cohort, patient_id, phone_no, address FROM lists WHERE snapshot_no = 1
"""

BMI_COHORT_REFRESH = f"""
WITH {CONTACT_LISTS},
membership AS (
    SELECT cohort, patient_id, bool_or(snapshot_no = 1) AS was_in, bool_or(snapshot_no = 2) AS is_in
    FROM lists GROUP BY ALL
)
SELECT cohort,
    count(*) FILTER (was_in) AS previous_members,
    count(*) FILTER (is_in) AS members,
    count(*) FILTER (is_in AND NOT was_in) AS new_members,
    count(*) FILTER (was_in AND NOT is_in) AS dropped_members
FROM cohorts LEFT JOIN membership USING (cohort)
GROUP BY cohort
"""

BMI_SORTED_REGISTER = f"""
WITH {MEASURED}
SELECT patient_id, age, bmi, row_number() OVER (ORDER BY bmi NULLS LAST, patient_id) AS sort_position
FROM measured WHERE snapshot_no = 2
"""

HIGHEST_BMI_PATIENTS = f"""
WITH {MEASURED}
SELECT patient_id, (row_number() OVER (ORDER BY bmi DESC, patient_id))::INTEGER AS rank_no,
    bmi, age, height_cm, weight_kg
FROM measured WHERE snapshot_no = 2 AND bmi IS NOT NULL
QUALIFY rank_no <= 100
"""

SNAPSHOT_RECONCILE_BY_KEY = """
WITH sheet AS (
    SELECT DISTINCT patient_id, snapshot_no, age,
        if(isnan(height_cm), NULL, height_cm) AS height_cm, if(isnan(weight_kg), NULL, weight_kg) AS weight_kg
    FROM height_weight
),
compared AS (
    SELECT patient_id,
        CASE WHEN o.snapshot_no IS NULL THEN 'added'
             WHEN n.snapshot_no IS NULL THEN 'removed' ELSE 'changed' END AS status,
        concat_ws(',',
            CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
            CASE WHEN o.height_cm IS DISTINCT FROM n.height_cm THEN 'height_cm' END,
            CASE WHEN o.weight_kg IS DISTINCT FROM n.weight_kg THEN 'weight_kg' END) AS changed_columns,
        o.age AS age_old, n.age AS age_new,
        o.height_cm AS height_cm_old, n.height_cm AS height_cm_new,
        o.weight_kg AS weight_kg_old, n.weight_kg AS weight_kg_new
    FROM (FROM sheet WHERE snapshot_no = 1) o FULL JOIN (FROM sheet WHERE snapshot_no = 2) n USING (patient_id)
)
SELECT * REPLACE (CASE WHEN status = 'changed' THEN changed_columns END AS changed_columns)
FROM compared WHERE status <> 'changed' OR changed_columns <> ''
"""

CONTACT_SNAPSHOTS_EQUAL = """
SELECT patient_id, phone_no, address,
    count(*) FILTER (snapshot_no = 1) AS old_count, count(*) FILTER (snapshot_no = 2) AS new_count
FROM contacts GROUP BY ALL HAVING old_count <> new_count
"""
