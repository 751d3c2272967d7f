"""DuckDB SQL equivalent of the example script, with the measure functions inlined."""

from wardline.plans.bmi_sql import MEASURED
from wardline.plans.prescriptions_sql import DRUG_NAME_EXPR, MME_FACTOR_EXPR
from wardline.plans.study_sql import SCORED_CTE

CLINICAL_SQL_SCRIPT = f"""
WITH {MEASURED.replace("DISTINCT", "ALL")}, {SCORED_CTE},
feeds(table_name, medication, dose, dose_unit, duration, duration_unit) AS (
    SELECT 'rx_first', medication, medication_dose, medication_dose_unit, medication_duration_value,
        medication_duration_unit
    FROM rx_first
    UNION ALL
    SELECT 'rx_second', medication, medication_dose, medication_dose_unit, medication_duration, duration_unit
    FROM rx_second
),
converted AS (
    SELECT table_name, {DRUG_NAME_EXPR} AS drug, {MME_FACTOR_EXPR} AS factor,
        if(isfinite(dose), dose / CASE dose_unit WHEN 'mg' THEN 1 WHEN 'mcg' THEN 1000 END, NULL) AS mg,
        duration::DOUBLE * CASE duration_unit WHEN 'Day' THEN 1 WHEN 'Week' THEN 7 WHEN 'Month' THEN 30 END AS days
    FROM feeds
),
measures(table_name, measure, exact) AS (
    SELECT 'height_weight', 'bmi', bmi FROM measured
    UNION ALL SELECT 'study_cohort', 'ptsd', ptsd FROM scored
    UNION ALL
    SELECT table_name, unnest(['dose_mg', 'duration_days', 'mme']), unnest([mg, days, if(factor > 0, mg * factor, 0)])
    FROM converted
)
SELECT table_name, measure, round(exact, 6) + 0 AS measure_value, count(*) AS frequency FROM measures GROUP BY ALL
"""
