-- How often each value of five clinical measures occurs, over all raw rows.

CREATE TEMPORARY VIEW prescriptions AS
SELECT 'rx_first' AS table_name, medication, medication_dose AS dose, medication_dose_unit AS dose_unit,
    medication_duration_value AS duration, medication_duration_unit AS duration_unit
FROM rx_first
UNION ALL
SELECT 'rx_second', medication, medication_dose, medication_dose_unit, medication_duration, duration_unit
FROM rx_second;

CREATE OR REPLACE TABLE exact_values AS
SELECT table_name, measure, measure_value, count(*) AS frequency
FROM (
    SELECT 'height_weight' AS table_name, 'bmi' AS measure, bmi(weight_kg, height_cm) AS measure_value
    FROM height_weight
    UNION ALL
    SELECT 'study_cohort', 'ptsd', ptsd_screen(array(
        ptsd_q1_6mo, ptsd_q2_6mo, ptsd_q3_6mo, ptsd_q4_6mo, ptsd_q5_6mo,
        ptsd_q6_6mo, ptsd_q7_6mo,
        ptsd_q8_6mo, ptsd_q9_6mo, ptsd_q10_6mo, ptsd_q11_6mo, ptsd_q12_6mo, ptsd_q13_6mo, ptsd_q14_6mo,
        ptsd_q15_6mo, ptsd_q16_6mo, ptsd_q17_6mo, ptsd_q18_6mo, ptsd_q19_6mo, ptsd_q20_6mo
    ))
    FROM study_cohort
    UNION ALL
    SELECT table_name, measure, measure_value
    FROM (
        SELECT table_name, dose_mg(dose, dose_unit) AS dose_mg,
            double(duration_days(duration, duration_unit)) AS duration_days, mme(medication, dose, dose_unit) AS mme
        FROM prescriptions
    )
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (dose_mg, duration_days, mme))
)
GROUP BY ALL;

-- Rounding is costly, so it is done once per value rather than once per row.
SELECT table_name, measure, round(measure_value, 6) AS measure_value, sum(frequency) AS frequency
FROM exact_values
GROUP BY ALL;
