"""DuckDB reference queries for the expected output of the opioid streams after processing both feeds in full."""

from wardline.plans.opioids_sql import PATIENTS_CTE
from wardline.plans.prescriptions_sql import CLEAN_RX_CTE

STREAM_PATIENT_OPIOID_LOAD = f"""
WITH {PATIENTS_CTE}
SELECT patient_id, prescriptions, enrollment = 'dual' AS dual, mme_total, mme_total >= 120 AS high_dose
FROM linked
"""

STREAM_DUAL_OPIOID_ALERTS = f"""
WITH {CLEAN_RX_CTE}
SELECT DISTINCT patient_id, a.visit_date AS first_date, a.drug AS first_drug,
    b.visit_date AS second_date, b.drug AS second_drug, a.drug = b.drug AS same_drug
FROM clean a JOIN clean b USING (patient_id, opioid)
WHERE opioid = 1 AND a.feed = 'first' AND b.feed = 'second' AND abs(a.visit_date - b.visit_date) <= 30
"""
