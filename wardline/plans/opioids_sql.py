"""DuckDB reference queries for the opioid jobs with default parameters."""

from wardline.plans.prescriptions_sql import CLEAN_RX_CTE

PATIENTS_CTE = f"""{CLEAN_RX_CTE},
linked AS (
    SELECT patient_id, if(count(DISTINCT feed) = 2, 'dual', min(feed) || '_only') AS enrollment,
        max(opioid) FILTER (feed = 'first') AS opioid_first,
        max(opioid) FILTER (feed = 'second') AS opioid_second,
        round(sum(coalesce(mme, 0)) FILTER (feed = 'first'), 6) AS mme_first,
        round(sum(coalesce(mme, 0)) FILTER (feed = 'second'), 6) AS mme_second,
        round(sum(coalesce(mme, 0)), 6) AS mme_total,
        count(*) AS prescriptions,
        max(deceased) FILTER (deceased IN (0, 1)) AS deceased
    FROM clean GROUP BY patient_id
)"""

_COVERED_DAYS_CTE = f"""{CLEAN_RX_CTE},
covered AS (
    SELECT patient_id, feed, mme,
        visit_date + unnest(range(least(duration_days, DATE '9999-12-31' - visit_date + 1)))::INTEGER AS on_day
    FROM clean WHERE opioid = 1 AND visit_date IS NOT NULL AND duration_days > 0
)"""

DUAL_ENROLLMENT_LINK = f"""
WITH {PATIENTS_CTE}
SELECT * EXCLUDE (prescriptions, deceased) FROM linked
"""

DUAL_ENROLLMENT_OPIOID_RATES = f"""
WITH {PATIENTS_CTE},
duals AS (FROM linked WHERE enrollment = 'dual'),
counted(measure, numerator, denominator) AS (
    SELECT 'first_only', count(*) FILTER (enrollment = 'first_only'), count(*) FROM linked
    UNION ALL SELECT 'second_only', count(*) FILTER (enrollment = 'second_only'), count(*) FROM linked
    UNION ALL SELECT 'dual', count(*) FILTER (enrollment = 'dual'), count(*) FROM linked
    UNION ALL SELECT 'first_only_opioid', count(*) FILTER (opioid_first = 1), count(*)
        FROM linked WHERE enrollment = 'first_only'
    UNION ALL SELECT 'dual_second_opioid', count(*) FILTER (opioid_second = 1), count(*) FROM duals
    UNION ALL SELECT 'dual_either_opioid', count(*) FILTER (opioid_first + opioid_second > 0), count(*) FROM duals
    UNION ALL SELECT 'dual_both_opioid', count(*) FILTER (opioid_first + opioid_second = 2), count(*) FROM duals
)
SELECT *, round(10000 * numerator / nullif(denominator, 0)) / 100 AS "percent" FROM counted
"""

OPIOID_SHARE_BY_ENROLLMENT = f"""
WITH {PATIENTS_CTE},
counted AS (
    SELECT enrollment, greatest(opioid_first, opioid_second) AS any_opioid, count(*) AS patients,
        sum(count(*)) OVER (PARTITION BY enrollment) AS everyone
    FROM linked GROUP BY 1, 2
)
SELECT enrollment, any_opioid, patients, patients / everyone AS share,
    printf('%d (%.2f%%)', patients, round(10000 * patients / everyone) / 100) AS label
FROM counted
"""

OPIOID_FREQUENCY_BY_FEED = f"""
WITH {CLEAN_RX_CTE},
cells AS (
    SELECT feed, unnest(['buprenorphine', 'butorphanol', 'dihydrocodeine', 'tramadol']) AS drug
    FROM (SELECT unnest(['first', 'second']) AS feed)
)
SELECT feed, drug, count(patient_id) AS prescriptions, count(DISTINCT patient_id) AS patients
FROM cells LEFT JOIN clean USING (feed, drug) GROUP BY feed, drug
"""

SAME_OPIOID_BOTH_FEEDS = f"""
WITH {CLEAN_RX_CTE},
counted AS (
    SELECT patient_id, drug, count(*) FILTER (feed = 'first') AS first_prescriptions,
        count(*) FILTER (feed = 'second') AS second_prescriptions
    FROM clean WHERE opioid = 1 GROUP BY ALL
),
gaps AS (
    SELECT patient_id, drug, min(abs(a.visit_date - b.visit_date))::INTEGER AS closest_days
    FROM clean a JOIN clean b USING (patient_id, drug)
    WHERE a.feed = 'first' AND b.feed = 'second' GROUP BY ALL
)
SELECT * FROM counted JOIN gaps USING (patient_id, drug)
"""

OPIOID_OVERLAP_DAYS = f"""
WITH {_COVERED_DAYS_CTE}
SELECT patient_id, count(*) AS overlap_days, min(on_day) AS first_day, max(on_day) AS last_day,
    count(*) >= 30 AS at_least_30
FROM (SELECT patient_id, on_day FROM covered GROUP BY ALL HAVING count(DISTINCT feed) = 2)
GROUP BY patient_id
"""

HIGH_DOSE_PATIENTS = f"""
WITH {PATIENTS_CTE}
SELECT patient_id, coalesce(mme_first, 0) AS mme_first, coalesce(mme_second, 0) AS mme_second, mme_total,
    CASE WHEN mme_first >= 120 AND mme_second >= 120 THEN 'both' WHEN mme_first >= 120 THEN 'first'
         WHEN mme_second >= 120 THEN 'second' ELSE 'total_only' END AS reached_in
FROM linked WHERE greatest(mme_first, mme_second, mme_total) >= 120
"""

HIGH_DOSE_EPISODES = f"""
WITH {_COVERED_DAYS_CTE},
high_days AS (
    SELECT patient_id, on_day, round(sum(mme), 6) AS day_load,
        on_day - (row_number() OVER (PARTITION BY patient_id ORDER BY on_day))::INTEGER AS episode
    FROM covered WHERE mme > 0 GROUP BY patient_id, on_day HAVING day_load >= 120
)
SELECT patient_id, min(on_day) AS first_day, max(on_day) AS last_day, count(*)::INTEGER AS day_count,
    max(day_load) AS peak_mme
FROM high_days GROUP BY patient_id, episode
"""

MME_HISTOGRAM = f"""
WITH {PATIENTS_CTE},
loads(series, v) AS (
    SELECT 'first_only', mme_first FROM linked WHERE enrollment = 'first_only'
    UNION ALL SELECT 'second', mme_second FROM linked WHERE enrollment <> 'first_only'
    UNION ALL SELECT 'dual_total', mme_total FROM linked WHERE enrollment = 'dual'
),
extremes AS (SELECT series, min(v) AS lo, max(v) AS hi FROM loads GROUP BY series),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, 10)))::INTEGER AS bin_no FROM extremes)
SELECT series, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high,
    count(*) FILTER (lo = hi OR least(9, floor((v - lo) * 10 / nullif(hi - lo, 0))) = bin_no) AS patients
FROM bins JOIN loads USING (series) GROUP BY series, bin_no, lo, hi
"""

MME_DENSITY_TAIL = f"""
WITH {PATIENTS_CTE},
loads AS (
    SELECT unnest(['first', 'second', 'total']) AS series,
        unnest([coalesce(mme_first, 0), coalesce(mme_second, 0), mme_total]) AS v
    FROM linked
),
settings AS (
    SELECT series, min(v) AS lo, max(v) AS hi, 0.25 * stddev_samp(v) AS h FROM loads GROUP BY series HAVING lo < hi
),
curves AS (SELECT *, unnest(['full', 'tail']) AS curve, unnest([lo, 120]) AS origin FROM settings),
grid AS (
    SELECT series, curve, point_no, origin + point_no * (hi - origin) / 199 AS x, h
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM curves WHERE origin <= hi)
),
estimates AS (
    SELECT series, curve, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS estimate
    FROM grid JOIN loads USING (series) GROUP BY series, curve, point_no, x, h
)
SELECT series, curve, point_no, x, if(estimate < 1e-12, 0, estimate) AS density FROM estimates
"""

HIGH_DOSE_RATES = f"""
WITH {PATIENTS_CTE},
groups AS (
    SELECT unnest(['first_only', 'second_only', 'dual', 'dual_total_only']) AS measure,
        unnest(['first_only', 'second_only', 'dual', 'dual']) AS enrollment
)
SELECT measure,
    count(*) FILTER (mme_total >= 120 AND (measure = enrollment OR mme_first < 120 AND mme_second < 120)) AS numerator,
    count(patient_id) AS denominator, round(10000 * numerator / nullif(denominator, 0)) / 100 AS "percent"
FROM groups LEFT JOIN linked USING (enrollment) GROUP BY measure
"""

OPIOID_REVIEW_LIST = f"""
SELECT patient_id, coalesce(sum(day_count), 0)::BIGINT AS high_dose_days, max(peak_mme) AS peak_mme,
    coalesce(max(overlap_days), 0) AS overlap_days, count(drug) AS shared_opioids
FROM (
    ({HIGH_DOSE_EPISODES}) UNION ALL BY NAME ({OPIOID_OVERLAP_DAYS}) UNION ALL BY NAME ({SAME_OPIOID_BOTH_FEEDS})
)
GROUP BY patient_id
"""

OPIOID_MORTALITY_RATES = f"""
WITH {PATIENTS_CTE}
SELECT if(enrollment = 'dual', 1, 0) AS dual, if(opioid_first + opioid_second = 2, 1, 0) AS opioid_both,
    if(mme_total >= 120, 1, 0) AS high_dose, count(*) AS patients, count(*) FILTER (deceased = 1) AS deaths,
    round(10000 * deaths / patients) / 100 AS "percent"
FROM linked WHERE deceased IS NOT NULL GROUP BY 1, 2, 3
"""
