"""DuckDB SQL equivalents of the descriptive study jobs, using their default parameters."""

_ITEM_COLUMNS = ", ".join(f"ptsd_q{item}_6mo" for item in range(1, 21))
_FINITE_COVARIATES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in (
        "age",
        "time_first_diagnosis_months",
        "alc_abuse",
        "beck_anxiety_bl",
        "social_support",
    )
)

SCORED_CTE = f"""
scored AS (
    SELECT uid, patient_id, income_cat, ptsd_rx, {_FINITE_COVARIATES},
        coalesce(list_max(items[1:5]) >= 2 AND list_max(items[6:7]) >= 2
            AND list_max(items[8:14]) >= 2 AND list_max(items[15:20]) >= 2, false)::INTEGER AS ptsd,
        coalesce(isfinite(phq_q9_6mo) AND phq_q9_6mo >= 1, false)::INTEGER AS srb
    FROM (SELECT *, [{_ITEM_COLUMNS}] AS items FROM study_cohort)
)"""

_VARIABLE_NAMES_EXPR = "unnest(['age', 'social_support', 'time_first_diagnosis_months', 'beck_anxiety_bl']) AS variable"
_UNPIVOTED_CTE = f"""{SCORED_CTE},
long AS (
    SELECT ptsd, srb, {_VARIABLE_NAMES_EXPR},
        unnest([age, social_support, time_first_diagnosis_months, beck_anxiety_bl]) AS v
    FROM scored
)"""

PTSD_ANALYTIC_TABLE = f"""
WITH {SCORED_CTE}
SELECT uid, ptsd, srb,
    if(ptsd = 1, 'PTSD', 'No PTSD') || ', ' || if(srb = 1, 'SRB', 'No SRB') AS outcome_group,
    age, time_first_diagnosis_months, alc_abuse, beck_anxiety_bl, social_support,
    if(income_cat = '<125% FPL', 1, 0) AS income_under_125,
    if(income_cat = '125%-200% FPL', 1, 0) AS income_125_200,
    if(income_cat = '200%-400% FPL', 1, 0) AS income_200_400,
    if(income_cat = '400%+ FPL', 1, 0) AS income_400_plus,
    if(ptsd_rx = 'clonazepam', 1, 0) AS rx_clonazepam,
    if(ptsd_rx = 'midazolam', 1, 0) AS rx_midazolam,
    if(ptsd_rx = 'nefazodone', 1, 0) AS rx_nefazodone,
    if(ptsd_rx = 'paroxetine', 1, 0) AS rx_paroxetine,
    if(ptsd_rx = 'phenelzine', 1, 0) AS rx_phenelzine,
    if(ptsd_rx = 'sertraline', 1, 0) AS rx_sertraline
FROM scored
"""

QUESTIONNAIRE_SCORES = f"""
WITH counted AS (
    SELECT uid, list_count(items)::INTEGER AS answered, coalesce(list_sum(items), 0)::BIGINT AS total_score,
        CASE WHEN list_count(items) = 20 THEN list_sum(items) END::BIGINT AS complete_score,
        list_max(items) AS highest_item,
        len([item FOR item IN items[1:5] IF item >= 2])::INTEGER AS endorsed_b,
        len([item FOR item IN items[6:7] IF item >= 2])::INTEGER AS endorsed_c,
        len([item FOR item IN items[8:14] IF item >= 2])::INTEGER AS endorsed_d,
        len([item FOR item IN items[15:20] IF item >= 2])::INTEGER AS endorsed_e
    FROM (SELECT uid, [{_ITEM_COLUMNS}] AS items FROM study_cohort)
)
SELECT *, (least(endorsed_b, endorsed_c, endorsed_d, endorsed_e) >= 1)::INTEGER AS screen,
    (least(endorsed_b, endorsed_c) >= 1 AND least(endorsed_d, endorsed_e) >= 2)::INTEGER AS screen_strict
FROM counted
"""

STUDY_CLIP_RANGES = """
WITH scales AS (
    SELECT uid, if(isnan(social_support), NULL, social_support) AS s,
        if(isnan(beck_anxiety_bl), NULL, beck_anxiety_bl) AS b, if(isnan(phq_q9_6mo), NULL, phq_q9_6mo) AS p
    FROM study_cohort
)
SELECT uid,
    CASE WHEN s < 0 THEN 0 WHEN s > 84 THEN 84 ELSE s END AS social_support,
    CASE WHEN b < 0 THEN 0 WHEN b > 63 THEN 63 ELSE b END AS beck_anxiety_bl,
    CASE WHEN p < 0 THEN 0 WHEN p > 3 THEN 3 ELSE p END AS phq_q9_6mo,
    if(s < 0 OR s > 84, 1, 0) + if(b < 0 OR b > 63, 1, 0) + if(p < 0 OR p > 3, 1, 0) AS clipped_values
FROM scales
"""

PTSD_NUMERIC_SUMMARY = f"""
WITH {_UNPIVOTED_CTE}
SELECT variable, count(v) AS value_count, round(avg(v)::DECIMAL(38, 12), 2)::DOUBLE AS mean,
    round(stddev_samp(v), 2) AS sd, min(v) AS min_value, max(v) AS max_value,
    regexp_replace(min(v)::VARCHAR, '[.]0$', '') || '-' || regexp_replace(max(v)::VARCHAR, '[.]0$', '')
        AS value_range,
    count(DISTINCT v) AS distinct_values
FROM (SELECT {_VARIABLE_NAMES_EXPR}) LEFT JOIN long USING (variable) GROUP BY variable
"""

STUDY_CATEGORY_COUNTS = f"""
WITH {SCORED_CTE}
SELECT variable, category, count(*) AS frequency
FROM (
    SELECT unnest(['alc_abuse', 'income_cat', 'ptsd_rx']) AS variable,
        unnest([regexp_replace(alc_abuse::VARCHAR, '[.]0$', ''), income_cat, ptsd_rx]) AS category
    FROM scored
)
GROUP BY ALL
"""

STUDY_OUTCOME_COUNTS = f"""
WITH {SCORED_CTE}
SELECT 'income_cat,ptsd,srb' AS tabulation, income_cat, ptsd, srb, count(*) AS frequency
FROM scored GROUP BY income_cat, ptsd, srb
UNION ALL SELECT 'income_cat,ptsd', income_cat, ptsd, NULL, count(*) FROM scored GROUP BY income_cat, ptsd
UNION ALL SELECT 'ptsd,srb', NULL, ptsd, srb, count(*) FROM scored GROUP BY ptsd, srb
UNION ALL SELECT 'ptsd', NULL, ptsd, NULL, count(*) FROM scored GROUP BY ptsd
UNION ALL SELECT 'srb', NULL, NULL, srb, count(*) FROM scored GROUP BY srb
"""

STUDY_GROUPED_STATS = f"""
WITH {_UNPIVOTED_CTE}
SELECT variable, ptsd, srb, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS sd FROM long GROUP BY ALL
"""

STUDY_BOX_STATS = f"""
WITH {_UNPIVOTED_CTE},
boxes AS (
    SELECT variable, ptsd, srb, count(v) AS value_count,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM long WHERE v IS NOT NULL GROUP BY ALL
),
fenced AS (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM long JOIN boxes USING (variable, ptsd, srb)
)
SELECT variable, ptsd, srb, value_count, q1, median, q3, min(v) FILTER (inside) AS whisker_low,
    max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL
"""

STUDY_DENSITY_CURVES = f"""
WITH {_UNPIVOTED_CTE},
settings AS (
    SELECT variable, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(v), -0.2) AS bandwidth
    FROM long GROUP BY variable HAVING low < high
),
grid AS (
    SELECT variable, point_no, low + point_no * (high - low) / 199 AS x, bandwidth
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM settings)
),
curves AS (
    SELECT variable, point_no, x, bandwidth,
        avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS estimate
    FROM grid JOIN long USING (variable) GROUP BY variable, point_no, x, bandwidth
)
SELECT variable, point_no, x, if(estimate < 1e-12, 0, estimate) AS density, bandwidth FROM curves
"""

QUESTIONNAIRE_ITEM_COUNTS = f"""
SELECT item, if(isfinite(v), regexp_replace(v::VARCHAR, '[.]0$', ''), NULL) AS answer, count(*) AS frequency
FROM (
    SELECT unnest(string_split('{_ITEM_COLUMNS}, phq_q9_6mo', ', ')) AS item, unnest([{_ITEM_COLUMNS}, phq_q9_6mo]) AS v
    FROM study_cohort
)
GROUP BY ALL
"""

STUDY_HISTOGRAMS = f"""
WITH {_UNPIVOTED_CTE},
extremes AS (SELECT variable, ptsd, srb, min(v) AS lo, max(v) AS hi FROM long WHERE v IS NOT NULL GROUP BY ALL),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, 10)))::INTEGER AS bin_no FROM extremes)
SELECT variable, ptsd, srb, bin_no,
    lo + bin_no * (hi - lo) / 10 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high,
    count(v) FILTER (lo = hi OR least(9, floor((v - lo) * 10 / nullif(hi - lo, 0))) = bin_no) AS frequency
FROM bins JOIN long USING (variable, ptsd, srb) GROUP BY variable, ptsd, srb, bin_no, lo, hi
"""
