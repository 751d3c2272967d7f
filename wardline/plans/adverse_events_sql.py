"""DuckDB SQL reference queries for the adverse-event jobs with their default parameters."""

_INGREDIENT_LIST = r"""list_distinct(
    [lower(trim(part, ' ')) FOR part IN string_split(prod_ai, '\') IF trim(part, ' ') <> '']
)"""

ADVERSE_EVENT_EXTRACT = """
SELECT * FROM drug_reports
WHERE report_period IN ('2019Q4', '2020Q1', '2020Q2', '2020Q3') AND contains(lower(prod_ai), 'phenytoin')
"""

DRUG_REPORT_VERSION_UPSERT = """
SELECT DISTINCT * FROM drug_reports
QUALIFY rank() OVER (PARTITION BY caseid ORDER BY primaryid DESC, report_period DESC) = 1
"""

INGREDIENT_FISCAL_COUNTS = f"""
WITH mentioned AS (
    SELECT caseid, role_cod, unnest({_INGREDIENT_LIST}) AS ingredient,
        try_cast(report_period[1:4] AS INTEGER) AS year_no, try_cast(report_period[6] AS INTEGER) AS quarter_no
    FROM (SELECT DISTINCT * FROM drug_reports)
    WHERE regexp_full_match(report_period, '[0-9]{{4}}Q[1-4]')
)
SELECT ingredient, year_no + quarter_no // 4 AS fiscal_year, quarter_no % 4 + 1 AS fiscal_quarter,
    count(*) AS drug_lines,
    count(DISTINCT caseid) AS cases,
    count(DISTINCT caseid) FILTER (role_cod = 'PS') AS primary_suspect_cases
FROM mentioned GROUP BY 1, 2, 3
"""

INGREDIENT_CO_REPORTS = f"""
WITH mentioned AS (
    SELECT DISTINCT * FROM (SELECT primaryid, unnest({_INGREDIENT_LIST}) AS ingredient FROM drug_reports)
),
targets AS (SELECT DISTINCT primaryid FROM mentioned WHERE contains(ingredient, 'phenytoin')),
counted AS (
    SELECT ingredient, count(*) FILTER (primaryid IN (FROM targets)) AS shared_reports, count(*) AS all_reports
    FROM mentioned WHERE NOT contains(ingredient, 'phenytoin') GROUP BY ingredient
)
SELECT *,
    (shared_reports / (SELECT count(*) FROM targets))
        / (all_reports / (SELECT count(DISTINCT primaryid) FROM drug_reports)) AS lift
FROM counted WHERE shared_reports > 0
"""

INGREDIENT_NAME_MATCHES = f"""
SELECT prod_ai, count(*) AS drug_lines, count(DISTINCT caseid) AS cases, len({_INGREDIENT_LIST}) > 1 AS is_combination
FROM drug_reports WHERE contains(lower(prod_ai), 'phenytoin') GROUP BY prod_ai
"""

ADVERSE_EVENT_WATCHLIST = """
WITH lines AS (FROM drug_reports WHERE regexp_full_match(report_period, '[0-9]{4}Q[1-4]')),
quarters AS (SELECT DISTINCT report_period FROM lines),
terms AS (SELECT unnest(['phenytoin', 'veltramunab', 'n velorate', 'ph', 'y', 'pheny_oin']) AS term),
ranges AS (
    SELECT term, one.report_period AS from_period, other.report_period AS to_period
    FROM terms, quarters one, quarters other WHERE from_period <= to_period
),
matches AS (
    SELECT term AS matched, report_period, prod_ai, caseid, min(report_period) OVER (PARTITION BY term, caseid) AS since
    FROM lines JOIN terms ON contains(lower(prod_ai), term)
)
SELECT term, from_period, to_period, count(matched) AS drug_lines, count(DISTINCT prod_ai) AS product_names,
    count(DISTINCT caseid) AS cases, count(DISTINCT caseid) FILTER (since >= from_period) AS new_cases
FROM ranges LEFT JOIN matches ON matched = term AND report_period BETWEEN from_period AND to_period
GROUP BY ALL
"""
