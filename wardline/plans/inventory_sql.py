"""DuckDB reference queries for the dispensing-machine jobs with default parameters."""

from wardline.sources.schemas import TABLE_SCHEMAS

LOG_CTE = "log AS (SELECT DISTINCT * FROM dispense_log)"
ACTIVITY_AGGREGATES = """count(*) AS transaction_count,
    count(*) FILTER (txn_type = 'Withdrawal') AS withdrawals,
    count(*) FILTER (txn_type = 'Refill') AS refills,
    count(*) FILTER (amt_remaining = 0) AS zero_balances"""

_EVENT_ORDER_WINDOW = (
    "PARTITION BY machine_id, medication ORDER BY txn_day, line_no, transaction_id"
)
_SLOTS_CTE = f"""{LOG_CTE},
slots AS (
    SELECT machine_id, medication, {ACTIVITY_AGGREGATES}
    FROM log WHERE year(txn_day) = 2020 AND medication IS NOT NULL GROUP BY ALL
)"""
_MACHINE_DEPARTMENTS_CTE = """
served AS (
    SELECT machine_id, string_agg(DISTINCT department, '; ' ORDER BY department) AS departments
    FROM machines GROUP BY machine_id
)"""
_IS_EMERGENCY = (
    "medication IN (SELECT med_name FROM medications WHERE emergency_status = 'Yes')"
)

STOCKOUT_COUNTS = f"""
WITH {LOG_CTE}
SELECT machine_id, medication, {ACTIVITY_AGGREGATES} FROM log WHERE year(txn_day) = 2020 GROUP BY ALL
"""

EARLY_REFILLS = f"""
WITH {LOG_CTE}
SELECT transaction_id, machine_id, medication, txn_day,
    lag(amt_remaining) OVER ({_EVENT_ORDER_WINDOW}) AS amt_before, amt_remaining
FROM log WHERE medication IS NOT NULL
QUALIFY txn_type = 'Refill' AND amt_before > 0
"""

STOCKOUT_DISTRIBUTION = f"""
WITH {_SLOTS_CTE}
SELECT machine_id, refills AS stockouts, count(*) AS medication_count FROM slots GROUP BY ALL
UNION ALL
SELECT NULL, stockouts, count(*)
FROM (SELECT sum(refills)::BIGINT AS stockouts FROM slots GROUP BY medication) GROUP BY stockouts
"""

STOCKOUT_CALENDAR_TRENDS = f"""
WITH {LOG_CTE},
refills AS (FROM log WHERE txn_type = 'Refill' AND year(txn_day) = 2020 AND medication IS NOT NULL),
calendar AS (
    SELECT medication, total, DATE '2020-01-01' + unnest(range(366))::INTEGER AS txn_day
    FROM (SELECT medication, count(*) AS total FROM refills GROUP BY medication)
),
buckets AS (
    SELECT *, unnest(['weekday', 'month']) AS grain,
        unnest([isodow(txn_day), month(txn_day)])::INTEGER AS bucket_no
    FROM calendar
)
SELECT medication, grain, bucket_no, count(transaction_id) AS stockouts,
    stockouts / count(DISTINCT txn_day) AS per_day, per_day / (total / 366) AS relative_rate
FROM buckets LEFT JOIN refills USING (medication, txn_day) GROUP BY medication, grain, bucket_no, total
"""

DEPARTMENT_TOP_STOCKOUTS = f"""
WITH {_SLOTS_CTE},
totals AS (
    SELECT department, medication, sum(refills)::BIGINT AS stockouts, count(DISTINCT machine_id) AS machine_count
    FROM slots JOIN (SELECT DISTINCT * FROM machines) USING (machine_id)
    WHERE refills > 0 AND department IS NOT NULL GROUP BY ALL
)
SELECT department, medication,
    (row_number() OVER (PARTITION BY department ORDER BY stockouts DESC, medication))::INTEGER AS rank_no,
    stockouts, machine_count, {_IS_EMERGENCY} AS emergency
FROM totals QUALIFY rank_no <= 10
"""

EMERGENCY_EMPTY_SPELLS = f"""
WITH {LOG_CTE},
numbered AS (
    SELECT *, row_number() OVER events AS event_no, lead(txn_day) OVER events AS next_day
    FROM log WHERE amt_remaining IS NOT NULL AND {_IS_EMERGENCY}
    WINDOW events AS ({_EVENT_ORDER_WINDOW})
),
runs AS (
    SELECT *, event_no - row_number() OVER ({_EVENT_ORDER_WINDOW}) AS spell FROM numbered WHERE amt_remaining <= 0
)
SELECT first(transaction_id ORDER BY event_no) AS transaction_id, machine_id, medication,
    min(txn_day) AS empty_day, count(*) AS empty_transactions, last(next_day ORDER BY event_no) AS restocked_day,
    (restocked_day - empty_day)::INTEGER AS days_empty
FROM runs GROUP BY machine_id, medication, spell
"""

RESTOCK_ADVICE = f"""
WITH {_SLOTS_CTE}, {_MACHINE_DEPARTMENTS_CTE},
compared AS (
    SELECT machine_id, own.medication, own.refills, own.withdrawals, count(*) AS stocked,
        count(*) FILTER (other.refills > own.refills) AS more_refilled,
        count(*) FILTER (other.withdrawals < own.withdrawals) AS less_dispensed
    FROM slots own JOIN slots other USING (machine_id) GROUP BY ALL
)
SELECT machine_id, medication, departments, emergency, refills, withdrawals,
    CASE WHEN refills > 0 AND 5 * more_refilled < stocked THEN 'increase'
         WHEN 5 * less_dispensed < stocked AND NOT emergency THEN 'reduce' ELSE 'keep' END AS advice
FROM (SELECT *, {_IS_EMERGENCY} AS emergency FROM compared) LEFT JOIN served USING (machine_id)
"""

DISPENSE_ENRICH = f"""
WITH {LOG_CTE}, {_MACHINE_DEPARTMENTS_CTE}
SELECT transaction_id, machine_id, txn_day, medication, txn_type, amt_remaining, departments,
    med_name IS NOT NULL AS on_formulary, emergency_status
FROM log LEFT JOIN served USING (machine_id) LEFT JOIN medications ON medication = med_name
"""

_STRING_CAST_OVERRIDES = {
    "uploaded_at": "strftime(make_timestamp(epoch_us(uploaded_at)), '%Y-%m-%d %H:%M:%S')"
}

DISPENSE_COLUMN_PROFILE = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, '{data_type}' AS data_type,
    coalesce(sum(frequency) FILTER (shown IS NULL), 0)::BIGINT AS null_count, count(shown) AS distinct_count,
    first(shown ORDER BY frequency DESC, shown) FILTER (shown IS NOT NULL) AS top_value,
    coalesce(max(frequency) FILTER (shown IS NOT NULL), 0) AS top_count
FROM (SELECT {_STRING_CAST_OVERRIDES.get(name, name)}::VARCHAR AS shown, count(*) AS frequency FROM dispense_log GROUP BY {name})
""" for name, data_type in TABLE_SCHEMAS["dispense_log"].items())

MEDICATION_TYPE_CROSSTAB = f"""
WITH {LOG_CTE}
SELECT medication, withdrawals, refills, transaction_count - withdrawals - refills AS other_types,
    (row_number() OVER (ORDER BY refills DESC, medication))::INTEGER AS rank_no
FROM (SELECT medication, {ACTIVITY_AGGREGATES} FROM log WHERE medication IS NOT NULL GROUP BY medication)
"""

DISPENSE_SEQUENCE_NUMBERS = f"""
WITH {LOG_CTE}
SELECT transaction_id, medication,
    row_number() OVER (PARTITION BY medication ORDER BY txn_day, machine_id, line_no, transaction_id)
        AS transaction_no,
    count(*) OVER (PARTITION BY medication) AS medication_total
FROM log
"""
