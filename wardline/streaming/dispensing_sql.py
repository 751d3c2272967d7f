"""DuckDB reference queries for the expected output of the dispensing streams after processing the full log."""

from wardline.plans.inventory_sql import ACTIVITY_AGGREGATES, LOG_CTE

STREAM_DAILY_STOCKOUTS = f"""
WITH {LOG_CTE}
SELECT machine_id, txn_day, {ACTIVITY_AGGREGATES} FROM log GROUP BY ALL
"""

STREAM_CURRENT_STOCK = """
SELECT machine_id, medication, transaction_id, txn_day, amt_remaining, amt_remaining <= 0 AS is_empty,
    max(CASE WHEN txn_type = 'Refill' THEN txn_day END) OVER slot AS last_refill_day
FROM dispense_log WHERE medication IS NOT NULL AND amt_remaining IS NOT NULL
WINDOW slot AS (PARTITION BY machine_id, medication)
QUALIFY row_number() OVER (slot ORDER BY txn_day DESC, line_no DESC, transaction_id DESC) = 1
"""
