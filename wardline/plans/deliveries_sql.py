"""DuckDB reference query for the key uniqueness check with default parameters."""

from wardline.plans.deliveries import TABLE_KEYS

KEY_UNIQUENESS_CHECK = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS column_count,
    count(*) - count({key}) AS null_keys,
    count(DISTINCT {key}) AS distinct_keys,
    count(DISTINCT {key}) FILTER (key_rows > 1) AS repeated_keys,
    coalesce(max(key_rows), 0) AS most_rows,
    count(DISTINCT {key}) = count(*) AS is_unique
FROM (SELECT {key}, count({key}) OVER (PARTITION BY {key}) AS key_rows FROM {table})
""" for table, key in TABLE_KEYS.items())
