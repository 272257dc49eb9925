"""DuckDB SQL for the expected results of the reloads from the source system."""

from batchload.jobs.common_sql import (
    DATE_PATTERN,
    REQUEST_KEYS_CTE,
    cast_if_matches,
    day,
    time_batch_json,
)
from batchload.jobs.warehouse_sql import AUDIT_COLUMN_EXPRS


def _build_reload_sql(
    batches_sql: str, join_condition: str = "b.day = t.obs_day"
) -> str:
    in_batch = f"EXISTS (SELECT 1 FROM batches b WHERE {join_condition})"
    return f"""
    WITH batches AS ({batches_sql}),
    extract AS (
        SELECT reading_id, station_id, {day("observed_at")} AS obs_day, city AS city_name, weather,
            observed_at, value_int, value_num, {AUDIT_COLUMN_EXPRS}
        FROM readings
    )
    SELECT * FROM dw_readings t WHERE NOT {in_batch}
    UNION ALL
    SELECT * FROM extract t WHERE {in_batch}"""


def _day_range(first_day: str, last_day: str) -> str:
    days = f"generate_series(TIMESTAMP '{first_day}', TIMESTAMP '{last_day}', INTERVAL 1 DAY)"
    return f"unnest({days}) AS day"


RELOAD_DAY_SQL = _build_reload_sql("SELECT TIMESTAMP '2024-03-10' AS day")

RELOAD_RANGE_SQL = _build_reload_sql(f"SELECT {_day_range('2024-02-20', '2024-03-12')}")

UNFINISHED_DAYS_SQL = f"""
    SELECT day FROM (SELECT {_day_range("2023-10-01", "2024-03-15")})
    WHERE {time_batch_json("day")} NOT IN (
        SELECT batch FROM job_runs
        WHERE job_id = 'daily_rollup' AND status IN ('success', 'queued', 'running'))"""

RELOAD_UNFINISHED_DAYS_SQL = _build_reload_sql(UNFINISHED_DAYS_SQL)

RELOAD_MANIFEST_SQL = _build_reload_sql(
    f"""
    WITH {REQUEST_KEYS_CTE}
    SELECT max(as_text) FILTER (key = 'city' AND as_json LIKE '"%') AS city,
        max({cast_if_matches("as_text", DATE_PATTERN, "TIMESTAMP")}) FILTER (key = 'day') AS day
    FROM request_keys GROUP BY request_id HAVING count(*) = 2""",
    "b.day = t.obs_day AND b.city = t.city_name",
)

CITY_DAY_RESULTS_SQL = f"""
WITH batches AS (
    SELECT city, {_day_range("2024-03-09", "2024-03-11")}
    FROM (SELECT DISTINCT city FROM stations WHERE city IS NOT NULL)
)
SELECT b.city, strftime(b.day, '%Y-%m-%d') AS day,
    regexp_replace(lower(b.city), '[^a-z0-9]', '', 'g') || strftime(b.day, '_%Y%m%d') AS batch_id,
    'success' AS status, count(r.reading_id) AS rows_processed,
    'Processed ' || count(r.reading_id) || ' input rows for city_readings' AS message
FROM batches b LEFT JOIN readings r ON r.city = b.city AND {day("r.observed_at")} = b.day
GROUP BY b.city, b.day"""
