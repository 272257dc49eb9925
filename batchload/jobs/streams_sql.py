"""Expected table contents after the streaming jobs have processed all input, in DuckDB SQL."""

from batchload.jobs.common_sql import LOAD_TIME, day, tag
from batchload.jobs.rollups_sql import TOTAL_EXPR
from batchload.jobs.warehouse_sql import RANKED_CHANGES_SQL, build_merge_sql

CURRENT_READINGS_SQL = build_merge_sql(f"SELECT DISTINCT * FROM ({RANKED_CHANGES_SQL})")

INGESTED_READINGS_SQL = f"""
SELECT DISTINCT reading_id, station_id, {day("observed_at")} AS obs_day, city AS city_name, weather,
    observed_at, value_num, {LOAD_TIME} AS dw_created
FROM readings"""

CITY_HOURS_SQL = f"""
SELECT date_trunc('hour', observed_at) AS hour_start, city, count(*) AS readings, {TOTAL_EXPR},
    max(value_num) AS highest
FROM (SELECT DISTINCT reading_id, observed_at, city, value_num FROM readings)
WHERE observed_at IS NOT NULL
GROUP BY ALL"""

CORRECTION_POINTS_SQL = f"""
SELECT {tag("CAST(station_id AS VARCHAR)")} AS station, {tag("city_name")} AS city,
    coalesce(observed_at, {LOAD_TIME}) AS point_time,
    CAST(value_int AS DOUBLE) AS value_int, CAST(value_num AS DOUBLE) AS value_num,
    IF(value_int IS NULL AND value_num IS NULL, CAST(1 AS DOUBLE), NULL) AS "value"
FROM reading_changes
QUALIFY row_number() OVER (PARTITION BY station, city, point_time ORDER BY change_id DESC) = 1"""

RUN_STATES_SQL = """
SELECT * EXCLUDE (event_id) FROM (
    SELECT run_id, job_id, batch, status, event_at AS updated_at,
        IF(status = 'success', rows_processed, NULL) AS rows_processed, message, event_id
    FROM run_events
    UNION ALL
    SELECT run_id, job_id, batch, status, updated_at, rows_processed, message, NULL FROM job_runs
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id ORDER BY updated_at DESC, event_id DESC NULLS LAST)"""
