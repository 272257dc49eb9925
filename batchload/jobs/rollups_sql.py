"""Expected results of the rollup jobs, in DuckDB SQL."""

from batchload.jobs.common_sql import (
    LOAD_TIME,
    day,
    floor,
    utc_to_local,
    floor_to_week,
    parse_form_timestamp,
    zip5,
)

TOTAL_EXPR = "CAST(sum(value_num) AS DECIMAL(20, 1)) AS total"
_IN_RANGE_CTE = f"""
in_range AS (
    SELECT * FROM readings WHERE observed_at >= '2024-03-01' AND observed_at < {LOAD_TIME}
)"""


def _generate_buckets(unit: str) -> str:
    return f"unnest(range(TIMESTAMP '2024-03-01', {LOAD_TIME}, INTERVAL 1 {unit})) AS bucket_start"


WEATHER_DAYS_AFTER_REFRESH_SQL = f"""
SELECT obs_day, weather, count(*) AS readings, {TOTAL_EXPR}, stamp AS dw_created, stamp AS dw_updated
FROM (
    SELECT *, {day("observed_at")} AS obs_day, obs_day = TIMESTAMP '2024-03-10' AS refreshed,
        IF(refreshed, {LOAD_TIME}, TIMESTAMP '2024-03-10 12:00:00') AS stamp
    FROM readings WHERE observed_at IS NOT NULL
)
WHERE refreshed OR received_at < stamp
GROUP BY obs_day, weather, stamp"""

STATION_DAYS_AFTER_REFRESH_SQL = f"""
SELECT station_id, {day("observed_at")} AS obs_day, count(*) AS readings, {TOTAL_EXPR},
    min(stamp) AS dw_created, max(stamp) AS dw_updated
FROM (
    SELECT *, IF(received_at < '2024-03-11', TIMESTAMP '2024-03-11', {LOAD_TIME}) AS stamp
    FROM readings WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
)
GROUP BY ALL"""

MINUTE_BUCKETS_SQL = f"""
WITH {_IN_RANGE_CTE}
SELECT bucket_start, count(value_int) AS n, {TOTAL_EXPR}
FROM (SELECT {_generate_buckets("MINUTE")})
LEFT JOIN in_range ON date_trunc('minute', observed_at) = bucket_start
GROUP BY bucket_start"""

CITY_TOTALS_SQL = f"""
WITH {_IN_RANGE_CTE}
SELECT city, TIMESTAMP '2024-03-01' AS range_start, {TOTAL_EXPR},
    CAST(sum(value_int) AS DECIMAL(38, 0)) AS counter_total
FROM in_range GROUP BY city"""

CITY_HOUR_BUCKETS_SQL = f"""
WITH {_IN_RANGE_CTE}
SELECT g.city, bucket_start, count(value_num) AS n, {TOTAL_EXPR}, max(value_num) AS highest
FROM (SELECT city, {_generate_buckets("HOUR")} FROM (SELECT DISTINCT city FROM in_range)) g
LEFT JOIN in_range r
    ON r.city IS NOT DISTINCT FROM g.city AND date_trunc('hour', observed_at) = bucket_start
GROUP BY g.city, bucket_start"""

CITY_PERIODS_SQL = f"""
SELECT grain, {floor("grain", "observed_at")} AS period_start, city, count(*) AS readings, {TOTAL_EXPR},
    avg(value_num) AS mean, count(DISTINCT station_id) AS stations
FROM (SELECT *, unnest(['hour', 'day', 'month', 'quarter', 'year']) AS grain FROM readings)
WHERE observed_at IS NOT NULL
GROUP BY ALL"""

ZIP_WEEKS_SQL = f"""
SELECT {floor_to_week("typed")} AS week_start, {zip5("zip_code")} AS zip5,
    count(DISTINCT report_id) AS reports, count(DISTINCT station_id) AS stations
FROM (SELECT *, {parse_form_timestamp("day_text")} AS typed FROM field_reports)
GROUP BY ALL"""

STATION_LOCAL_DAYS_SQL = f"""
SELECT r.station_id, {day(utc_to_local("observed_at", "coalesce(time_zone, 'UTC')"))} AS local_day,
    count(*) AS readings, {TOTAL_EXPR}, min(value_num) AS lowest, max(value_num) AS highest
FROM readings r
LEFT JOIN (SELECT * FROM stations WHERE time_zone IN (SELECT name FROM pg_timezone_names())) s
    ON s.station_id = r.station_id
WHERE observed_at IS NOT NULL
GROUP BY ALL"""
