"""DuckDB SQL for the expected results of the multi-sink jobs."""

from batchload.jobs.common_sql import LOAD_TIME, day
from batchload.jobs.reloads_sql import UNFINISHED_DAYS_SQL
from batchload.jobs.rollups_sql import TOTAL_EXPR
from batchload.jobs.warehouse_sql import UPSERT_SQL

BACKFILLED_DAYS_SQL = f"""
WITH owed AS ({UNFINISHED_DAYS_SQL}),
copies AS (
    SELECT 'feed' AS destination, observed_at, value_num, true AS stored FROM readings
    UNION ALL
    SELECT 'series', observed_at, value_num,
        1 = row_number() OVER (PARTITION BY station_id, observed_at ORDER BY reading_id DESC)
    FROM readings
)
SELECT o.destination, o.day AS batch_time, count(observed_at) AS rows_processed,
    count(*) FILTER (stored) AS stored_rows,
    CAST(sum(value_num) FILTER (stored) AS DECIMAL(20, 1)) AS total
FROM (SELECT day, unnest(['feed', 'series']) AS destination FROM owed) o
LEFT JOIN copies c ON c.destination = o.destination AND {day("observed_at")} = o.day
GROUP BY ALL"""

CITY_DAYS_AFTER_CHANGES_SQL = f"""
WITH touched AS (
    SELECT {day("obs_day")} AS day FROM dw_readings SEMI JOIN reading_changes USING (reading_id)
    UNION
    SELECT {day("obs_day")} FROM reading_changes
    QUALIFY reading_id IS NULL OR change_id = max(change_id) OVER (PARTITION BY reading_id)
)
SELECT *, IF(day IN (FROM touched), {LOAD_TIME}, TIMESTAMP '2024-03-15') AS refreshed_at
FROM (
    SELECT {day("obs_day")} AS day, city_name, count(*) AS readings, {TOTAL_EXPR}
    FROM ({UPSERT_SQL}) WHERE obs_day IS NOT NULL GROUP BY ALL
)"""
