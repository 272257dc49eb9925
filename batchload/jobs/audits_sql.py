"""DuckDB SQL for the expected results of the audit jobs."""

from batchload.jobs.common_sql import day

MERGE_KEY_AUDIT_SQL = """
WITH incoming AS (
    SELECT reading_id, count(*) AS n, count(DISTINCT change_id) AS versions,
        max(change_id) AS newest
    FROM reading_changes GROUP BY reading_id
),
stored AS (SELECT reading_id, count(*) AS n FROM dw_readings GROUP BY reading_id)
SELECT coalesce(i.reading_id, s.reading_id) AS reading_id, coalesce(i.n, 0) AS incoming_rows,
    coalesce(versions, 0) AS versions, coalesce(s.n, 0) AS stored_rows,
    IF(i.reading_id IS NULL, NULL, newest) AS winning_change_id
FROM incoming i FULL JOIN stored s ON i.reading_id IS NOT DISTINCT FROM s.reading_id
WHERE i.n > 1 OR s.n > 1 OR coalesce(i.reading_id, s.reading_id) IS NULL"""

PARTITION_IMPACT_SQL = f"""
WITH winners AS (
    SELECT reading_id, {day("obs_day")} AS day FROM reading_changes
    QUALIFY reading_id IS NULL
        OR row_number() OVER (PARTITION BY reading_id ORDER BY change_id DESC) = 1
),
stored AS (SELECT reading_id, {day("obs_day")} AS day FROM dw_readings),
matched AS (SELECT s.day AS old, w.day AS new FROM stored s JOIN winners w USING (reading_id)),
effects AS (
    SELECT day, 'before' AS effect FROM stored
    UNION ALL SELECT old, IF(old IS DISTINCT FROM new, 'out', 'updated') FROM matched
    UNION ALL SELECT new, 'in' FROM matched WHERE old IS DISTINCT FROM new
    UNION ALL SELECT day, 'inserted' FROM winners ANTI JOIN stored USING (reading_id)
)
SELECT day AS partition_day,
    count(*) FILTER (effect = 'before') AS rows_before,
    count(*) FILTER (effect = 'updated') AS updated,
    count(*) FILTER (effect = 'out') AS moved_out,
    count(*) FILTER (effect = 'in') AS moved_in,
    count(*) FILTER (effect = 'inserted') AS inserted,
    rows_before - moved_out + moved_in + inserted AS rows_after
FROM effects GROUP BY day HAVING bool_or(effect <> 'before')"""

DAILY_RECONCILIATION_SQL = f"""
WITH source AS (
    SELECT DISTINCT {day("observed_at")} AS day, reading_id, weather, value_int, value_num
    FROM readings
),
stored AS (SELECT {day("observed_at")} AS day, * FROM dw_readings),
findings AS (
    SELECT s.day, 'source' AS side,
        CASE count(d.reading_id) WHEN 0 THEN 'missing' WHEN 1 THEN NULL
             ELSE 'doubled' END AS finding
    FROM source s
    LEFT JOIN stored d ON d.reading_id = s.reading_id AND d.day IS NOT DISTINCT FROM s.day
    GROUP BY s.day, s.reading_id
    UNION ALL
    SELECT d.day, 'stored',
        CASE WHEN s.reading_id IS NULL THEN 'orphaned'
             WHEN d.weather IS DISTINCT FROM s.weather OR d.value_int IS DISTINCT FROM s.value_int
                  OR d.value_num IS DISTINCT FROM s.value_num THEN 'differing' END
    FROM stored d
    LEFT JOIN source s ON d.reading_id = s.reading_id AND d.day IS NOT DISTINCT FROM s.day
)
SELECT day AS observed_day,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (finding = 'missing') AS missing,
    count(*) FILTER (finding = 'doubled') AS doubled,
    count(*) FILTER (finding = 'orphaned') AS orphaned,
    count(*) FILTER (finding = 'differing') AS differing,
    count(finding) = 0 AS in_sync
FROM findings GROUP BY day"""

LAG_MISSES_SQL = f"""
SELECT batch_day, lag_secs, count(*) AS readings,
    count(*) FILTER (received_at >= batch_day + to_seconds(86400 + lag_secs)) AS missed
FROM (
    SELECT {day("observed_at")} AS batch_day, received_at,
        unnest([0, 60, 900, 3600, 86400]) AS lag_secs
    FROM (SELECT DISTINCT reading_id, observed_at, received_at FROM readings)
    WHERE observed_at IS NOT NULL
)
GROUP BY ALL"""
