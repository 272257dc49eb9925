"""DuckDB SQL for the expected results of the batch jobs."""

from batchload.jobs.common_sql import (
    VALIDATED_REQUESTS_CTE,
    REQUEST_KEYS_CTE,
    day,
    floor,
    utc_to_local,
)

READING_BATCHES_SQL = f"""
SELECT reading_id, {floor("'hour'", "clock")} AS hour_batch, {day("clock")} AS day_batch,
    {floor("'month'", "clock")} AS month_batch, {floor("'quarter'", "clock")} AS quarter_batch,
    {floor("'year'", "clock")} AS year_batch
FROM (
    SELECT reading_id,
        {utc_to_local("observed_at", "'America/Los_Angeles'")} - INTERVAL 60 SECOND AS clock
    FROM readings
)"""

PARSED_BATCHES_SQL = f"""
WITH {REQUEST_KEYS_CTE}
SELECT request_id, key AS batch_key,
    CASE WHEN notation IS NULL THEN 'bad' WHEN key IS NULL THEN 'empty'
         ELSE 'parsed' END AS outcome,
    as_text AS batch_value, start_time
FROM requests LEFT JOIN request_keys USING (request_id)"""

BATCH_LABELS_SQL = f"""
WITH {REQUEST_KEYS_CTE},
labelled AS (
    SELECT request_id,
        '{{' || coalesce(string_agg(to_json(key) || ':' || as_json, ',' ORDER BY key), '') || '}}'
            AS batch_json,
        string_agg(regexp_replace(lower(coalesce(as_text, '')), '[^a-z0-9]', '', 'g'), '_'
            ORDER BY key) FILTER (key IS NOT NULL) AS batch_id
    FROM requests LEFT JOIN request_keys USING (request_id)
    WHERE notation IS NOT NULL GROUP BY request_id
)
SELECT *, count(DISTINCT batch_json) OVER (PARTITION BY batch_id) > 1 AS collides FROM labelled"""

BATCH_VALIDATION_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT request_id, job_id, reason IS NULL AS valid, reason FROM checked"""
