"""DuckDB SQL for the expected results of the history reports."""

from batchload.jobs.common_sql import (
    GRAINS,
    LOAD_TIME,
    day,
    floor,
    utc_to_local,
    time_batch_json,
)

_LOCAL_SCHEDULE_TIME = utc_to_local("TIMESTAMP '2024-03-15 23:30:00'", "zones.name")

TIME_JOBS_CTE = f"""
time_jobs AS (
    SELECT job_defs.*,
        {floor("grain", f"{_LOCAL_SCHEDULE_TIME} - to_seconds(coalesce(lag_secs, 0))")} AS current_batch
    FROM job_defs JOIN pg_timezone_names() zones ON zones.name = coalesce(time_zone, 'UTC')
    WHERE grain IN {GRAINS}
)"""

READY_CONDITION = """
schedule IN ('always', 'continuous', 'once') AND NOT EXISTS (
    SELECT 1 FROM job_runs r
    WHERE r.job_id = b.job_id AND r.batch = b.batch AND schedule <> 'always'
        AND (status IN ('queued', 'running') OR status = 'success' AND schedule = 'once')
)"""

DUE_BATCHES_CTE = f"""
{TIME_JOBS_CTE},
due AS (
    SELECT * FROM (
        SELECT *, {time_batch_json("batch_time")} AS batch
        FROM (
            SELECT job_id, grain, schedule, unnest(generate_series(
                {floor("grain", "coalesce(active_from, current_batch)")}, current_batch,
                CAST('1 ' || grain AS INTERVAL))) AS batch_time
            FROM time_jobs
        )
    ) b
    WHERE {READY_CONDITION}
)"""

DUE_BATCHES_SQL = f"""
WITH {DUE_BATCHES_CTE}
SELECT job_id, batch_time, schedule, (
    SELECT count(*) FROM job_runs r
    WHERE r.job_id = due.job_id AND r.batch = due.batch AND status = 'error'
) AS failed_runs
FROM due"""

LATEST_RUN_STATES_SQL = """
WITH latest AS (
    SELECT * FROM run_events
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1
),
endings AS (
    SELECT * FROM run_events WHERE status IN ('success', 'error')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1
),
times AS (
    SELECT run_id, min(event_at) AS created_at, max(event_at) AS updated_at,
        max(event_at) FILTER (status = 'queued') AS queued_at,
        max(event_at) FILTER (status = 'running') AS started_at
    FROM run_events GROUP BY run_id
)
SELECT run_id, l.job_id, l.batch, l.status, created_at, updated_at, queued_at, started_at,
    e.event_at AS ended_at, IF(e.status = 'success', e.rows_processed, NULL) AS rows_processed,
    e.message
FROM latest l JOIN times USING (run_id) LEFT JOIN endings e USING (run_id)"""

BATCH_STATUS_SQL = """
SELECT job_id, batch, count(*) AS runs,
    count(*) FILTER (status IN ('queued', 'running')) AS pending_runs,
    pending_runs > 0 AS has_pending, bool_or(status = 'success') AS was_successful
FROM job_runs GROUP BY job_id, batch"""

PENDING_RUNS_SQL = f"""
SELECT run_id, job_id, batch, status,
    coalesce(IF(status = 'running', started_at, queued_at), updated_at) AS pending_since,
    (epoch_us({LOAD_TIME}) - epoch_us(pending_since)) / 1e6 AS pending_secs,
    EXISTS (
        SELECT 1 FROM job_runs later
        WHERE later.job_id = r.job_id AND later.batch = r.batch
            AND later.status IN ('success', 'error') AND later.created_at > r.created_at
    ) AS superseded
FROM job_runs r WHERE status IN ('queued', 'running')"""

LAST_COMPLETED_RUNS_SQL = """
SELECT job_id, batch, run_id, status, ended_at, rows_processed, message
FROM job_runs WHERE status IN ('success', 'error')
QUALIFY 1 = row_number() OVER (
    PARTITION BY job_id, batch ORDER BY ended_at DESC NULLS LAST, run_id DESC)"""

DAILY_JOB_METRICS_SQL = f"""
SELECT job_id, {day("created_at")} AS run_day, count(*) AS runs,
    count(*) FILTER (status = 'success') AS successes, count(*) FILTER (status = 'error') AS errors,
    CAST(coalesce(sum(rows_processed) FILTER (status = 'success'), 0) AS BIGINT) AS rows_loaded,
    avg(waited) FILTER (waited >= 0) AS mean_wait_secs,
    avg(ran) FILTER (ran >= 0) AS mean_run_secs, max(ran) FILTER (ran >= 0) AS max_run_secs
FROM (
    SELECT *, (epoch_us(started_at) - epoch_us(queued_at)) / 1e6 AS waited,
        (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS ran
    FROM job_runs
)
GROUP BY ALL"""

RELOAD_ORDER_SQL = """
WITH RECURSIVE reached AS (
    SELECT job_id, job_id AS root_job_id, 0 AS depth FROM job_defs
    WHERE upstream_job_id IS NULL OR upstream_job_id NOT IN (SELECT job_id FROM job_defs)
    UNION ALL
    SELECT j.job_id, root_job_id, depth + 1
    FROM reached r JOIN job_defs j ON j.upstream_job_id = r.job_id
)
SELECT job_id, root_job_id, depth, depth IS NULL AS blocked
FROM job_defs LEFT JOIN reached USING (job_id)"""
