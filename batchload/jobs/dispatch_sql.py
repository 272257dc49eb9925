"""DuckDB SQL for the expected results of dispatching the registered jobs."""

from batchload.jobs.common_sql import (
    VALIDATED_REQUESTS_CTE,
    GRAINS,
    PERIOD_READINGS_CTE,
    time_batch_json,
)
from batchload.jobs.history_sql import DUE_BATCHES_CTE, READY_CONDITION, TIME_JOBS_CTE

_PERIOD_JOIN_CONDITION = """
    p.grain IS NOT DISTINCT FROM b.grain AND period_start IS NOT DISTINCT FROM batch_time"""

REQUEST_RESULTS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE}, {PERIOD_READINGS_CTE}
SELECT request_id, job_id, 'success' AS status, batch_time,
    coalesce(weathers, 0) AS rows_processed, coalesce(readings, 0) AS readings
FROM checked b LEFT JOIN periods p ON {_PERIOD_JOIN_CONDITION}
WHERE reason IS NULL
UNION ALL
SELECT request_id, job_id, IF(reason = 'unknown_job', reason, 'invalid_batch'), NULL, NULL, NULL
FROM checked WHERE reason IS NOT NULL"""

WORKER_SUMMARIES_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE}, {PERIOD_READINGS_CTE}
SELECT job_id, batch_time, count(*) AS runs, coalesce(readings, 0) AS readings, total
FROM checked b LEFT JOIN periods p ON {_PERIOD_JOIN_CONDITION}
WHERE reason IS NULL
GROUP BY ALL"""

_CURRENT_BATCHES_CTE = f"""
{TIME_JOBS_CTE},
batches AS (
    SELECT job_id, schedule, grain, current_batch AS batch_time,
        {time_batch_json("current_batch")} AS batch
    FROM time_jobs
    UNION ALL
    SELECT job_id, schedule, NULL, NULL, '{{}}' FROM job_defs WHERE (grain IN {GRAINS}) IS NOT TRUE
)"""

READY_SUMMARIES_SQL = f"""
WITH {_CURRENT_BATCHES_CTE}, {PERIOD_READINGS_CTE}
SELECT job_id, batch_time, CAST(1 AS BIGINT) AS runs, coalesce(readings, 0) AS readings, total
FROM batches b LEFT JOIN periods p ON {_PERIOD_JOIN_CONDITION}
WHERE {READY_CONDITION}"""

READY_PAYLOADS_SQL = f"""
WITH {_CURRENT_BATCHES_CTE}
SELECT job_id, batch, '{{"batch":' || batch || ',"job_id":' || to_json(job_id) || '}}' AS payload
FROM batches b WHERE {READY_CONDITION}"""

CATCH_UP_SUMMARIES_SQL = f"""
WITH {DUE_BATCHES_CTE}, {PERIOD_READINGS_CTE}
SELECT job_id, batch_time, coalesce(readings, 0) AS readings, total
FROM due b LEFT JOIN periods p ON {_PERIOD_JOIN_CONDITION}
WHERE schedule = 'once'"""
