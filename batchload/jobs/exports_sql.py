"""DuckDB SQL for the expected results of the CSV exports."""

from batchload.jobs.common_sql import LOAD_TIME

DAILY_FEED_SQL = """
SELECT coalesce(strftime(observed_at, '%Y%m%d'), 'output') AS batch_id,
    reading_id, city, weather, observed_at, value_num, note
FROM readings"""

NEXT_VISITS_SQL = f"""
SELECT report_id, '2024-03-16 00:00:00' AS date, num_days,
    CASE WHEN num_days BETWEEN DATE '0001-01-01' - DATE '2024-03-16'
                           AND DATE '9999-12-31' - DATE '2024-03-16'
         THEN CAST({LOAD_TIME} + to_days(num_days) AS VARCHAR) END AS future_date
FROM field_reports"""
