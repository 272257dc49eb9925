"""Expected results of the time-series jobs, in DuckDB SQL."""

from batchload.jobs.common_sql import (
    LOAD_TIME,
    SERIES_ENTRIES_CTE,
    cast_fractional,
    number,
    parse_series_timestamp,
    tag,
    tag_key,
    whole,
)

_NANOSECOND_RANGE_CONDITION = (
    "observed_at BETWEEN '1677-09-21 00:12:43.145225' AND '2262-04-11 23:47:16.854775'"
)

RESULT_ENTRIES_SQL = f"""
WITH {SERIES_ENTRIES_CTE}
SELECT result_id, CAST(tuple_no AS INTEGER) AS tuple_no, entry_name, content FROM entries"""

SERIES_READINGS_SQL = f"""
WITH {SERIES_ENTRIES_CTE}
SELECT series_name, station, {parse_series_timestamp('"time"')} AS point_time, city, {whole("n")} AS n,
    {cast_fractional('"value"', "DECIMAL(18, 2)")} AS "value", {LOAD_TIME} AS dw_updated
FROM flat
WHERE series_name IS NOT NULL AND station IS NOT NULL AND point_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY series_name, station, point_time ORDER BY result_id DESC, tuple_no DESC)"""

HOURLY_POINTS_SQL = f"""
WITH {SERIES_ENTRIES_CTE},
samples AS (
    SELECT series_name || '_1h' AS series, {tag("city")} AS city,
        date_trunc('hour', {parse_series_timestamp('"time"')}) AS point_time,
        {cast_fractional('"value"', "DOUBLE")} AS amount
    FROM flat
)
SELECT series, city, point_time, CAST(count(*) AS DOUBLE) AS samples,
    min(amount) AS lowest, max(amount) AS highest
FROM samples WHERE series IS NOT NULL AND point_time IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL"""

WEATHER_POINTS_SQL = f"""
WITH points AS (
    SELECT reading_id, 'weather' AS series, epoch_ns(coalesce(observed_at, {LOAD_TIME})) AS time_ns,
        {tag("CAST(station_id AS VARCHAR)")} AS station, {tag("city")} AS city,
        {tag("weather")} AS weather, strftime(received_at, '%Y-%m-%d') AS received,
        CAST(value_int AS DOUBLE) AS value_int, CAST(value_num AS DOUBLE) AS value_num,
        IF(isfinite(value_float), value_float, NULL) AS value_float
    FROM readings WHERE observed_at IS NULL OR {_NANOSECOND_RANGE_CONDITION}
)
SELECT * EXCLUDE (reading_id),
    IF(coalesce(value_int, value_num, value_float) IS NULL, CAST(1 AS DOUBLE), NULL) AS "value"
FROM points
QUALIFY 1 = row_number() OVER (
    PARTITION BY time_ns, station, city, weather, received ORDER BY reading_id DESC)"""


def _line_protocol_tag(name: str) -> str:
    escaped = rf"regexp_replace(nullif({tag(name)}, ''), '[,= ]', '\\\0', 'g')"
    return f"coalesce(',{name}=' || {escaped}, '')"


WEATHER_LINE_PROTOCOL_SQL = f"""
SELECT 'weather' || {_line_protocol_tag("city")} || {_line_protocol_tag("weather")} || ' '
    || coalesce(
        nullif(concat_ws(',', 'value_int=' || value_int || '.0', 'value_num=' || value_num), ''),
        'value=1.0')
    || ' ' || epoch_ns(observed_at) AS point_line
FROM readings WHERE {_NANOSECOND_RANGE_CONDITION}"""

REPORT_POINT_ENTRIES_SQL = f"""
WITH reports AS (SELECT DISTINCT report_id, cells FROM field_reports),
named AS (
    SELECT * FROM (
        SELECT report_id, generate_subscripts(cells, 1) AS place,
            unnest(cells).cell_name AS name, unnest(cells).cell_text AS content
        FROM reports
    )
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id, name ORDER BY place DESC) = 1
),
points AS (
    SELECT r.report_id, IF(name IS NULL, {LOAD_TIME}, {parse_series_timestamp("content")}) AS point_time
    FROM reports r LEFT JOIN named n ON n.report_id = r.report_id AND name = 'time'
),
entries AS (
    SELECT report_id, {number("content")} AS number, IF(number IS NULL, 'tag', 'value') AS kind,
        {tag_key("name")} AS entry_name, IF(number IS NULL, {tag("content")}, NULL) AS tag_text
    FROM named WHERE name <> 'time'
    QUALIFY row_number() OVER (PARTITION BY report_id, kind, entry_name ORDER BY place DESC) = 1
),
completed AS (
    SELECT * FROM entries
    UNION ALL
    SELECT report_id, 1, 'value', 'value', NULL FROM reports
    WHERE report_id NOT IN (SELECT report_id FROM entries WHERE kind = 'value')
)
SELECT report_id, point_time, kind, entry_name, tag_text, number
FROM points JOIN completed USING (report_id) WHERE point_time IS NOT NULL"""
