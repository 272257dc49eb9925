"""DuckDB SQL for the expected results of the jobs that process landed records."""

from batchload.jobs.common_sql import (
    CSV_RECORDS_CTE,
    field_by_header,
    cast_fractional,
    parse_plain_timestamp,
    split_records,
    whole,
)

_CASTS = {
    "id": whole("id_text"),
    "day": parse_plain_timestamp("day_text"),
    "value_int": whole("value_int_text"),
    "value_numeric": cast_fractional("value_numeric_text"),
    "value_float": cast_fractional("value_float_text", "DOUBLE"),
}
_TEXT_COLUMNS = ", ".join(
    f"nullif(nullif({field_by_header(n)}, ''), '[NULL]') AS {n}_text" for n in _CASTS
)
_CAST_FAILURE_CASES = " ".join(
    f"WHEN {n}_text IS NOT NULL AND {n} IS NULL THEN '{n}'" for n in _CASTS
)

RECORD_OUTCOMES_SQL = f"""
WITH {CSV_RECORDS_CTE},
texts AS (SELECT *, {_TEXT_COLUMNS} FROM records WHERE NOT is_header),
typed AS (SELECT *, {", ".join(f"{cast} AS {name}" for name, cast in _CASTS.items())} FROM texts),
judged AS (
    SELECT *, CASE {_CAST_FAILURE_CASES} END AS misfit,
        CASE WHEN fields IS NULL OR header IS NULL THEN 'broken_quoting'
             WHEN len(fields) <> len(header) THEN 'field_count'
             WHEN misfit IS NOT NULL THEN 'bad_value'
             ELSE 'loaded' END AS outcome
    FROM typed
)
SELECT line_id, file_id, outcome, IF(outcome = 'bad_value', misfit, NULL) AS bad_column,
    {", ".join(f"IF(outcome = 'loaded', {name}, NULL) AS {name}" for name in _CASTS)}
FROM judged"""

POSITIONAL_FIELDS_SQL = f"""
WITH records AS ({split_records("psv_lines", "|")})
SELECT line_id, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS field_no,
    unnest(fields) AS content
FROM records WHERE file_id NOT IN (SELECT file_id FROM records WHERE fields IS NULL)"""

HEADER_DRIFT_SQL = f"""
WITH {CSV_RECORDS_CTE},
files AS (
    SELECT file_id, count(*) - 1 AS records,
        list_transform(any_value(header), lambda name: coalesce(name, '')) AS found,
        ['id', 'day', 'city', 'zip_code', 'attribute', 'value_int', 'value_numeric', 'value_float',
         'remark'] AS declared
    FROM records WHERE header IS NOT NULL GROUP BY file_id
),
positions AS (
    SELECT *, list_position(declared, column_name) - 1 AS declared_at,
        CAST(len(found) - list_position(list_reverse(found), column_name) AS INTEGER) AS found_at
    FROM (SELECT *, unnest(list_distinct(found || declared)) AS column_name FROM files)
)
SELECT file_id, column_name,
    CASE WHEN found_at IS NULL THEN 'missing' WHEN declared_at IS NULL THEN 'extra'
         ELSE 'moved' END AS finding,
    found_at, records
FROM positions WHERE found_at IS DISTINCT FROM declared_at"""
