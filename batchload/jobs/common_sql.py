"""DuckDB SQL fragments shared by the expected-result queries of several jobs."""

LOAD_TIME = "TIMESTAMP '2024-03-16'"
GRAINS = "('hour', 'day', 'month', 'quarter', 'year')"
WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]"
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5]\d"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
DECIMAL_PATTERN = r"[+-]?\d+(\.\d+)?"


def cast_if_matches(text: str, pattern: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {dtype}) END"


def whole(text: str) -> str:
    return cast_if_matches(text, r"[+-]?\d+", "BIGINT")


def cast_fractional(text: str, dtype: str = "DECIMAL(10, 1)") -> str:
    return cast_if_matches(text, DECIMAL_PATTERN, dtype)


def parse_plain_timestamp(text: str) -> str:
    return cast_if_matches(text, f"{DATE_PATTERN}( {TIME_PATTERN})?", "TIMESTAMP")


def parse_series_timestamp(text: str) -> str:
    return cast_if_matches(text, f"{DATE_PATTERN}T{TIME_PATTERN}Z", "TIMESTAMP")


def number(text: str) -> str:
    trimmed = f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return cast_if_matches(trimmed, "[+-]?[0-9]*[.]?[0-9]+([eE][+-]?[0-9]+)?", "DOUBLE")


def tag_key(text: str) -> str:
    lowercased = f"replace(lower(coalesce({text}, '')), '''', '')"
    return f"trim(regexp_replace({lowercased}, '[^a-z0-9]+', '_', 'g'), '_')"


def tag_value(text: str) -> str:
    return f"trim(regexp_replace(lower(coalesce({text}, '')), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def tag(text: str) -> str:
    return tag_value(f"coalesce(nullif({text}, ''), '[empty]')")


def zip5(text: str) -> str:
    digits = rf"regexp_extract({text}, '^{WHITESPACE_PATTERN}*(\d+)(-\d*)?{WHITESPACE_PATTERN}*$', 1)"
    return f"lpad(nullif({digits}, ''), 5, '0')"


def parse_form_timestamp(text: str) -> str:
    month_name_date_pattern = r"\d\d?(?:st|nd|rd|th) [A-Z][a-z][a-z] \d{4}"
    pattern = (
        rf"^ *({DATE_PATTERN}|\d{{4}}/\d\d/\d\d|\d{{8}}|{month_name_date_pattern})"
        rf"(?:[T ]({HOUR_MINUTE_PATTERN})(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{HOUR_MINUTE_PATTERN})?)? *$"
    )
    date_part = rf"regexp_replace(regexp_extract({text}, '{pattern}', 1), '(\d)(st|nd|rd|th)', '\1')"
    time_part = f"coalesce(nullif(regexp_extract({text}, '{pattern}', 2), ''), '00:00')"
    formats = "['%Y-%m-%d %H:%M', '%Y/%m/%d %H:%M', '%Y%m%d %H:%M', '%d %b %Y %H:%M']"
    return f"try_strptime({date_part} || ' ' || {time_part}, {formats})"


def floor(grain: str, time: str) -> str:
    return f"CAST(date_trunc({grain}, {time}) AS TIMESTAMP)"


def day(time: str) -> str:
    return floor("'day'", time)


def floor_to_week(time: str) -> str:
    return (
        f"CAST(CAST({time} AS DATE) - CAST(dayofweek({time}) AS INTEGER) AS TIMESTAMP)"
    )


def utc_to_local(time: str, zone: str) -> str:
    return f"timezone({zone}, timezone('UTC', {time}))"


def time_batch_json(start_time: str) -> str:
    return (
        f"""'{{"time":"' || strftime({start_time}, '%Y-%m-%d %H:%M:%S') || ' UTC"}}'"""
    )


def split_records(table: str, separator: str) -> str:
    """Build a query that splits each record into ``fields``, null if its quoting is malformed."""
    field_pattern = rf'"(?:[^"]|"")*"|[^"{separator}\r\n]*'
    terminated_line = f"raw_line || '{separator}'"
    return f"""
    SELECT line_id, file_id,
        CASE WHEN regexp_full_match({terminated_line}, '(?:(?:{field_pattern})[{separator}])+') THEN
            list_transform(
                regexp_extract_all({terminated_line}, '({field_pattern})[{separator}]', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"')
                               ELSE nullif(f, '') END)
        END AS fields
    FROM {table}"""


def field_by_header(name: str) -> str:
    """Build an expression for the field at the last occurrence of ``name`` in ``header``."""
    return f"fields[len(header) + 1 - list_position(list_reverse(header), '{name}')]"


CSV_RECORDS_CTE = f"""
split AS ({split_records("csv_lines", ",")}),
records AS (
    SELECT *, first_value(fields) OVER file AS header, row_number() OVER file = 1 AS is_header
    FROM split WINDOW file AS (PARTITION BY file_id ORDER BY line_id)
)"""

SERIES_ENTRIES_CTE = """
sound AS (
    SELECT * FROM series_results
    WHERE tuples IS NULL OR 0 = len(list_filter(
        tuples, lambda t: t IS NULL OR len(t) <> coalesce(len(column_names), 0)))
),
tuple_rows AS (
    SELECT result_id, series_name, tag_list, column_names,
        generate_subscripts(tuples, 1) AS tuple_no, unnest(tuples) AS cells
    FROM sound
    UNION ALL
    SELECT result_id, series_name, tag_list, NULL, 0, NULL FROM sound WHERE tuples IS NULL
),
entries AS (
    SELECT result_id, tuple_no, entry_name, content
    FROM (
        SELECT result_id, tuple_no, 0 AS is_cell, generate_subscripts(tag_list, 1) AS place,
            unnest(tag_list).tag_name AS entry_name, unnest(tag_list).tag_text AS content
        FROM tuple_rows
        UNION ALL
        SELECT result_id, tuple_no, 1, generate_subscripts(column_names, 1),
            unnest(column_names), unnest(cells)
        FROM tuple_rows
    )
    WHERE entry_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY result_id, tuple_no, entry_name ORDER BY is_cell DESC, place DESC)
),
flat AS (
    SELECT result_id, tuple_no, series_name,
        max(content) FILTER (entry_name = 'time') AS "time",
        max(content) FILTER (entry_name = 'station') AS station,
        max(content) FILTER (entry_name = 'city') AS city,
        max(content) FILTER (entry_name = 'mast') AS mast,
        max(content) FILTER (entry_name = 'n') AS n,
        max(content) FILTER (entry_name = 'value') AS "value"
    FROM tuple_rows LEFT JOIN entries USING (result_id, tuple_no)
    GROUP BY ALL
)"""

REQUEST_KEYS_CTE = rf"""
requests AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(batch_text, '(\w+=\w[-:\w]*(;\w+=\w[-:\w]*)*)?') THEN 'pairs'
             WHEN json_valid(batch_text) AND regexp_matches(batch_text, '^\s*[{{]')
                  AND NOT regexp_matches(batch_text, ',\s*[}}]\s*$') THEN 'json'
        END AS notation
    FROM load_requests
),
members AS (
    SELECT request_id, place, split_part(pair, '=', 1) AS key,
        to_json(split_part(pair, '=', 2)) AS value
    FROM (
        SELECT request_id, unnest(string_split(batch_text, ';')) AS pair,
            generate_subscripts(string_split(batch_text, ';'), 1) AS place
        FROM requests WHERE notation = 'pairs' AND batch_text <> ''
    )
    UNION ALL
    SELECT request_id, generate_subscripts(json_keys(object), 1), unnest(json_keys(object)),
        unnest(json_extract(object, '$.*'))
    FROM (SELECT request_id, IF(notation = 'json', batch_text, '{{}}') AS object FROM requests)
),
request_keys AS (
    SELECT request_id, key, coalesce(CAST(value AS VARCHAR), 'null') AS as_json,
        value ->> '$' AS as_text,
        CASE WHEN key = 'time' AND regexp_full_match(
            as_text, '{DATE_PATTERN}([T ]{TIME_PATTERN}(Z| UTC|[+-]{HOUR_MINUTE_PATTERN})?)?')
        THEN TRY_CAST(as_text[:19] AS TIMESTAMP) - to_minutes(
            CASE as_text[20] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END * coalesce(
                60 * TRY_CAST(as_text[21:22] AS INTEGER) + TRY_CAST(as_text[24:25] AS INTEGER), 0))
        END AS start_time
    FROM members
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY place DESC) = 1
)"""

VALIDATED_REQUESTS_CTE = f"""
{REQUEST_KEYS_CTE},
shapes AS (
    SELECT request_id, count(*) AS key_count, max(start_time) AS batch_time
    FROM request_keys GROUP BY request_id
),
jobs AS (SELECT job_id, CASE WHEN grain IN {GRAINS} THEN grain END AS grain FROM job_defs),
checked AS (
    SELECT request_id, requests.job_id, grain, batch_time,
        CASE WHEN jobs.job_id IS NULL THEN 'unknown_job'
             WHEN notation IS NULL THEN 'unparseable'
             WHEN grain IS NULL THEN CASE WHEN key_count > 0 THEN 'expected_empty' END
             WHEN key_count IS DISTINCT FROM 1 THEN 'key_count'
             WHEN batch_time IS NULL THEN 'not_a_time'
             WHEN date_trunc(grain, batch_time) <> batch_time THEN 'not_rounded'
        END AS reason
    FROM requests LEFT JOIN shapes USING (request_id)
    LEFT JOIN jobs ON jobs.job_id = requests.job_id
)"""

PERIOD_READINGS_CTE = f"""
period_readings AS (
    SELECT grain, {floor("grain", "observed_at")} AS period_start, weather, value_num
    FROM (SELECT *, unnest(['hour', 'day', 'month', 'quarter', 'year']) AS grain FROM readings)
    WHERE observed_at IS NOT NULL
    UNION ALL
    SELECT NULL, NULL, weather, value_num FROM readings
),
periods AS (
    SELECT grain, period_start, count(*) AS readings, count(DISTINCT [weather]) AS weathers,
        CAST(sum(value_num) AS DECIMAL(20, 1)) AS total
    FROM period_readings GROUP BY ALL
)"""
