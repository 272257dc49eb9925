"""DuckDB SQL for the expected results of the cleaning jobs."""

from batchload.jobs.common_sql import (
    LOAD_TIME,
    day,
    floor,
    number,
    floor_to_week,
    tag_key,
    tag_value,
    parse_form_timestamp,
    zip5,
)


def _last_cell(name: str) -> str:
    return (
        f"list_filter(cells, lambda c: c.cell_name = '{name}')[-1].cell_text AS {name}"
    )


def _truncate_time(resolution: str) -> str:
    start = (
        floor_to_week("typed")
        if resolution == "week"
        else floor(f"'{resolution}'", "typed")
    )
    return f"CAST({start} AS VARCHAR) AS to_{resolution}"


def _to_snake_case(text: str) -> str:
    split_acronyms = rf"regexp_replace({text}, '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g')"
    split_words = (
        rf"regexp_replace({split_acronyms}, '([a-z0-9])([A-Z])', '\1_\2', 'g')"
    )
    return f"lower(replace({split_words}, '-', '_'))"


CLEAN_REPORTS_SQL = f"""
SELECT report_id, {day(parse_form_timestamp("day_text"))} AS day, {zip5("zip_code")} AS zip_code,
    nullif(caption, '') AS caption, {LOAD_TIME} AS dw_created, {LOAD_TIME} AS dw_updated
FROM field_reports"""

CONFORMED_CELLS_SQL = f"""
SELECT report_id, {", ".join(map(_last_cell, ["city", "weather", "depth", "pressure"]))}
FROM field_reports"""

TRUNCATED_DATES_SQL = f"""
SELECT report_id,
    {", ".join(map(_truncate_time, ["minute", "hour", "day", "week", "month", "quarter", "year"]))}
FROM (SELECT report_id, {parse_form_timestamp("day_text")} AS typed FROM field_reports)"""

PERIOD_STARTS_SQL = f"""
SELECT reading_id, {floor("'hour'", "observed_at")} AS hour_start,
    {day("observed_at")} AS day_start, {floor("'month'", "observed_at")} AS month_start,
    {floor("'quarter'", "observed_at")} AS quarter_start,
    {floor("'year'", "observed_at")} AS year_start
FROM readings"""

SENTINELS_TO_NULL_SQL = """
SELECT reading_id, nullif(nullif(city, ''), '[NULL]') AS city,
    nullif(nullif(weather, ''), '[NULL]') AS weather, nullif(nullif(note, ''), '[NULL]') AS note,
    nullif(value_int, -1) AS value_int, value_num
FROM readings"""

ZIP_CODES_SQL = (
    f"SELECT report_id, zip_code, {zip5('zip_code')} AS zip5 FROM field_reports"
)

CAPTION_TAGS_SQL = f"""
SELECT report_id, {tag_key("caption")} AS tag_key, {tag_value("caption")} AS tag_value
FROM field_reports"""

NUMERIC_AMOUNTS_SQL = f"""
SELECT report_id, {number("amount_text")} IS NOT NULL AS is_numeric,
    {number("amount_text")} AS number
FROM field_reports"""

SNAKE_CASE_NAMES_SQL = f"""
SELECT station_id, regexp_replace(driver_class, '(?s)^.*::', '') AS base_name,
    {_to_snake_case("base_name")} AS snake_name, replace({_to_snake_case("driver_class")}, '::', '_') AS feed_name
FROM stations"""

MASKED_UPLINKS_SQL = """
SELECT station_id, uplink.host AS host, IF(uplink IS NULL, NULL, 'X') AS password,
    uplink.proxy.host AS proxy_host, IF(uplink.proxy IS NULL, NULL, 'X') AS proxy_passwd,
    IF(uplink.spares IS NULL, NULL, coalesce(
        array_to_string(list_transform(uplink.spares, lambda spare: spare.password), ','), ''
    )) AS spare_passwords
FROM stations"""

MASKED_CONFIG_STRINGS_SQL = r"""
WITH RECURSIVE nodes AS (
    SELECT job_id, CAST([] AS VARCHAR[]) AS steps, TRY_CAST(config_json AS JSON) AS node,
        false AS in_array
    FROM job_defs WHERE json_valid(config_json) AND regexp_matches(config_json, '^\s*[{]')
    UNION ALL
    SELECT job_id, list_append(steps, step),
        IF(step IN ('password', 'passwd') AND NOT in_array, to_json('X'), child), in_array
    FROM (
        SELECT job_id, steps, in_array OR is_array AS in_array,
            unnest(IF(is_array, CAST(range(CAST(json_array_length(node) AS BIGINT)) AS VARCHAR[]),
                      json_keys(node))) AS step,
            unnest(IF(is_array, json_extract(node, '$[*]'), json_extract(node, '$.*'))) AS child
        FROM (SELECT *, json_type(node) = 'ARRAY' AS is_array FROM nodes)
    )
)
SELECT job_id, array_to_string(steps, '/') AS path, node ->> '$' AS content
FROM nodes WHERE json_type(node) = 'VARCHAR'"""

TRANSFORMED_READINGS_SQL = """
SELECT reading_id, coalesce(nullif(city, ''), 'unknown') AS city,
    nullif(value_int, -1) AS value_int, value_num, (value_int = -1) IS TRUE AS unmeasured,
    CAST(NULL AS VARCHAR) AS pressure, CAST(value_num * 1.8 + 32 AS DECIMAL(13, 2)) AS fahrenheit,
    (value_int <> -1 AND value_num IS NOT NULL) IS TRUE AS complete
FROM readings"""
