"""Expected results of the warehouse load jobs, in DuckDB SQL."""

from collections.abc import Sequence

from batchload.jobs.common_sql import LOAD_TIME

COLUMNS = (
    "reading_id station_id obs_day city_name weather observed_at value_int value_num "
    "review_note dw_created dw_updated"
).split()
LOADED_COLUMNS = [name for name in COLUMNS if name not in ("review_note", "dw_created")]

AUDIT_COLUMN_EXPRS = f"""
    CAST(NULL AS VARCHAR) AS review_note, {LOAD_TIME} AS dw_created, {LOAD_TIME} AS dw_updated"""
_CHANGE_COLUMNS = f"{', '.join(COLUMNS[:8])}, {AUDIT_COLUMN_EXPRS}"
_CHANGES_SQL = f"SELECT {_CHANGE_COLUMNS} FROM reading_changes"
RANKED_CHANGES_SQL = f"SELECT {_CHANGE_COLUMNS}, change_id AS rank FROM reading_changes"


def build_merge_sql(
    source_sql: str,
    key: Sequence[str] = ("reading_id",),
    taken: Sequence[str] = LOADED_COLUMNS,
    insert: bool = True,
) -> str:
    """Build a query returning ``dw_readings`` merged with the highest-ranked source row per key."""
    join_condition = " AND ".join(f"d.{name} = w.{name}" for name in key)
    null_key_condition = " OR ".join(f"{name} IS NULL" for name in key)
    select_exprs = ", ".join(
        (
            f"IF(w.rank IS NULL, d.{name}, w.{name}) AS {name}"
            if name in taken
            else f"d.{name}"
        )
        for name in COLUMNS
    )
    return f"""
    WITH winners AS (
        SELECT * FROM ({source_sql})
        QUALIFY {null_key_condition}
            OR row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY rank DESC) = 1
    )
    SELECT {select_exprs} FROM dw_readings d LEFT JOIN winners w ON {join_condition}
    UNION ALL
    SELECT {", ".join(COLUMNS)} FROM winners w
    WHERE {insert} AND NOT EXISTS (SELECT 1 FROM dw_readings d WHERE {join_condition})"""


def _exclude_rows(condition: str) -> str:
    return f"SELECT * FROM dw_readings WHERE ({condition}) IS NOT TRUE"


_BATCH_DAY_CONDITION = "obs_day = TIMESTAMP '2024-03-10'"
_OBSERVED_DAY_CONDITION = "CAST(observed_at AS DATE) = DATE '2024-03-10'"

APPEND_SQL = f"SELECT * FROM dw_readings UNION ALL {_CHANGES_SQL}"
REPLACE_TABLE_SQL = _CHANGES_SQL
CLEAR_DAY_SQL = _exclude_rows(_BATCH_DAY_CONDITION)
REPLACE_DAY_SQL = f"{CLEAR_DAY_SQL} UNION ALL {_CHANGES_SQL}"
REPLACE_CITY_DAY_SQL = (
    _exclude_rows(f"{_BATCH_DAY_CONDITION} AND city_name = 'Velmora'")
    + f" UNION ALL {_CHANGES_SQL}"
)
REPLACE_OBSERVED_DAY_SQL = f"""
{_exclude_rows(_OBSERVED_DAY_CONDITION)} UNION ALL {_CHANGES_SQL} WHERE {_OBSERVED_DAY_CONDITION}"""

UPDATE_SQL = build_merge_sql(RANKED_CHANGES_SQL, insert=False)
UPSERT_SQL = build_merge_sql(RANKED_CHANGES_SQL)
UPSERT_COMPOSITE_KEY_SQL = build_merge_sql(
    RANKED_CHANGES_SQL, key=("obs_day", "reading_id")
)
UPSERT_ALL_COLUMNS_SQL = build_merge_sql(
    RANKED_CHANGES_SQL, taken=[*LOADED_COLUMNS, "review_note"]
)

APPEND_AFTER_LOOKUP_SQL = f"""
SELECT * FROM dw_readings
UNION ALL
SELECT c.* REPLACE (coalesce(nullif(c.city_name, ''), s.city) AS city_name)
FROM ({_CHANGES_SQL}) c JOIN stations s ON s.station_id = c.station_id"""

LATEST_READINGS_SQL = f"""
WITH loads AS (
    SELECT *, CASE WHEN received_at < '2024-03-01' THEN TIMESTAMP '2024-03-01'
                   WHEN received_at < '2024-03-11' THEN TIMESTAMP '2024-03-11'
                   ELSE {LOAD_TIME} END AS load_time,
        station_id IS NULL OR weather IS NULL AS keyless
    FROM readings
)
SELECT station_id, weather, reading_id, observed_at, value_num,
    IF(keyless, load_time, min(load_time) OVER (PARTITION BY station_id, weather)) AS dw_created,
    load_time AS dw_updated
FROM loads
QUALIFY keyless OR 1 = row_number() OVER (
    PARTITION BY station_id, weather ORDER BY load_time DESC, reading_id DESC)"""
