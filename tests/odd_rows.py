"""Edge-case and out-of-range rows for the source tables.

All data is synthetic, including the passwords and the corrupt records.
"""

from __future__ import annotations

from decimal import Decimal

from tests.support import at

_EARLY = at("1500-02-28 23:59:59.999999")
_LATE = at("9000-12-31 12:00")
_NOON = at("2024-03-10 12:00")
_MIDNIGHT = at("2024-03-10")
_NO_SUCH_HOUR = at("2024-03-10 02:30")
_MAX_INT64 = 2**63 - 1
_EDGE_CASE_TEXT = ' #a,b=c "d" \\\r\n\té🌧 '


def _assign_negative_ids(id_column: str, rows: list[dict], **defaults) -> list[dict]:
    return [
        {id_column: -index, **defaults, **row}
        for index, row in enumerate(rows, start=1)
    ]


def _files(*files: list[str]) -> list[dict]:
    """Build raw line records with ``line_id`` values interleaved across files."""
    return [
        {
            "line_id": position * 100 - file_number,
            "file_id": -file_number,
            "raw_line": record,
        }
        for file_number, records in enumerate(files, start=1)
        for position, record in enumerate(records)
    ]


def _pairs_to_dicts(
    name_field: str, text_field: str, *pairs: tuple | None
) -> list[dict | None]:
    return [pair and {name_field: pair[0], text_field: pair[1]} for pair in pairs]


_READINGS = [
    {},
    {"observed_at": _EARLY, "station_id": -1, "value_int": _MAX_INT64},
    {"observed_at": _LATE, "city": " ", "value_float": float("inf")},
    {
        "observed_at": _NO_SUCH_HOUR,
        "city": _EDGE_CASE_TEXT,
        "weather": "",
        "note": _EDGE_CASE_TEXT,
    },
    {
        "observed_at": _MIDNIGHT,
        "city": "7",
        "value_int": _MAX_INT64,
        "value_float": float("nan"),
    },
    {"observed_at": _MIDNIGHT, "city": "7", "value_int": _MAX_INT64},
    {
        "observed_at": at("2024-03-16"),
        "station_id": -2,
        "value_num": Decimal("-999999999.9"),
    },
]
_STORED = [
    {},
    {"reading_id": -1, "review_note": _EDGE_CASE_TEXT},
    {"reading_id": -1, "obs_day": _NOON, "observed_at": _NO_SUCH_HOUR},
    {"reading_id": -2, "obs_day": _MIDNIGHT, "city_name": "Velmora "},
    {
        "reading_id": -5,
        "obs_day": _MIDNIGHT,
        "city_name": "7",
        "observed_at": _MIDNIGHT,
    },
    {"reading_id": _MAX_INT64, "obs_day": _LATE},
]
_CHANGES = [
    {},
    {"reading_id": -1, "obs_day": _EARLY, "city_name": "", "station_id": -1},
    {"reading_id": -1, "obs_day": _NOON},
    {"reading_id": _MAX_INT64, "city_name": _EDGE_CASE_TEXT, "observed_at": _LATE},
    {"reading_id": -_MAX_INT64},
]
_CELLS = [
    None,
    (None, "1"),
    ("city", "x"),
    ("city", None),
    ("!", "2"),
    ("?", " .5 "),
    ("value", ""),
]
_REPORTS = [
    {},
    {
        "day_text": "31st Dec 2023T23:59+14:00",
        "num_days": 2**31 - 1,
        "zip_code": "1\n2",
        "cells": [],
    },
    {
        "day_text": "\t2024-01-01",
        "num_days": -(2**31),
        "amount_text": "\x0b1e2\f",
        "caption": "'_'",
    },
    {
        "num_days": -738_960,
        "caption": _EDGE_CASE_TEXT,
        "cells": _pairs_to_dicts("cell_name", "cell_text", *_CELLS),
    },
    {
        "day_text": "20240230",
        "cells": _pairs_to_dicts("cell_name", "cell_text", ("time", None)),
    },
]
_TAGS = _pairs_to_dicts(
    "tag_name",
    "tag_text",
    None,
    ("station", "a"),
    ("station", " "),
    ("city", _EDGE_CASE_TEXT),
)
_TIME = "2024-03-10T02:30:00Z"
_RESULTS = [
    {},
    {"series_name": "s", "tag_list": _TAGS, "column_names": ["city", "station"]},
    {"series_name": "s", "tag_list": _TAGS, "tuples": [[], []]},
    {"series_name": "s", "column_names": ["time"], "tuples": [[_TIME], None]},
    {
        "series_name": "blank and empty cities",
        "column_names": ["time", "city", "value"],
        "tuples": [[_TIME, city, "1"] for city in (" ", "", None, "[EMPTY]")],
    },
    {
        "series_name": "",
        "tag_list": _TAGS,
        "column_names": ["value", None, "time", "n", "value"],
        "tuples": [
            ["1", "x", _TIME, "9" * 19, "-0.005"],
            ["1", "x", _TIME, "+1", "1" * 17],
        ],
    },
]
_STATIONS = [
    {
        "time_zone": "+05:30",
        "driver_class": "A:::ÉB-cD",
        "city": "7",
        "uplink": {"spares": [None]},
    },
    {
        "time_zone": "Pacific/Chatham",
        "driver_class": "",
        "city": _EDGE_CASE_TEXT,
        "uplink": {"proxy": {}},
    },
    {"city": ""},
]
_JOBS = [
    {"job_id": ""},
    {
        "job_id": _EDGE_CASE_TEXT,
        "grain": "week",
        "time_zone": "?",
        "schedule": "always",
    },
    {
        "job_id": "self",
        "upstream_job_id": "self",
        "config_json": '{"a": [[{"passwd": "fake"}]]}',
    },
    {"job_id": "future", "grain": "day", "schedule": "once", "active_from": _LATE},
    {"job_id": "ahead", "grain": "hour", "schedule": "once", "lag_secs": -(2**31)},
    {"job_id": "ancient", "grain": "year", "schedule": "once", "active_from": _EARLY},
]
_RUNS = [
    {"status": "success"},
    {
        "status": "error",
        "started_at": _NOON,
        "ended_at": _MIDNIGHT,
        "queued_at": _EARLY,
    },
    {"status": "Running", "batch": "not json"},
]
_EVENTS = [
    {"run_id": -1, "status": "error", "event_at": _NOON, "rows_processed": 5},
    {"run_id": -2, "status": "success", "event_at": _MIDNIGHT},
    {"run_id": -9, "status": "?", "event_at": _LATE, "message": _EDGE_CASE_TEXT},
]
_REQUESTS = [
    {},
    {"job_id": "", "batch_text": ""},
    {"job_id": _EDGE_CASE_TEXT, "batch_text": "\n{}\n"},
    {"job_id": "ancient", "batch_text": "time=x;time=1500-01-01T05:30:00-18:30"},
    {"job_id": "ancient", "batch_text": "time=1500-01-01"},
    {"job_id": "ancient", "batch_text": "time=9999-01-01"},
    {"batch_text": "city=Velmora;day=9999-12-31"},
    {
        "job_id": "ahead",
        "batch_text": '{"time": 1, "time": "2024-03-10T07:30:00+05:30"}',
    },
    {"batch_text": '{"city": 7, "day": "2024-03-10"}'},
    {"batch_text": '{"city": "Velmora ", "day": "2024-03-10"}'},
    {"batch_text": '{"city": "7", "day": "2024-03-10 00:00:00"}'},
    {"batch_text": '{"": null, "é": {"b": [1.5, "🌧"], "a": true}}'},
]

EDGE_CASE_ROWS = {
    "readings": _assign_negative_ids("reading_id", _READINGS, received_at=_NOON) * 2,
    "dw_readings": [
        {"dw_created": _NOON, "dw_updated": at("2024-03-12"), **row} for row in _STORED
    ],
    "reading_changes": _assign_negative_ids("change_id", _CHANGES) * 2,
    "csv_lines": _files(
        [
            "attribute,value_numeric,attribute,,id",
            'a,-0.05,"b\n",x,+1',
            "",
            '"",,"""",,,surplus',
        ],
        ["remark,day", '" \\\n\n,",#', "remark,day"],
        ["id,attribute,value_numeric", "1,a,1", '2,"open,1', "9223372036854775808,a,1"],
        ['id,da"y', "1,2"],
        ["id,day", "1\n2"],
        ["id,day", '1,"open', 'closed"'],
        [""],
    ),
    "psv_lines": _files(
        [
            "-1|2024-03-10 02:30:00|#first|1|1|1",
            '|1500-01-01|"a@b\n|"|||',
            '-7||""|[NULL]||',
        ],
        ["-1|2024-03-10 02:30:00|#first|2|2|2", "-7|2024-03-10|a|1|1|1"],
        [
            '1|2024-03-10|2" snow|1|1|1',
            "1|2024-03-10| |1e2|.5|x",
            '1|2024-03-10|4" snow|1|1|1',
            "",
        ],
    ),
    "field_reports": _assign_negative_ids("report_id", _REPORTS) * 2,
    "series_results": _assign_negative_ids("result_id", _RESULTS),
    "stations": _assign_negative_ids("station_id", _STATIONS),
    "job_defs": _JOBS,
    "job_runs": _assign_negative_ids(
        "run_id", _RUNS, job_id="", batch="{}", created_at=_NOON, updated_at=_NOON
    ),
    "run_events": _assign_negative_ids("event_id", _EVENTS, job_id="", batch="{}") * 2,
    "load_requests": _assign_negative_ids("request_id", _REQUESTS, requested_at=_NOON)
    * 2,
}
