"""Build test input tables: hand-written rows, empty tables and samples with injected edge cases.

All text and IDs in this module are synthetic, including the corrupted values.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from martkit.session import ROWS_PER_TASK_SETTING
from martkit.sources.tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
# Force the large-data code paths on small tables: split groups and disable broadcast joins.
LARGE_DATA_SETTINGS = {
    ROWS_PER_TASK_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write tables to Parquet from dicts or sequences in column order; omitted values are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def is_number(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def read_points(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the points with ten finite features, sorted by ID, and their feature matrix."""
    rows = [
        row
        for row in read_rows(data_dir, "labeled_points")
        if len(row["features"] or ()) == 10 and all(map(is_number, row["features"]))
    ]
    points = pd.DataFrame(rows).sort_values("point_id", ignore_index=True)
    return points, np.array(points.features.tolist())


def split_tokens(text: str | None) -> list[str]:
    return re.findall(r"\S+", (text or "").lower(), re.ASCII)


_AMOUNTS = [None, NAN, INF, -INF, 0.0, -0.0, -2.5, 0.5, 2.5, 20.0, 100.0, 54321.75]
_CODES = [None, 0, -1, 99, 2**31, -(2**31), 2**40]
_IDS = [0, -7, 2**31, 2**62, -(2**62)]
_TRIP_TIMES = [
    None,
    at("1969-12-31 23:59:59.500000"),
    at("2019-12-31 23:59:59.999999"),
    at("2020-01-01 00:00:00"),
    at("2020-01-31 12:00:00.000001"),
    at("2020-03-08 02:30:00"),
    at("2021-11-07 01:30:00"),
    at("2021-11-07 01:35:00"),
    at("2021-12-31 23:59:59.999999"),
    at("2022-01-01 00:00:00"),
]
_EVENT_TIMES = [
    None,
    at("1969-12-31 23:59:57.250000"),
    at("1970-01-01 00:00:00"),
    at("2021-06-15 18:10:00"),
    at("2021-06-15 18:10:10"),
    at("2021-06-15 18:10:20.000001"),
    at("2021-06-15 18:10:29.999999"),
    at("2031-01-01 00:00:00"),
]
_LINES = [
    "",
    " ",
    "a  b c ",
    'say "the" \\ thing, twice',
    "two\nlines\r\nor three\r",
    "tab\tand\u00a0no-break",
    "Ärger ΟΔΟΙ Straße 😀 𝒳",
    "+15 -0 007 1234567890123456789 ٣ 4.5",
    "\ufeffhello world",
]
_TRIP_VALUES = {
    **dict.fromkeys(
        ["vendorid", "pulocationid", "dolocationid", "payment_type"], _CODES
    ),
    **dict.fromkeys(
        ["passenger_count", "ratecodeid"], [*_AMOUNTS, 99.0, 2147483647.5, 3e9]
    ),
    **dict.fromkeys(
        ["trip_distance", "fare_amount", "tip_amount", "total_amount"], _AMOUNTS
    ),
    **dict.fromkeys(["extra", "tolls_amount"], _AMOUNTS),
    "store_and_fwd_flag": [
        None,
        "",
        " ",
        " y",
        "n\t",
        '"',
        ",",
        "a\nb",
        "\\",
        "null",
        "ÿ",
    ],
}
_EDGE_CASE_VALUES = {
    "yellow_trips": {
        **_TRIP_VALUES,
        **dict.fromkeys(["tpep_pickup_datetime", "tpep_dropoff_datetime"], _TRIP_TIMES),
    },
    "green_trips": {
        **_TRIP_VALUES,
        **dict.fromkeys(["lpep_pickup_datetime", "lpep_dropoff_datetime"], _TRIP_TIMES),
    },
    "taxi_zones": dict.fromkeys(
        ["borough", "zone_name", "service_zone"], [None, "", "unknown"]
    ),
    "access_log": {
        "line": [
            *_LINES,
            '10.0.0.1 - - [01/Jun/2021:00:00:00 +0000] "GET /é" 200 - "-" "x" more',
            '10.0.0.1 - "-" [01/Jun/2021:00:00:00 +0000] "GET /" 200 12-3 "-" "x"',
            '10.0.0.1 - "u" [01/Jun/2021:00:00:00 +0000] "GET /$1" 200 1234567890123456789 "-" "x"',
        ]
    },
    "flight_lines": {
        "line": [
            "",
            " ",
            '"date",carrier',
            "2021-02-30,AA,1,XYZ,1,2,0,",
            "2021-2-03,AA,1,XYZ,1,2,0,",
            '"2021-02-03",AA,1,XYZ,"+5",NA,0,"a ""b"", c"',
            "2021-02-03,AA,1,XYZ, 5,1,0,",
            "2021-02-03,AA,1,XYZ,1234567890,1,0,",
            "2021-02-03,AA,1,XYZ,,,0",
            "2021-02-03,AA,1,XYZ,,,0,,",
            "#2021-02-03,AA,1,XYZ,1,1,0,",
        ]
    },
    "page_views": {
        "view_ts": _EVENT_TIMES,
        "url": [
            None,
            "",
            "?",
            "/a?x=1&&x=&y#z?q=1",
            "/a#b?c=d",
            "/a?=&=1&é==2",
            "/a?x=1\n&y",
        ],
        "status_code": [None, 0, -1, 404],
        "zip_code": [None, 0, -1],
        "account_id": [None, *_IDS],
    },
    "chat_lines": {
        "sent_ts": _EVENT_TIMES,
        "account_id": [None, *_IDS],
        "line": [None, *_LINES],
    },
    "accounts": {
        "handle": [None, "", " ", "a", "b", "ab", "aab", "Ab1", "a😀", "a1\n"]
        + ["ashcraft", "ashcroft"],
        "full_name": [None, "", " \t ", "éva  ÖST-o'neil\t3rd", "ñu ǆ", "😀 x"],
        "age": [None, 0, -1, 2**31 - 1],
        "invited_by": [None, 1, 2, 3, *_IDS],
        "interests": [
            None,
            [],
            [None],
            ["b", "B", " b", "b", None, "", "😀", "\uffee"],
        ],
        "profile_json": [
            None,
            " \t",
            "{}",
            "[]",
            "null",
            '[{"visits": 1}]',
            '{"visits": 1} x',
            "{'visits': 1}",
            '{"visits": 1.5, "Visits": 2}',
            '{"visits": 9223372036854775808}',
            '{"verified": "true", "rare": null}',
            '{"address": [], "aka": {}}',
            '{"address": {"city": "\\u00e9\\n"}, "aka": [null, "x"], "visits": null}',
        ],
    },
    "followers": {
        "src_id": _IDS,
        "dst_id": _IDS,
        "weight": [None, NAN, INF, -1.0, 0.0],
    },
    "movie_ratings": {
        "account_id": _IDS,
        "movie_id": _IDS,
        "rating": [None, NAN, INF, 0.0, -1.0],
        "rated_ts": _TRIP_TIMES,
    },
    "labeled_points": {
        "features": [None, [], [1.0] * 9, [1.0] * 11, [0.0] * 10]
        + [[1.0] * 9 + [last] for last in (None, NAN, INF, -INF)],
        "binary_label": [None, 2, -1],
        "class_label": [None, 7],
        "response": [None, NAN, INF],
        "batch_no": [-3, 40],
    },
    "documents": {"text": [None, *_LINES], "lang": [None]},
    "labels": {"quality": [None, 2]},
}
# Each value is assigned to a third of its table's rows to simulate data skew.
_HOT_VALUES = {
    "yellow_trips": {"pulocationid": 117, "fare_amount": 7.5},
    "green_trips": {"pulocationid": 117},
    "page_views": {"account_id": 42, "url": "/"},
    "chat_lines": {"account_id": 42},
    "accounts": {"invited_by": 42},
    "followers": {"src_id": 42, "dst_id": 7},
    "movie_ratings": {"account_id": 42},
}
_TABLES_WITH_DUPLICATES = (
    "yellow_trips",
    "green_trips",
    "page_views",
    "followers",
    "movie_ratings",
)


def inject_edge_cases(table_name: str, rows: list[dict]) -> list[dict]:
    """Return ``rows`` shuffled, with hot keys, edge-case values and, where allowed, duplicates."""
    rng = random.Random(table_name)
    if table_name == "page_views":
        # Redeliveries of a view must stay identical, so deduplicate first and add duplicates last.
        rows = list({row["view_id"]: row for row in rows}.values())
    for column, value in _HOT_VALUES.get(table_name, {}).items():
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = value
    for column, values in _EDGE_CASE_VALUES.get(table_name, {}).items():
        values = values * max(1, len(rows) // (20 * len(values)))
        for row, value in zip(rng.sample(rows, len(values)), values):
            row[column] = value
    if table_name in _TABLES_WITH_DUPLICATES:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 10)
    return rng.sample(rows, len(rows))
