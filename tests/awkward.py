"""Small input tables made mostly of edge cases. All data, including malformed text, is synthetic."""

import json
import math
import random
from datetime import timedelta

from pyspark.sql import SparkSession

from skyledger.operators.frames import create_small_dataframe
from skyledger.sources.tables import SCHEMAS, table_path
from tests.builders import TRUNCATED_JSON, day, make_document_row, exact, midnight

EVENT_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
)

_STATIONS = [
    "007",
    "7",
    "A",
    "A ",
    "a",
    "",
    "a/b=c:%",
    "Zürich-1",
    "\U0001f326",
    "Ａ",
    "L" * 300,
]
_CODES = ["TMAX", "TMIN", "PRCP", "SNOW"] * 3 + ["AWND", "tmax", "PRCP ", "", None]
_VALUES = [
    0,
    0.5,
    1,
    -1,
    12.3455,
    -12.3455,
    20,
    35,
    700,
    -700,
    700.000000001,
    -9999,
    123456789012,
    None,
]
_MALFORMED_BODIES = [
    TRUNCATED_JSON,
    "",
    " ",
    "[]",
    "[{}]",
    "null",
    "7",
    '"text"',
    "<html></html>",
    "{}{}",
    '{"results": "none"}',
]
_EMPTY_BODIES = [
    "{}",
    '{"results": null}',
    '{"results": []}',
    '\n{"Results": [{}], "metadata": 3}\n',
]
_DATE_TEXTS = ["2023-03-01", " 2023-03-02 ", "2024-02-29"] * 3 + [
    "2023-02-29",
    "2023-3-1",
    "2023-03-01\n",
    "",
    None,
]
_VALUE_TEXTS = [
    "1",
    " 12.5 ",
    "+3.50",
    "-.5",
    "5.",
    "1.25e1",
    "0.1234567895",
    "1e28",
    None,
    "1e29",
    "1,5",
    "NaN",
    "٣",
]
_COORDINATES = [
    (10.0, 179.99),
    (10.01, -179.98),
    (10.2, -179.9),
    (0.0, 0.0),
    (None, 5.0),
    (-999.9, -999.9),
]


def write_tables(
    spark: SparkSession, data_dir: str, tables: dict[str, list[tuple]]
) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in {**SCHEMAS, "events": EVENT_SCHEMA}.items():
        create_small_dataframe(spark, tables.get(name, []), schema).coalesce(
            2
        ).write.parquet(table_path(spark, data_dir, name))
    return data_dir


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_tuple(*options: list) -> tuple:
        return tuple(map(choice, options))

    days = [-400, -93, -92, -91, -2, -1, 0, 1, 2, 7, 8, 9, 10, 11, None]
    raw_rows = [
        random_tuple([*_STATIONS, None], days, _CODES, _VALUES, days)
        for _ in range(1500)
    ]
    for station in _STATIONS[:8]:
        for day_number in range(-60, -20):
            raw_rows.append(
                (
                    station,
                    day_number,
                    "TMAX",
                    choice([5] * 20 + [20, 20.1, -10.1, 150, None]),
                    day_number,
                )
            )
            raw_rows.append(
                (
                    station,
                    day_number,
                    "PRCP",
                    choice([0] * 20 + [0.999, 1, -0.1, None]),
                    day_number,
                )
            )
    metadata_rows = [
        (
            i,
            *random_tuple(
                _STATIONS[1:],
                [day(-900), day(-40), day(1), day(9)],
                ["n", "N", None],
                ["x", "unknown", None],
            ),
            *choice(_COORDINATES + _COORDINATES[:3] * 3),
            *random_tuple([1.0, math.nan, None], ["r", None]),
        )
        for i in range(40)
    ]
    review_options = [
        _STATIONS,
        list(map(day, days[:-1])),
        _CODES[:-1],
        list(map(exact, _VALUES)),
        [True, False, None],
    ]
    timestamps = [
        midnight(1),
        midnight(2),
        midnight(2) - timedelta(microseconds=1),
        None,
    ]
    event_values = [1.5, -3.0, 1e300, math.nan, math.inf, -math.inf, None]
    return {
        "raw_observations": [
            (s, day(observed), c, exact(v), day(ingested))
            for s, observed, c, v, ingested in raw_rows + raw_rows[:200]
        ],
        "bronze_objects": [
            make_document_row(
                station,
                day_number,
                _random_body(rng, day_number),
                choice([day_number, 8, 9]),
            )
            for station in _STATIONS
            for day_number in (-2, 1, 7, 8, 9, 10)
            if rng.random() < 0.8
        ],
        "api_responses": _random_requests(rng),
        "station_list": list(
            enumerate([*_STATIONS[:-3], *_STATIONS[-2:], "A", "never heard of"])
        ),
        "station_metadata": metadata_rows + metadata_rows[:5],
        "reload_rows": [
            (
                line_number,
                *random_tuple(
                    [*_STATIONS, None], _DATE_TEXTS, _CODES, _VALUE_TEXTS, _DATE_TEXTS
                ),
            )
            for line_number in range(150)
        ],
        "reading_reviews": [(i, *random_tuple(*review_options)) for i in range(80)],
        "datatype_catalog": [
            ("TMAX", "", "", exact(-1), exact(35)),
            ("PRCP", "", None, exact(0), None),
            ("X", "", "", None, None),
        ],
        "events": [
            (
                event_id,
                *random_tuple(
                    timestamps, [1, -2, None], ["a", "A", "", None], event_values
                ),
            )
            for event_id in range(200)
        ],
    }


def _random_body(rng: random.Random, day_number: int) -> str:
    if rng.random() < 0.35:
        return rng.choice(_MALFORMED_BODIES + _EMPTY_BODIES * 2)
    timestamp = midnight(day_number).isoformat()
    edge_case_dates = [
        midnight(1).isoformat(),
        timestamp[:10],
        timestamp + "Z",
        timestamp[:11] + "24:00:00",
        "2023-02-30",
        5,
        None,
    ]
    field_options = {
        "date": [timestamp] * 8 + edge_case_dates,
        "datatype": _CODES,
        "value": [
            *_VALUES,
            "4.5",
            "-1e2",
            " 4",
            "+4",
            "4 mm",
            "NaN",
            "",
            True,
            [1],
            {"n": 1},
            1e16,
        ],
        "note": ["schnee\n☃", 1, False, None, [], {}],
    }
    records = [
        {
            name: rng.choice(options)
            for name, options in field_options.items()
            if rng.random() < 0.93
        }
        for _ in range(rng.randint(1, 5))
    ]
    records += rng.choice([[], [], records[:1], [None], [3, "text", []]])
    metadata = {
        "resultset": {"count": rng.choice([1, len(records), 1000, "1000", None])}
    }
    return json.dumps(
        {"metadata": metadata, "results": records},
        ensure_ascii=False,
        indent=rng.choice([None, 1]),
    )


def _random_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for station in _STATIONS:
        for run_day in (1, 3, 4, 5, 7, 10):
            for target_day in range(run_day - 4, run_day + 1):
                for attempt in rng.sample(range(5), rng.randint(0, 3)):
                    status = rng.choice([200, 200, 200, 304, 399, 400, 429, 503, None])
                    requested_at = midnight(run_day) + timedelta(
                        minutes=rng.randrange(0, 35, 5)
                    )
                    body = None if status is None else _random_body(rng, target_day)
                    rows.append(
                        (
                            station,
                            day(run_day),
                            day(target_day),
                            attempt,
                            requested_at,
                            status,
                            rng.randint(1, 50),
                            body,
                        )
                    )
    return rows + rng.sample(rows, 60)
