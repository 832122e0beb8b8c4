"""Test audits and fault detection on synthetic data with hand-computed expected results."""

import numpy as np
import pytest

from skyledger.analytics.faults import find_scale_error_periods
from skyledger.audits.deliveries import refetch_outcomes
from skyledger.audits.history import find_invalidated_readings
from skyledger.models.staging import clean_days
from tests.builders import (
    TRUNCATED_JSON,
    multiset,
    make_body,
    day,
    raw,
    responses,
    collect_rows,
)


def test_detects_tenfold_scale_errors_in_warm_and_cool_climates(spark):
    rng = np.random.default_rng(3)
    climates = {
        "warm": (20, 10),
        "cool": (4, -3),
        "highs only": (4.5,),
        "sound": (4, -3),
    }
    rows = []
    for station, means in climates.items():
        for day_num in range(200):
            scale = 10 if station != "sound" and 50 <= day_num < 80 else 1
            values = (round(scale * (mean + rng.uniform(-1, 1)), 1) for mean in means)
            rows += [
                (station, day_num, datatype, value, day_num)
                for datatype, value in zip(("TMAX", "TMIN"), values)
            ]

    periods = find_scale_error_periods(clean_days(raw(spark, *rows))).collect()

    assert sorted(row[:4] for row in periods) == [
        (name, day(50), day(79), 30) for name in ("cool", "highs only", "warm")
    ]
    assert all(
        row.scaled_temp_max_c == pytest.approx(climates[row.station_id][0], abs=0.5)
        for row in periods
    )


def test_counts_refetch_outcomes_per_lookback_day(spark):
    tmax, tmin = (1, "TMAX", 1), (1, "TMIN", 0)
    log_df = responses(
        spark,
        ("A", 1, 1, 1, 200, "{}"),
        ("A", 2, 1, 1, 200, make_body(tmax, tmin)),
        ("A", 3, 1, 1, 200, make_body(tmin, tmax)),
        ("A", 4, 1, 1, 200, make_body(tmax)),
        ("B", 1, 1, 1, 200, TRUNCATED_JSON),
        ("B", 1, 1, 2, 200, make_body(tmax)),
        ("B", 1, 1, 3, 200, "{}"),
        ("B", 2, 1, 4, 200, make_body(tmin)),
        ("B", 3, 1, 1, 500, "{}"),
        ("B", 4, 1, 1, 200, "{}"),
    )
    # Lookback days, response count, then counts by outcome: first, unchanged, filled, emptied and revised.
    expected = multiset(
        (0, 2, 2, 0, 0, 0, 0),
        (1, 1, 0, 0, 1, 0, 0),
        (2, 1, 0, 1, 0, 0, 0),
        (3, 2, 0, 0, 0, 1, 1),
    )
    assert collect_rows(refetch_outcomes(log_df.union(log_df))) == expected


def test_reading_is_invalidated_only_when_latest_version_is_out_of_range(spark):
    versions = {
        ("withdrawn", "TMAX"): [5, 6, 701, 9999, None],
        ("never good", "TMIN"): [-9999],
        ("restored", "TMAX"): [9999, 700],
        ("unlimited", "PRCP"): [1, 9999],
        ("uncoded", None): [1, 9999],
    }
    rows = [
        (station, 1, datatype, value, ingestion_day)
        for (station, datatype), values in versions.items()
        for ingestion_day, value in enumerate(values, 1)
    ]
    assert collect_rows(
        find_invalidated_readings(raw(spark, *rows)).drop("observation_date")
    ) == multiset(
        ("withdrawn", "TMAX", 9999, day(4), 6, day(2)),
        ("never good", "TMIN", -9999, day(1), None, None),
        ("uncoded", None, 9999, day(2), 1, day(1)),
    )
