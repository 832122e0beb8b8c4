"""Tests for imputation and break adjustment on a synthetic station network with known ground truth."""

from collections import Counter

import numpy as np
import pytest

from skyledger.analytics import breaks, network
from skyledger.models.staging import clean_days
from tests.builders import day, make_metadata, raw

NUM_DAYS = 300
STATION_COORDINATES = {f"S{i}": (50 + 0.02 * i, 8.0) for i in range(9)} | {
    "remote": (0.0, 0.0)
}


@pytest.fixture
def truth():
    """Return ground-truth temperatures: a shared weather signal, a fixed station offset and 0.5 degrees of noise."""
    rng = np.random.default_rng(7)
    weather = 10 * np.sin(np.arange(NUM_DAYS) / 58) + rng.normal(0, 4, NUM_DAYS)
    return {
        station: weather + rng.uniform(-3, 3) + rng.normal(0, 0.5, NUM_DAYS)
        for station in [*STATION_COORDINATES, "unplaced"]
    }


def observe(spark, series):
    rows = [
        (station, day_offset, "TMAX", round(value, 1), day_offset)
        for station, values in series.items()
        for day_offset, value in enumerate(values)
        if not np.isnan(value)
    ]
    rows_with_nulls = [
        (None, 1, "TMAX", 1, 1),
        ("S1", None, "TMAX", 1, 1),
        ("S1", 1, None, 1, 1),
        ("S1", 1, "TMAX", None, 999),
    ]
    metadata_df = make_metadata(
        spark,
        STATION_COORDINATES | {"no readings": (50.01, 8.0), "unplaced": (-999.9, None)},
    )
    return network.build_reporting_network(
        clean_days(raw(spark, *rows, *rows[::7], *rows_with_nulls)),
        metadata_df.union(metadata_df),
    )


def test_imputes_missing_days_despite_faulty_neighbour(spark, truth):
    observed = {station: values.copy() for station, values in truth.items()}
    for station in ("S4", "remote", "unplaced"):
        observed[station][100:160] = np.nan
    observed["S4"][20:23] = np.nan
    observed["S3"][110:120] += 12
    observed["S5"][[5, 50, 130]] = 650
    for values in observed.values():
        values[200:205] = np.nan

    result_rows = (
        network.impute_long_gaps(*observe(spark, observed))
        .orderBy("observation_date")
        .collect()
    )

    unimputed_counts = Counter(
        row.status for row in result_rows if row.estimate is None
    )
    assert unimputed_counts == {"no_model": 2 * 65, "neighbours_silent": 9 * 5}
    imputed_rows = [row for row in result_rows if row.status == "estimated"]
    assert [(row.station_id, row.observation_date) for row in imputed_rows] == [
        ("S4", day(n)) for n in range(100, 160)
    ]
    errors = np.abs([row.estimate for row in imputed_rows] - truth["S4"][100:160])
    assert errors.mean() < 0.6 and errors.max() < 2
    assert all(
        0.5 < row.typical_error < 1 and row.gap_days == 60 for row in imputed_rows
    )
    assert {row.neighbour_count for row in imputed_rows} == {7, 8}


def test_detects_and_adjusts_injected_shifts_at_correct_stations(spark, truth):
    injected_shifts = [
        ("S2", 100, 2.5),
        ("S2", 200, -1.5),
        ("S3", 105, 6.0),
        ("S7", 240, -2.0),
    ]
    observed = {station: values.copy() for station, values in truth.items()}
    for station, start, shift in injected_shifts:
        observed[station][:start] -= shift
    observed["S5"][[10, 11, 12, 150]] += 25
    observed["S6"][:140] = np.nan
    temperatures_df, neighbours_df = observe(spark, observed)

    result = breaks.find_breaks(temperatures_df, neighbours_df)

    break_rows = result.breaks.orderBy("station_id", "break_date").collect()
    assert [row.station_id for row in break_rows] == [
        station for station, _, _ in injected_shifts
    ]
    for row, (_, start, shift) in zip(break_rows, injected_shifts):
        assert abs((row.break_date - day(start)).days) <= 2
        assert row.shift == pytest.approx(shift, abs=0.3)

    adjusted_pdf = result.adjust(temperatures_df).orderBy("observation_date").toPandas()
    assert len(adjusted_pdf) == temperatures_df.count()
    assert set(adjusted_pdf.station_id[adjusted_pdf.adjustment != 0]) == {
        "S2",
        "S3",
        "S7",
    }
    assert set(adjusted_pdf.station_id[~adjusted_pdf.is_examined]) == {
        "remote",
        "unplaced",
    }
    for station in ("S2", "S3", "S7"):
        assert (
            np.abs(
                adjusted_pdf.adjusted_value[adjusted_pdf.station_id == station]
                - truth[station]
            ).mean()
            < 0.25
        )


def test_network_wide_shift_is_not_reported_as_break(spark, truth):
    shifted = {
        station: values + 5 * (np.arange(NUM_DAYS) > 150)
        for station, values in truth.items()
    }
    assert breaks.find_breaks(*observe(spark, shifted)).breaks.isEmpty()


def test_implausibly_large_shift_does_not_mask_real_break(spark, truth):
    truth["S2"][:60] += 20
    truth["S2"][250:] += 1.5
    (break_row,) = breaks.find_breaks(*observe(spark, truth)).breaks.collect()
    assert (
        break_row.station_id == "S2"
        and abs((break_row.break_date - day(250)).days) <= 2
    )
