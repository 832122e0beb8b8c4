"""Tests for the cleaning rules and the star schema built from the cleaned readings."""

from dataclasses import replace
from datetime import date

import pytest

from skyledger.feed import STATION_DAY_KEYS, WEATHER, Feed
from skyledger.models import star
from skyledger.models.staging import (
    stage_readings,
    get_distinct_staged_values,
    staging_query,
)
from skyledger.operators.dimensions import date_dimension
from skyledger.operators.frames import create_small_dataframe
from skyledger.sources.tables import RAW_SCHEMA
from tests.awkward import generate_edge_case_tables
from tests.builders import multiset, day, raw, collect_rows

# Each case: a datatype, its versions as (value, ingestion day), and the expected value (None if dropped).
RULE_CASES = {
    "the latest version wins": ("TMAX", [(18, 2), (17, 4)], 17),
    "a null revision hides nothing": ("TMAX", [(50, 2), (None, 3)], 50),
    "an implausible revision withdraws the reading": (
        "TMAX",
        [(50, 2), (701, 3)],
        None,
    ),
    "a plausible revision restores it": ("TMIN", [(-701, 2), (3, 3)], 3),
    "the limit itself is plausible": ("TMIN", [(-700, 2)], -700),
    "amounts have no limit": ("PRCP", [(9999, 2)], 9999),
    "look-alike codes have no limit": ("tmax", [(9999, 2)], 9999),
    "a small reading needs no datatype": (None, [(5, 2)], 5),
    "a large one does": (None, [(701, 2)], None),
    "ties go to the greatest value": ("TMAX", [(1, 2), (2, 2), (2, 2)], 2),
    "an undated version is the latest": ("TMAX", [(1, None), (2, 9)], 1),
}


@pytest.mark.parametrize("rule", RULE_CASES)
def test_cleaning_rule(spark, rule):
    datatype, versions, expected_value = RULE_CASES[rule]
    staged_df = stage_readings(
        raw(
            spark,
            *[
                ("A", 1, datatype, value, ingestion_day)
                for value, ingestion_day in versions
            ],
        )
    )
    assert collect_rows(staged_df, "reading_value") == (
        multiset() if expected_value is None else multiset((expected_value,))
    )


def test_sql_view_and_single_shuffle_fact_match_staging(spark):
    source_df = create_small_dataframe(
        spark, generate_edge_case_tables(seed=2)["raw_observations"], RAW_SCHEMA
    )
    assert collect_rows(
        spark.sql(staging_query("{source}"), source=source_df)
    ) == collect_rows(stage_readings(source_df))
    pivoted_df = (
        stage_readings(source_df)
        .groupBy(*STATION_DAY_KEYS)
        .pivot("datatype", list(WEATHER.measures))
        .max("reading_value")
    )
    assert collect_rows(star.fact(source_df)) == collect_rows(
        star.with_surrogate_keys(pivoted_df)
    )


@pytest.mark.parametrize("column", STATION_DAY_KEYS)
def test_distinct_staged_values_match_staging(spark, column):
    case_ids = [None, *range(1, len(RULE_CASES))]
    rows = [
        (case_id and f"S{case_id}", case_id, datatype, value, ingestion_day)
        for case_id, (datatype, versions, _) in zip(case_ids, RULE_CASES.values())
        for value, ingestion_day in [*versions, (9999, 1)]
    ]
    source_df = raw(
        spark, *rows, ("no value", 50, "PRCP", None, 1), ("sound", 51, "TMAX", 1, 1)
    )
    assert collect_rows(get_distinct_staged_values(source_df, column)) == collect_rows(
        stage_readings(source_df).select(column).distinct()
    )


def test_fact_foreign_keys_match_dimension_keys(spark):
    source_df = raw(
        spark,
        ("A", 1, "TMAX", 1, 1),
        (None, 2, "AWND", 2, 2),
        ("B", None, "TMIN", 3, 3),
    )
    tables = star.dimensions(stage_readings(source_df), WEATHER, padded_names=False)
    tables[star.FACT] = star.fact(source_df).drop("station_id")

    assert collect_rows(tables["dim_station"], "station_id") == multiset(
        ("A",), ("B",), (None,)
    )
    assert collect_rows(
        star.join_dimensions(tables),
        "station_id",
        "date_day",
        "temp_max_c",
        "temp_min_c",
    ) == multiset(
        ("A", day(1), 1, None), (None, day(2), None, None), ("B", None, None, 3)
    )
    assert (
        tables[star.FACT].filter("station_key IS NULL OR date_key IS NULL").count() == 2
    )


def test_date_dimension_has_no_gaps_and_ends_one_day_after_max_date(spark):
    dates_df = create_small_dataframe(
        spark, [(date(2024, 2, 27),), (date(2024, 3, 2),), (None,)], "day date"
    )
    dim_date_rows = (
        date_dimension(dates_df, "day", padded_names=True).orderBy("date_day").collect()
    )

    assert [row.day_of_month for row in dim_date_rows] == [27, 28, 29, 1, 2, 3]
    assert tuple(dim_date_rows[-1])[2:] == (2024, 3, 3, 0, "Sunday   ", "March    ")


def test_fact_uses_custom_feed_measures_and_limit(spark):
    measures = {"o'clock": "late", "in": "boarded"}
    feed = Feed(
        "stop", "on", "kind", "n", "sent", measures=measures, limited=("in",), limit=9
    )
    rows = [
        (1, day(1), "o'clock", 50, day(1)),
        (1, day(1), "in", 10, day(1)),
        (2, day(1), "in", 9, day(1)),
    ]
    source_df = create_small_dataframe(
        spark, rows, "stop int, on date, kind string, n int, sent date"
    )
    assert collect_rows(
        star.fact(source_df, feed), "stop", "late", "boarded"
    ) == multiset((1, 50, None), (2, None, 9))


def test_feed_rejects_limit_on_unknown_measure():
    with pytest.raises(ValueError, match="limit"):
        replace(WEATHER, limited=("AWND",))
