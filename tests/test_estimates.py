"""Validate sketch estimates against exact results and models against held-out data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.analytics import climate, faults, forecast
from skyledger.audits import profiles
from skyledger.feed import TEMPERATURES
from skyledger.models.staging import clean_days, clean_readings
from skyledger.operators.frames import create_small_dataframe
from skyledger.queries import analytics, audits
from skyledger.sources.tables import SCHEMAS, read_table
from tests.awkward import generate_edge_case_tables, write_tables
from tests.builders import day, raw, readings, collect_rows
from tests.comparison import run_sql

EDGE_CASE_ROWS = [
    (None, 130, "TMAX", 1, 1),
    ("A", None, "TMAX", 1, 1),
    ("A", 9, "TMIN", None, 99),
    ("A", 150, "TMAX", 99, None),
]


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def tables(request, spark, medium_tables, tmp_path_factory):
    if request.param == "ordinary":
        return medium_tables
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("awkward")),
        generate_edge_case_tables(seed=4),
    )


def run_exact_query(tables, sql) -> pd.DataFrame:
    return run_sql(tables, sql).to_pandas()


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact_counts = run_exact_query(
        tables,
        """SELECT coalesce(month, 'all') AS period, count(*) AS row_count, count(DISTINCT station_id) AS stations,
                  count(DISTINCT (station_id, observation_date, datatype)) AS readings
           FROM (SELECT * EXCLUDE (ingestion_date), strftime(observation_date, '%Y-%m') AS month FROM raw_observations)
           WHERE COLUMNS(*) IS NOT NULL GROUP BY ROLLUP (month)""",
    ).set_index("period")
    estimates = audits.approx_distinct_coverage(spark, tables).collect()

    assert sorted(row.period for row in estimates) == sorted(exact_counts.index)
    for period, row_count, *approx_counts in estimates:
        assert row_count == exact_counts.row_count[period]
        assert approx_counts == pytest.approx(
            [exact_counts.stations[period], exact_counts.readings[period]],
            rel=0.05,
            abs=2,
        )


def test_duplicate_rows_do_not_change_distinct_estimates(spark, medium_tables):
    raw_df = read_table(spark, medium_tables, "raw_observations")
    columns = ["period", "station_estimate", "reading_estimate"]
    result_df = profiles.estimate_distinct_counts(raw_df.union(raw_df).repartition(7))
    assert collect_rows(result_df, *columns) == collect_rows(
        profiles.estimate_distinct_counts(raw_df), *columns
    )


def test_finds_heavy_hitters_when_station_count_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    station = (
        F.when(row_id < 20_000, "third")
        .when(row_id < 21_200, "")
        .when(row_id < 22_080, "just under")
    )
    df = spark.range(60_000).select(
        station.otherwise(row_id.cast("string")).alias("station_id"),
        F.lit(date(2024, 1, 9)).alias("ingestion_date"),
    )
    heavy_hitters = profiles.find_heavy_hitter_stations(df.repartition(3)).collect()

    assert {row.station_id: row.row_estimate for row in heavy_hitters} == pytest.approx(
        {"third": 20_000, "": 1200}, abs=300
    )
    assert {(row.month_start, row.total_rows) for row in heavy_hitters} == {
        (date(2024, 1, 1), 60_000)
    }


def test_seasonal_fit_recovers_exact_curve_despite_invalid_and_duplicate_rows(spark):
    curve = [
        ("A", n, "TMAX", f"{10 + 7 * np.cos(2 * np.pi * (n + 364) / 365.25):.9f}", 1)
        for n in range(180)
    ]
    dirty_rows = [
        ("A", 500, "TMAX", 60.1, 1),
        ("A", None, "TMAX", 0, 1),
        ("A", 3, "TMAX", None, 2),
        *curve[:9],
    ]
    short_series = [("B", *row[1:]) for row in curve[1:]]
    (fit,) = climate.fit_seasonal_curves(
        clean_readings(raw(spark, *curve, *dirty_rows, *short_series))
    ).collect()
    assert fit[2:] == pytest.approx((180, 10, 7, 0, 0), abs=1e-9)


def test_climate_clusters_are_compact_and_independent_of_partitioning(
    spark, medium_tables
):
    clusters_pdf = analytics.station_climate_clusters(spark, medium_tables).toPandas()
    points = clusters_pdf.iloc[:, 1:4].to_numpy()
    labels = clusters_pdf.cluster_no.to_numpy()
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    quartiles = np.array_split(points[points[:, 0].argsort()], 4)

    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )
    repartitioned_df = clean_readings(
        read_table(spark, medium_tables, "raw_observations"), *TEMPERATURES
    ).repartition(5)
    reclustered = collect_rows(
        climate.cluster_stations_by_climate(repartitioned_df),
        "station_id",
        "cluster_no",
    )
    assert set(reclustered) == set(zip(clusters_pdf.station_id, labels))


@pytest.mark.parametrize(
    ("lows", "expected"), [([1, 1, 1, 1, 1, 2, 3, 4], 4), ([1, 1, 2], 2), ([1.1], 1)]
)
def test_distinct_climates_get_separate_clusters_up_to_cluster_limit(
    spark, lows, expected
):
    rows = [
        (f"S{station}", day_num, datatype, value)
        for station, low in enumerate(lows)
        for day_num in range(180)
        for datatype, value in [("TMAX", 20 + day_num % 3), ("TMIN", low)]
    ]
    assignments = collect_rows(
        climate.cluster_stations_by_climate(readings(spark, *rows)),
        "mean_temp_min_c",
        "cluster_no",
    )
    assert (
        len(assignments)
        == len({cluster_no for _, cluster_no in assignments})
        == expected
    )


@pytest.fixture
def weather() -> list[tuple]:
    """Generate raw rows for synthetic stations with AR(1) temperature anomalies (coefficient 0.5)."""
    rng, rows = np.random.default_rng(11), []
    for station in ("A", "a", "", "007"):
        mean_temp, anomaly = rng.uniform(0, 25), 0.0
        for day_num in range(200):
            anomaly = anomaly / 2 + rng.normal(0, 3)
            for datatype, offset in [("TMAX", 0), ("TMIN", rng.normal(-8, 1))]:
                rows.append(
                    (
                        station,
                        day_num,
                        datatype,
                        round(mean_temp + anomaly + offset, 1),
                        day_num,
                    )
                )
    return rows


def test_forecast_learns_mean_reversion(spark, weather):
    daily_df = clean_days(raw(spark, *weather, *weather[::5], *EDGE_CASE_ROWS))
    forecast_pdf = forecast.forecast_highs(daily_df, day(120)).toPandas()

    assert len(forecast_pdf) == 4 * 80 - 2
    assert (forecast_pdf.predicted - forecast_pdf.actual).abs().mean() <= 0.95 * (
        forecast_pdf.previous - forecast_pdf.actual
    ).abs().mean()


def test_injected_faults_score_higher_than_valid_readings(spark, weather):
    def make_review(review_id, station, observation_day, datatype, value, _):
        is_faulty = review_id % 5 == 0
        return (
            review_id,
            station,
            day(observation_day),
            datatype,
            Decimal(f"{value + 18 * is_faulty * (-1) ** observation_day:.1f}"),
            is_faulty,
        )

    review_rows = [
        make_review(review_id, *row) for review_id, row in enumerate(weather[::3])
    ]
    unmatched_row = (-1, "unknown", day(1), "TMAX", Decimal(1), None)
    null_value_row = (-2, "A", day(150), "TMAX", None, True)
    reviews_df = create_small_dataframe(
        spark,
        [*review_rows, (-3, *review_rows[-1][1:]), unmatched_row, null_value_row],
        SCHEMAS["reading_reviews"],
    )

    scored_pdf = faults.score_reviews(
        reviews_df, clean_days(raw(spark, *weather, *EDGE_CASE_ROWS)), day(120)
    ).toPandas()

    assert sorted(scored_pdf.review_id) == [
        -3,
        -1,
        *[row[0] for row in review_rows if row[2] >= day(120)],
    ]
    assert scored_pdf.fault_score.between(0, 1).all()
    faulty_scores, valid_scores = (
        scored_pdf.fault_score[scored_pdf.is_faulty.eq(label)].to_numpy()
        for label in (True, False)
    )
    assert (faulty_scores[:, None] > valid_scores).mean() >= 0.98


def test_forecast_falls_back_to_previous_high_without_training_data(spark):
    daily_df = clean_days(
        raw(
            spark,
            ("A", 1, "TMAX", 5, 1),
            ("A", 2, "TMAX", 9, 2),
            ("A", 3, "TMAX", 61, 3),
        )
    )
    assert list(
        collect_rows(
            forecast.forecast_highs(daily_df, date(2023, 11, 1)), "actual", "predicted"
        )
    ) == [(9, 5)]


def test_fault_scores_rank_held_out_reviews_without_label_leakage(spark, medium_tables):
    scored_df = analytics.faulty_reading_classifier(spark, medium_tables)
    scored_pdf = scored_df.toPandas()
    holdout_filter = "value IS NOT NULL AND (is_faulty IS NULL OR observation_date >= DATE '2023-10-01')"
    assert sorted(scored_pdf.review_id) == sorted(
        run_exact_query(
            medium_tables, f"FROM reading_reviews WHERE {holdout_filter}"
        ).review_id
    )
    assert scored_pdf.fault_score.between(0, 1).all()

    faulty_scores, valid_scores = (
        scored_pdf.fault_score[scored_pdf.is_faulty.eq(label)].to_numpy()
        for label in (True, False)
    )
    assert (faulty_scores[:, None] > valid_scores).mean() >= 0.9

    reviews_df = read_table(spark, medium_tables, "reading_reviews").repartition(5)
    flipped_labels_df = reviews_df.withColumn(
        "is_faulty", F.col("is_faulty") != F.expr(holdout_filter)
    )
    daily_df = clean_days(
        read_table(spark, medium_tables, "raw_observations"), *TEMPERATURES
    )
    rescored_df = faults.score_reviews(flipped_labels_df, daily_df, date(2023, 10, 1))
    assert collect_rows(rescored_df, "review_id", "fault_score") == collect_rows(
        scored_df, "review_id", "fault_score"
    )
