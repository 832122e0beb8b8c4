"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import DataFrame

from skyledger.audits import lake
from skyledger.models import documents, star
from skyledger.models.staging import stage_readings
from skyledger.queries import analytics, audits, quality, snapshot
from skyledger.queries.index import discover_queries
from tests import builders
from tests.comparison import get_query_plan

LAZY_QUERIES = [
    "bronze_schema_drift",
    "bronze_validation",
    "check_relationships",
    "clipped_temperature_baselines",
    "country_calendar_rollup",
    "fact_site_as_of",
    "load_audit",
    "neighbour_outliers",
    "seasonal_curve_fit",
]


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_tables, name):
    plan = get_query_plan(discover_queries()[name](spark, small_tables))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


def test_versions_are_partially_aggregated_before_single_shuffle(spark, small_tables):
    raw_df = snapshot.read_raw_table(spark, small_tables)
    for df in (stage_readings(raw_df), star.fact(raw_df)):
        assert count_shuffles(df) == 1
        assert "partial_max" in get_query_plan(df).split("Exchange")[1]


def test_long_fact_and_validation_do_not_shuffle(spark, small_tables):
    readings_df = documents.to_lake_readings(
        documents.flatten_documents(snapshot.read_lake_documents(spark, small_tables))
    )
    assert (
        count_shuffles(star.build_lake_fact(readings_df))
        == count_shuffles(audits.bronze_validation(spark, small_tables))
        == 0
    )


def test_filtering_parsed_documents_does_not_reparse_json(spark, small_tables):
    parsed_df = documents.parse_documents(
        snapshot.read_lake_documents(spark, small_tables)
    )
    filtered_df = documents.to_raw_rows(documents.filter_well_formed(parsed_df))
    assert get_query_plan(filtered_df).count("from_json") == get_query_plan(
        parsed_df
    ).count("from_json")


@pytest.mark.parametrize(
    "query",
    [
        analytics.sensor_fault_flags,
        analytics.rolling_station_metrics,
        analytics.dry_spells,
    ],
)
def test_window_functions_share_one_shuffle_after_cleaning(spark, small_tables, query):
    assert count_shuffles(query(spark, small_tables)) == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    def get_scan_property(query, property_name):
        return re.search(
            f"{property_name}: (.*)",
            get_query_plan(query(spark, small_tables), "formatted"),
        )[1]

    assert "In(datatype, [TMAX,TMIN])" in get_scan_property(
        analytics.short_gap_interpolation, "PushedFilters"
    )
    assert "Not(In(datatype" in get_scan_property(
        quality.check_accepted_values, "PushedFilters"
    )
    assert "IsNull(station_id)" in get_scan_property(
        quality.check_not_null, "PushedFilters"
    )
    assert (
        get_scan_property(audits.load_volume_alerts, "ReadSchema")
        == "struct<ingestion_date:date>"
    )


def test_audit_prunes_raw_partitions_to_lake_dates(spark, workspace):
    workspace.raw.overwrite(
        builders.raw(
            spark,
            *[("A", day_offset, "TMAX", 1, day_offset) for day_offset in range(1, 4)],
        )
    )
    documents_df = builders.documents(spark, ("A", 2, "{}"))
    reconciliation_df = lake.reconcile_loads(
        documents_df, builders.stations(spark, "A"), workspace.raw.read()
    )
    assert re.search(
        r"PartitionFilters: .*ingestion_date#\d+ = 2024-01-02",
        get_query_plan(reconciliation_df, "formatted"),
    )
