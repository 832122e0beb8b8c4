"""Data quality suites for the warehouse and lake builds, and individual checks that return their violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.audits import profiles
from skyledger.feed import WEATHER
from skyledger.models.screening import find_rejected_fields
from skyledger.models.staging import stage_readings
from skyledger.operators.checks import (
    AcceptedValues,
    Relationships,
    Unique,
    find_null_violations,
)
from skyledger.operators.frames import cast_decimals_to_double, union_all
from skyledger.plans.build import build_lake, build_with_quarantine, build_star
from skyledger.plans.errors import JobFailed
from skyledger.plans.gate import Checks
from skyledger.plans.workspace import Workspace
from skyledger.queries import snapshot
from skyledger.scratch import materialize
from skyledger.sizing import bounded_tasks
from skyledger.sources.tables import read_table

# Input (table, column) pairs whose values are expected to be unique.
IDENTIFYING_COLUMNS = [
    ("station_list", "station_id"),
    ("station_metadata", "record_id"),
    ("station_metadata", "station_id"),
    ("bronze_objects", "object_key"),
]


def warehouse_build_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results of a quality-gated warehouse build, even if the build fails."""
    try:
        return build_star(
            Workspace.scratch(spark), snapshot.read_raw_table(spark, data_dir)
        ).report
    except JobFailed as exc:
        return exc.report


def lake_build_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results of a quality-gated lake build, even if the build fails."""
    try:
        return build_lake(
            Workspace.scratch(spark), snapshot.read_lake_documents(spark, data_dir)
        ).report
    except JobFailed as exc:
        return exc.report


def quality_report_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all warehouse checks in warn-only mode to report every failure at once."""
    return build_star(
        Workspace.scratch(spark),
        snapshot.read_raw_table(spark, data_dir),
        checks=Checks.WARN,
    ).report


def quality_report_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all lake checks in warn-only mode to report every failure at once."""
    return build_lake(
        Workspace.scratch(spark),
        snapshot.read_lake_documents(spark, data_dir),
        Checks.WARN,
    ).report


def warehouse_build_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows, run a quality-gated build on the rest, and return each table's row count."""
    workspace = snapshot.clone_workspace(spark, data_dir, raw=True)
    build = build_with_quarantine(workspace)
    row_counts = union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in build.tables.items()
    )
    with bounded_tasks(workspace.raw.read()):
        return materialize(row_counts)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that violate the source's not-null checks, once per failing column."""
    return cast_decimals_to_double(
        find_null_violations(snapshot.read_raw_table(spark, data_dir), WEATHER.required)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in input columns that should be unique."""
    return union_all(
        Unique(column)
        .violations(read_table(spark, data_dir, table))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("repeated_value"),
            "row_count",
        )
        for table, column in IDENTIFYING_COLUMNS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged datatypes that the models do not accept, with their reading counts."""
    return AcceptedValues("datatype", list(WEATHER.measures)).violations(
        stage_readings(snapshot.read_raw_table(spark, data_dir))
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose station is missing from the station metadata."""
    foreign_key_check = Relationships(
        "station_id", snapshot.station_metadata(spark, data_dir)
    )
    return cast_decimals_to_double(
        foreign_key_check.violations(snapshot.read_raw_table(spark, data_dir))
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings in the raw table, distinguishing repeated values from conflicting ones."""
    raw = snapshot.read_raw_table(spark, data_dir)
    with bounded_tasks(raw):
        return materialize(profiles.find_duplicate_readings(raw))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each datatype's raw values with its valid range in the datatype catalog."""
    catalog = read_table(spark, data_dir, "datatype_catalog")
    return cast_decimals_to_double(
        profiles.value_ranges(snapshot.read_raw_table(spark, data_dir), catalog)
    )


def reload_type_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of ``reload_rows`` that cannot be cast to the raw table's column type."""
    return find_rejected_fields(read_table(spark, data_dir, "reload_rows"))
