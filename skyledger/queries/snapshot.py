"""Helpers for running jobs against a snapshot of the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.workspace import Workspace
from skyledger.sources.service import FetchPlan, RecordedService
from skyledger.sources.tables import read_table, table_path

# Default daily run date and backfill range for the queries.
RUN_DATE = date(2024, 1, 10)
BACKFILL_START = date(2024, 1, 1)
BACKFILL_END = date(2024, 1, 7)


def read_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_observations")


def read_lake_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_objects")


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_list")


def station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_metadata")


def load_recorded_runs(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> tuple[RecordedService, FetchPlan]:
    """Return a service that replays the snapshot's request log, and its stations' fetch plan for the given runs."""
    return RecordedService(request_log(spark, data_dir)), FetchPlan(
        station_list(spark, data_dir), start, end
    )


def clone_workspace(
    spark: SparkSession, data_dir: str, *, raw: bool = False, lake: bool = False
) -> Workspace:
    """Create a scratch workspace with a shallow clone of the snapshot's raw table, lake or both.

    No data is copied, so a job writes only the date partitions that it changes.
    """
    workspace = Workspace.scratch(spark)
    if raw:
        workspace.raw.start_from(table_path(spark, data_dir, "raw_observations"))
    if lake:
        workspace.lake.start_from(table_path(spark, data_dir, "bronze_objects"))
    return workspace


def restore_lake(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace and copy the snapshot's documents into its lake, partitioned by date."""
    workspace = Workspace.scratch(spark)
    workspace.lake.overwrite(read_lake_documents(spark, data_dir))
    return workspace
