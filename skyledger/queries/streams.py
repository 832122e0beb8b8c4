"""Streaming jobs, each replaying a full table in several micro-batches with a restart in between."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.feed import STATION_DAY_KEYS, WEATHER
from skyledger.operators.frames import cast_decimals_to_double
from skyledger.plans.workspace import Workspace
from skyledger.queries.snapshot import read_lake_documents, read_raw_table, request_log
from skyledger.streaming.job import replay
from skyledger.streaming.monitors import FetchErrorWindows, QualityCounts
from skyledger.streaming.tables import (
    DocumentsToLongFact,
    RawToWideFact,
    ResponsesToRaw,
)


def stream_responses_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into the raw table and return the table."""
    return cast_decimals_to_double(
        replay(ResponsesToRaw(Workspace.scratch(spark)), request_log(spark, data_dir))
    )


def stream_bronze_to_fact_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed documents into the long fact table and return the table."""
    return cast_decimals_to_double(
        replay(
            DocumentsToLongFact(Workspace.scratch(spark)),
            read_lake_documents(spark, data_dir),
        )
    )


def stream_fact_wide_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw rows into the wide fact table and return the measures per station and day."""
    fact = replay(
        RawToWideFact(Workspace.scratch(spark)), read_raw_table(spark, data_dir)
    )
    return cast_decimals_to_double(
        fact.select(*STATION_DAY_KEYS, *WEATHER.measures.values())
    )


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per load from a stream of raw rows."""
    return replay(
        QualityCounts(Workspace.scratch(spark)), read_raw_table(spark, data_dir)
    )


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and errors per ten-minute window from a stream of the request log."""
    return replay(
        FetchErrorWindows(Workspace.scratch(spark)), request_log(spark, data_dir)
    )
