"""Staging views, dimensions and fact tables, each built and published independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS, WEATHER, Feed
from skyledger.functions.aggregates import total
from skyledger.models import star, stations
from skyledger.models.documents import flatten_documents, to_lake_readings
from skyledger.models.staging import (
    clean_days,
    clean_readings,
    get_distinct_staged_values,
)
from skyledger.operators.dimensions import date_dimension, entity_dimension
from skyledger.operators.frames import (
    cast_decimals_to_double,
    union_all,
    drop_null_rows,
)
from skyledger.plans import build
from skyledger.plans.extract import land_backlog
from skyledger.plans.gate import Checks
from skyledger.plans.merge import IncrementalFact
from skyledger.plans.workspace import Workspace
from skyledger.queries import snapshot
from skyledger.scratch import materialize
from skyledger.sources.tables import read_table, table_path

# Feed definition for user events: the latest value per user, day and event type.
EVENTS_FEED = Feed(
    entity="user_id",
    day="event_date",
    day_source="ts",
    attribute="event_type",
    value="value",
    value_type="double",
    version="ts",
    version_type="timestamp_ntz",
    complete_rows_only=True,
)


def staging_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: latest revisions only, without null values or out-of-range temperatures."""
    workspace = Workspace.scratch(spark)
    raw_path = table_path(spark, data_dir, "raw_observations")
    build.publish_staging_view(workspace, f"parquet.`{raw_path}`")
    return cast_decimals_to_double(workspace.warehouse.read(star.STAGING))


def staging_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake staging view, which exposes every record as a typed reading."""
    return cast_decimals_to_double(
        build.stage_lake(snapshot.restore_lake(spark, data_dir))
    )


def lake_live_view(
    spark: SparkSession,
    data_dir: str,
    published_before: date = date(2024, 1, 9),
    run_date: date = snapshot.RUN_DATE,
) -> DataFrame:
    """Compute daily totals from the lake view after publishing it, after landing new dates, and after a run."""
    workspace = Workspace.scratch(spark)
    documents = snapshot.read_lake_documents(spark, data_dir)

    def compute_daily_totals(stage: str) -> DataFrame:
        readings = workspace.warehouse.read(build.LAKE_STAGING).withColumn(
            "stage", F.lit(stage)
        )
        counts = F.count("*").alias("reading_count"), F.countDistinct(
            "station_id"
        ).alias("station_count")
        grouped = readings.groupBy("stage", "observation_date", "datatype")
        return materialize(grouped.agg(*counts, total("value").alias("value_sum")))

    is_initial_load = F.col("ingestion_date") < published_before
    workspace.lake.overwrite(documents.filter(is_initial_load))
    build.publish_lake_view(workspace)
    initial_totals = compute_daily_totals("published")
    workspace.lake.upsert(documents.filter(~is_initial_load), SLICE_KEYS)
    totals_after_upsert = compute_daily_totals("added")
    service, plan = snapshot.load_recorded_runs(spark, data_dir, run_date, run_date)
    land_backlog(workspace, service.responses(plan))
    return union_all(
        [initial_totals, totals_after_upsert, compute_daily_totals("replaced")]
    )


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station dimension for stations with at least one cleaned reading."""
    station_ids = get_distinct_staged_values(
        snapshot.read_raw_table(spark, data_dir), WEATHER.entity
    )
    dimension = entity_dimension(station_ids, WEATHER.entity, WEATHER.entity_key)
    return Workspace.scratch(spark).warehouse.publish(
        WEATHER.entity_dimension, dimension
    )


def dim_date_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse date dimension from the cleaned readings, with padded names."""
    dates = get_distinct_staged_values(
        snapshot.read_raw_table(spark, data_dir), WEATHER.day
    )
    dimension = date_dimension(dates, WEATHER.day, padded_names=True)
    return Workspace.scratch(spark).warehouse.publish(star.CALENDAR, dimension)


def dim_date_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake date dimension from the dates in the landed documents."""
    readings = to_lake_readings(
        flatten_documents(snapshot.read_lake_documents(spark, data_dir))
    )
    return Workspace.scratch(spark).gold.publish(
        star.CALENDAR, date_dimension(readings, WEATHER.day)
    )


def fact_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide fact table: one row per station and day, with foreign keys to both dimensions."""
    raw = snapshot.read_raw_table(spark, data_dir)
    return cast_decimals_to_double(
        build.build_star(Workspace.scratch(spark), raw, checks=Checks.SKIP).fact
    )


def fact_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the long fact table to the lake: one row per reading, with foreign keys to both dimensions."""
    documents = snapshot.read_lake_documents(spark, data_dir)
    return cast_decimals_to_double(
        build.build_lake(Workspace.scratch(spark), documents, Checks.SKIP).fact
    )


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the exported long fact table to its station and date dimensions, as a consumer would."""
    exported = build.build_lake(
        Workspace.scratch(spark),
        snapshot.read_lake_documents(spark, data_dir),
        Checks.SKIP,
    )
    readings = star.join_dimensions(exported.tables).select(
        "station_id", "date_day", "day_name", "datatype", "value"
    )
    return cast_decimals_to_double(readings)


def gold_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key and size of every file that a lake build writes under ``gold/``."""
    workspace = Workspace.scratch(spark)
    build.build_lake(
        workspace, snapshot.read_lake_documents(spark, data_dir), Checks.SKIP
    )
    return build.list_gold_files(workspace)


def swapped_feed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse build on user events using ``EVENTS_FEED``, and return the fact table."""
    return build.build_star(
        Workspace.scratch(spark),
        read_table(spark, data_dir, "events"),
        EVENTS_FEED,
        Checks.WARN,
    ).fact


def fact_wide_merge(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2023, 12, 31)
) -> DataFrame:
    """Publish the wide fact from complete rows loaded by ``cutoff_date``, merge later ones, and return the changes."""
    raw = drop_null_rows(snapshot.read_raw_table(spark, data_dir))
    fact = IncrementalFact(Workspace.scratch(spark))
    fact.rebuild(raw.filter(F.col("ingestion_date") <= cutoff_date))
    return cast_decimals_to_double(fact.merge(raw, after=cutoff_date))


def dim_station_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station dimension with current metadata and each station's period of record."""
    readings = clean_readings(snapshot.read_raw_table(spark, data_dir))
    dimension = stations.build_enriched_dimension(
        readings, snapshot.station_metadata(spark, data_dir)
    )
    return Workspace.scratch(spark).warehouse.publish("dim_station_enriched", dimension)


def dim_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each station's metadata with its validity period (SCD Type 2)."""
    return stations.build_station_history(snapshot.station_metadata(spark, data_dir))


def fact_site_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station day to the site metadata in effect on that date (point-in-time join)."""
    days = clean_days(snapshot.read_raw_table(spark, data_dir))
    return stations.join_highs_to_sites(
        days, snapshot.station_metadata(spark, data_dir)
    )
