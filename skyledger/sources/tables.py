"""Input table schemas and helpers for reading the tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

LOCATION_SETTING = "spark.skyledger.table."

RAW_SCHEMA = "station_id string, observation_date date, datatype string, value decimal(38,9), ingestion_date date"
DOCUMENT_SCHEMA = "object_key string, station_id string, last_modified timestamp_ntz, body string, ingestion_date date"
RESPONSE_SCHEMA = (
    "station_id string, run_date date, target_date date, attempt int, "
    "requested_at timestamp_ntz, status int, elapsed_ms int, body string"
)

SCHEMAS = {
    "raw_observations": RAW_SCHEMA,
    "bronze_objects": DOCUMENT_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "station_list": "entry_no bigint, station_id string",
    "station_metadata": (
        "record_id bigint, station_id string, valid_from date, name string, country string, "
        "latitude double, longitude double, elevation_m double, remarks string"
    ),
    "reload_rows": (
        "line_no bigint, station_id string, observation_date string, datatype string, "
        "value string, ingestion_date string"
    ),
    "reading_reviews": (
        "review_id bigint, station_id string, observation_date date, datatype string, "
        "value decimal(38,9), is_faulty boolean"
    ),
    "datatype_catalog": (
        "datatype string, description string, unit string, lowest decimal(38,9), highest decimal(38,9)"
    ),
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path set in ``spark.skyledger.table.<name>``, defaulting to ``<data_dir>/<name>.parquet``."""
    return spark.conf.get(LOCATION_SETTING + name, None) or f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(spark, data_dir, name))
