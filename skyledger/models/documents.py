"""Parse API responses and landed documents into typed rows."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS, WEATHER
from skyledger.functions.documents import RECORD_SCHEMA, parse_records
from skyledger.functions.parsing import (
    parse_json_number,
    parse_json_number_sql,
    leading_day,
    timestamp_day,
    timestamp_day_sql,
)
from skyledger.operators.revisions import get_latest_records

# Lake models use three decimal places and do not rename the value column.
LAKE_FEED = replace(WEATHER, value_type="decimal(38,3)", staged_value="value")


def parse_documents(
    documents: DataFrame, record_schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Parse ``body`` into a ``records`` column: null if malformed, otherwise a possibly empty array."""
    return _with_parsed_records(documents, "body", record_schema)


def parse_responses(
    responses: DataFrame, record_schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Add a parsed ``records`` column to a request log. It is null unless the request succeeded."""
    return _with_parsed_records(
        responses, "if(status < 400, body, NULL)", record_schema
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("records").isNotNull())


def response_precedence() -> Column:
    """Return a sort key that ranks a document's successful responses by latest run, then earliest attempt."""
    return F.struct("run_date", (-F.col("attempt").cast("long")).alias("earliness"))


def select_latest_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the highest-precedence successful response for each station and date."""
    successes = filter_well_formed(parse_responses(responses)).select(
        "station_id",
        F.col("target_date").alias("ingestion_date"),
        "run_date",
        "attempt",
        *columns,
    )
    return get_latest_records(successes, SLICE_KEYS, [response_precedence()])


def to_raw_rows(parsed: DataFrame, value_type: str = WEATHER.value_type) -> DataFrame:
    """Explode records into raw table rows, with each record's position in its document as ``record_no``.

    Date parsing is lenient for the raw table and uses only the first ten characters.
    """
    records = parsed.select(
        *SLICE_KEYS, F.posexplode("records").alias("record_no", "record")
    )
    return records.select(
        "station_id",
        leading_day(F.col("record.date")).alias("observation_date"),
        "record.datatype",
        parse_json_number(F.col("record.value"), value_type).alias("value"),
        "ingestion_date",
        "record_no",
    )


def reading_fields(record: Column) -> dict[str, Column]:
    """Return a record's typed columns for the lake models, with strict timestamp parsing and three decimal places."""
    return {
        "observation_date": timestamp_day(record["date"]),
        "datatype": record["datatype"],
        "value": parse_json_number(record["value"], LAKE_FEED.value_type),
    }


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Return one typed row per record, plus one row flagged ``is_malformed`` per malformed document.

    Both ``to_lake_readings`` and ``unreadable_documents`` take this result, so a job that caches it
    parses the lake only once.
    """
    placeholder = F.array(F.lit(None).cast(RECORD_SCHEMA))
    records = parse_documents(documents).select(
        *SLICE_KEYS,
        F.col("records").isNull().alias("is_malformed"),
        F.explode(F.coalesce("records", placeholder)).alias("record"),
    )
    return records.withColumns(reading_fields(F.col("record"))).drop("record")


def to_lake_readings(flattened: DataFrame) -> DataFrame:
    """Return the lake's staging rows: one reading per record, without filtering or deduplicating records."""
    return flattened.filter(~F.col("is_malformed")).select(
        "station_id", "observation_date", "datatype", "value"
    )


def lake_readings_query(relation: str) -> str:
    """Return the SQL equivalent of ``to_lake_readings`` over a relation of documents, for a persistent view."""
    return f"""
        SELECT
            station_id,
            {timestamp_day_sql("reading.date")} AS observation_date,
            reading.datatype,
            {parse_json_number_sql("reading.value", LAKE_FEED.value_type)} AS value
        FROM (SELECT station_id, explode({parse_records("body")}) AS reading FROM {relation})
    """


def unreadable_documents(flattened: DataFrame) -> DataFrame:
    """Return documents that are malformed or contain records with a missing or unparseable field."""
    null_checks = {
        name: F.col(name).isNull() for name in ("observation_date", "datatype", "value")
    }
    return (
        flattened.filter(F.greatest(*null_checks.values()))
        .groupBy(*SLICE_KEYS, "is_malformed")
        .agg(
            *[
                F.count_if(is_null & ~F.col("is_malformed")).alias(f"no_{name}")
                for name, is_null in null_checks.items()
            ]
        )
    )


def _with_parsed_records(df: DataFrame, body_sql: str, record_schema: str) -> DataFrame:
    # Wrap the parse in a generator so it runs once. In a plain projection the optimizer would inline it
    # into every filter on its result.
    return df.withColumn(
        "records", F.explode(F.array(F.expr(parse_records(body_sql, record_schema))))
    )
