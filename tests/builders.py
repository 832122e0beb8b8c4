"""Test data builders. Dates are day numbers, where 1 is 2024-01-01, and may fall outside January."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.keys import OBJECT_KEY_FORMAT
from skyledger.operators.frames import cast_decimals_to_double, create_small_dataframe
from skyledger.sources.tables import (
    DOCUMENT_SCHEMA,
    RAW_SCHEMA,
    RESPONSE_SCHEMA,
    SCHEMAS,
)

# Synthetic test data that simulates a document truncated in transit.
TRUNCATED_JSON = '{"results": [{"date": "2024-01-'


def day(number: int | None) -> date | None:
    return None if number is None else date(2023, 12, 31) + timedelta(number)


def midnight(number: int) -> datetime:
    return datetime(2023, 12, 31) + timedelta(number)


def exact(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def raw(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build raw observations from (station, day, datatype, value, ingestion day) tuples."""
    typed_rows = [
        (station, day(observed), datatype, exact(value), day(ingested))
        for station, observed, datatype, value, ingested in rows
    ]
    return create_small_dataframe(spark, typed_rows, RAW_SCHEMA)


def readings(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build cleaned readings from (station, day, datatype, value) tuples."""
    return raw(spark, *[(*row, None) for row in rows]).drop("ingestion_date")


def make_body(*records: tuple) -> str:
    """Build a JSON document body from (day, datatype, value) records."""
    results = [
        {"date": midnight(observed).isoformat(), "datatype": datatype, "value": value}
        for observed, datatype, value in records
    ]
    return json.dumps({"results": results})


def make_document_row(
    station: str, number: int, body: str, modified_day: int | None = None
) -> tuple:
    return (
        OBJECT_KEY_FORMAT % (station, day(number)),
        station,
        midnight(modified_day or number),
        body,
        day(number),
    )


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build landed documents from (station, day, body) or (station, day, body, last modified day) tuples."""
    return create_small_dataframe(
        spark, [make_document_row(*row) for row in rows], DOCUMENT_SCHEMA
    )


def responses(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build API responses from (station, run day, target day, attempt, status, body) tuples."""
    typed_rows = [
        (
            station,
            day(run_day),
            day(target_day),
            attempt,
            midnight(run_day),
            status,
            100,
            body,
        )
        for station, run_day, target_day, attempt, status, body in rows
    ]
    return create_small_dataframe(spark, typed_rows, RESPONSE_SCHEMA)


def stations(spark: SparkSession, *station_ids: str) -> DataFrame:
    return create_small_dataframe(
        spark, [(station,) for station in station_ids], "station_id string"
    )


def make_metadata(spark: SparkSession, coordinates: dict[str, tuple]) -> DataFrame:
    """Build one metadata row per station from a mapping of station ID to (latitude, longitude)."""
    rows = [
        (i, station, day(-9000), None, None, latitude, longitude, None, None)
        for i, (station, (latitude, longitude)) in enumerate(coordinates.items())
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["station_metadata"])


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting decimals to floats."""
    return Counter(
        map(tuple, cast_decimals_to_double(df.select(*columns or ["*"])).collect())
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)
