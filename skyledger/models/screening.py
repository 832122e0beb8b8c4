"""Validate incoming rows and separate valid rows from rejected or quarantined ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.feed import READING_KEYS, WEATHER
from skyledger.functions.arrays import matching_labels
from skyledger.functions.parsing import parse_decimal_number, iso_day

_QUARANTINE_REASONS = {
    **{f"null_{name}": f"{name} IS NULL" for name in [*READING_KEYS, "ingestion_date"]},
    "unaccepted_datatype": f"datatype NOT IN {tuple(WEATHER.measures)}",
}


def cast_valid_rows(extract: DataFrame) -> DataFrame:
    """Cast an all-string extract to the raw table schema, dropping rows where any cast fails."""
    valid_rows = extract.filter(~F.greatest(*_cast_failure_conditions().values()))
    return valid_rows.withColumns(_cast_expressions()).select(
        *READING_KEYS, "value", "ingestion_date"
    )


def find_rejected_fields(extract: DataFrame) -> DataFrame:
    """Return one row per field of an all-string extract that fails to cast, with its original text."""
    rejects = [
        F.when(
            is_invalid,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_text")),
        )
        for name, is_invalid in _cast_failure_conditions().items()
    ]
    return extract.select("line_no", F.inline(F.array_compact(F.array(*rejects))))


def valid_row_condition() -> str:
    """Return a SQL predicate, never null, that matches raw rows guaranteed to pass the data quality checks."""
    return f"NOT ({' OR '.join(_QUARANTINE_REASONS.values())})"


def get_quarantined_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with every failed rule listed in ``reasons``."""
    reasons = {
        name: F.expr(condition) for name, condition in _QUARANTINE_REASONS.items()
    }
    return raw.filter(~F.expr(valid_row_condition())).withColumn(
        "reasons", matching_labels(reasons)
    )


def _cast_expressions() -> dict[str, Column]:
    return {
        "observation_date": iso_day(F.trim("observation_date")),
        "value": parse_decimal_number(F.trim("value"), WEATHER.value_type),
        "ingestion_date": iso_day(F.trim("ingestion_date")),
    }


def _cast_failure_conditions() -> dict[str, Column]:
    return {
        name: F.col(name).isNotNull() & cast_expr.isNull()
        for name, cast_expr in _cast_expressions().items()
    }
