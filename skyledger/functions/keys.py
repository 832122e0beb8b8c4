"""Surrogate keys and object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null placeholder and field separator used in surrogate keys.
# Keys already published to consumers depend on both.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
FIELD_SEPARATOR = "-"

# The object key of a document in the landing zone, partitioned by station and date.
OBJECT_KEY_FORMAT = "raw/station_id=%s/ingestion_date=%s/observations.json"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns as strings. It depends on no other row, so is stable across rebuilds."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *fields))


def dimension_key(column: str) -> Column:
    """Return the dimension's surrogate key for ``column``, or null if the value is null.

    Recomputing the hash is equivalent to joining the dimension and avoids shuffling the fact table.
    """
    return F.when(F.col(column).isNotNull(), surrogate_key(column))


def surrogate_key_sql(*columns: str) -> str:
    """Return the SQL equivalent of ``surrogate_key``, for use in stored views."""
    fields = ", ".join(
        f"coalesce(CAST({name} AS string), '{NULL_PLACEHOLDER}')" for name in columns
    )
    return f"md5(concat_ws('{FIELD_SEPARATOR}', {fields}))"


def dimension_key_sql(column: str) -> str:
    """Return the SQL equivalent of ``dimension_key``, for use in stored views."""
    return f"CASE WHEN {column} IS NOT NULL THEN {surrogate_key_sql(column)} END"


def object_key(station_column: str, date_column: str) -> Column:
    return F.format_string(
        OBJECT_KEY_FORMAT, F.col(station_column), F.col(date_column).cast("string")
    )
