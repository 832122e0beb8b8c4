"""Strict parsers for date and number strings. Invalid input returns null and never raises.

Spark's casts alone are too lenient (they accept ``2023-03`` as a date, and non-ASCII digits), so
each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_EXPONENT = r"([eE][+-]?[0-9]+)?"
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?" + _EXPONENT
_DECIMAL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)" + _EXPONENT

# Anything smaller rounds to zero in every decimal type.
_UNDERFLOW_THRESHOLD = 1e-40


def iso_day(text: Column) -> Column:
    """Parse a valid calendar date in the exact format ``YYYY-MM-DD``."""
    return F.when(_is_full_match(text, _DAY), text.try_cast("date"))


def leading_day(text: Column) -> Column:
    """Parse the first ten characters as a date, ignoring the rest."""
    return iso_day(F.substring(text, 1, 10))


def timestamp_day(text: Column) -> Column:
    """Extract the date from a valid timestamp in the exact format ``YYYY-MM-DDTHH:MM:SS``."""
    is_timestamp = _is_full_match(text, f"{_DAY}T{_TIME_OF_DAY}")
    return F.when(is_timestamp, F.substring(text, 1, 10).try_cast("date"))


def timestamp_day_sql(text: str) -> str:
    """Return the SQL equivalent of ``timestamp_day``, for use in stored views."""
    return rf"CASE WHEN {text} RLIKE r'\A{_DAY}T{_TIME_OF_DAY}\z' THEN try_cast(left({text}, 10) AS date) END"


def is_json_number(text: Column) -> Column:
    return _is_full_match(text, _JSON_NUMBER)


def parse_json_number(text: Column, decimal_type: str) -> Column:
    """Parse a JSON number as ``decimal_type``, rounding half away from zero. Returns null on overflow."""
    return _parse_number(text, _JSON_NUMBER, decimal_type)


def parse_json_number_sql(text: str, decimal_type: str) -> str:
    """Return the SQL equivalent of ``parse_json_number``, for use in stored views."""
    number = (
        f"if(abs(try_cast({text} AS double)) < {_UNDERFLOW_THRESHOLD}, '0', {text})"
    )
    return rf"CASE WHEN {text} RLIKE r'\A{_JSON_NUMBER}\z' THEN try_cast({number} AS {decimal_type}) END"


def parse_decimal_number(text: Column, decimal_type: str) -> Column:
    """Like ``parse_json_number``, but also accepts formats such as ``+3``, ``007`` and ``-.5``."""
    return _parse_number(text, _DECIMAL_NUMBER, decimal_type)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_number(text: Column, pattern: str, decimal_type: str) -> Column:
    # A plain cast treats 0e99 as an overflow and tries to expand every digit of 1e-999999999.
    is_zero = F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD
    number = F.when(is_zero, "0").otherwise(text).try_cast(decimal_type)
    return F.when(_is_full_match(text, pattern), number)
