"""Parsing of the service's JSON documents.

A document is well-formed if it is a single JSON object whose ``results`` is missing, null or an array.
The elements of that array are its records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import evaluate_once

# The declared schema of a record. Fields are read as strings and cast later, so that one
# invalid field does not discard its record or the rest of the document.
RECORD_SCHEMA = "struct<date: string, datatype: string, value: string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_records(body: str, record_schema: str = RECORD_SCHEMA) -> str:
    """Build SQL that parses ``body`` into records: an empty array if it has none, null if it is malformed.

    Returns SQL so that stored views and DataFrames share one definition. A non-object record fails the
    declared schema even though the document is well-formed. Only documents that fail the schema are
    reparsed, first as variants and then, since variants reject duplicate keys, as strings. Non-object
    records become nulls.
    """
    return f"""coalesce(
        {_parse_results_sql(body, record_schema)},
        try_cast({_parse_results_sql(body, "variant")} AS array<{record_schema}>),
        transform({_parse_results_sql(body, "string")}, record -> from_json(record, '{record_schema}'))
    )"""


def announced_count(body: Column) -> Column:
    """Return the record count reported by the service, or null if it is not a JSON number."""
    schema = "metadata struct<resultset: struct<count: double>>"
    return F.from_json(body, schema, _STRICT_JSON_OPTIONS)["metadata"]["resultset"][
        "count"
    ]


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    sql_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return evaluate_once(
        sql_type,
        lambda type_name: (
            F.when(type_name == "STRING", "string")
            .when(type_name == "VOID", "null")
            .when(type_name == "BOOLEAN", "boolean")
            .when(type_name.startswith("OBJECT"), "object")
            .when(type_name.startswith("ARRAY"), "array")
            .otherwise("number")
        ),
    )


def _parse_results_sql(body: str, element_type: str) -> str:
    # from_json ignores anything after the first value. To detect trailing content, wrap the body in an array
    # between two sentinels holding its own hash, which it cannot forge. The body is a single JSON value if the
    # array has exactly those three elements.
    sentinel = f"string(xxhash64({body}))"
    envelope = f"""concat('{{"parts":[{{"seal":"', {sentinel}, '"}},', {body}, ',{{"seal":"', {sentinel}, '"}}]}}')"""
    schema = f"parts array<struct<seal: string, results: array<{element_type}>>>, error string"
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    return f"""transform(
        array(from_json({envelope}, '{schema}', map({options}))),
        parsed -> CASE
            WHEN parsed.error IS NULL AND size(parsed.parts) = 3 AND get(parsed.parts, 1) IS NOT NULL
                AND get(parsed.parts, 0).seal = {sentinel} AND get(parsed.parts, 2).seal = get(parsed.parts, 0).seal
            THEN coalesce(get(parsed.parts, 1).results, array())
        END
    )[0]"""
