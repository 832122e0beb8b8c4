"""Tests for parsing text and JSON documents. All malformed inputs are synthetic."""

import hashlib
import json
from datetime import date
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from skyledger.functions.arrays import median, sigma_clip
from skyledger.functions.documents import announced_count, parse_records
from skyledger.functions.keys import NULL_PLACEHOLDER, dimension_key, surrogate_key
from skyledger.functions.parsing import (
    parse_decimal_number,
    iso_day,
    parse_json_number,
    leading_day,
    timestamp_day,
)
from skyledger.operators.frames import create_small_dataframe
from tests.builders import TRUNCATED_JSON


def assert_expected_outputs(spark, function, cases: dict, input_type: str = "string"):
    input_df = create_small_dataframe(
        spark, [(case,) for case in cases], f"given {input_type}"
    )
    results = [row[0] for row in input_df.select(function(F.col("given"))).collect()]
    assert dict(zip(cases, results)) == cases


def parse_records_expr():
    return F.expr(parse_records("given"))


def test_iso_day_accepts_only_complete_valid_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "2023-03",
        "2023-3-1",
        "0000-01-01",
        " 2024-02-29",
        "2024-02-29\n",
        "",
        None,
    ]
    assert_expected_outputs(
        spark,
        iso_day,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_leading_day_ignores_suffix_and_timestamp_day_validates_it(spark):
    expected_date = date(2024, 1, 1)
    lenient_inputs = [
        "2024-01-01",
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00.000",
        "2024-01-01T24:00:00",
    ]
    assert_expected_outputs(
        spark,
        leading_day,
        {**dict.fromkeys(lenient_inputs, expected_date), "2024-13-01T00:00:00": None},
    )
    assert_expected_outputs(
        spark,
        timestamp_day,
        {**dict.fromkeys(lenient_inputs), "2024-01-01T23:59:59": expected_date},
    )


def test_json_numbers_are_rounded_once_and_half_away_from_zero(spark):
    cases = {
        "1.0005": "1.001",
        "-1.0005": "-1.001",
        "0.00049999999999": "0",
        "12E-1": "1.2",
    }
    cases |= {"0e99": "0", "1e-999999999": "0"}
    invalid_inputs = [
        "1e15",
        "1e999999999999",
        "+1",
        "01",
        ".5",
        " 1",
        "NaN",
        "1d",
        "",
        None,
    ]
    expected = {
        text: Decimal(number) for text, number in cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_expected_outputs(
        spark, lambda text: parse_json_number(text, "decimal(18,3)"), expected
    )


def test_parse_decimal_number_accepts_non_json_formats(spark):
    expected = {
        "+3.50": Decimal("3.5"),
        "-.5": Decimal("-0.5"),
        "5.": 5,
        "007": 7,
        "9" * 29: Decimal("9" * 29),
    }
    invalid_inputs = ["1e29", "12,5", "4 mm", "−4.5", "٣", ".", "1e", "Infinity"]
    assert_expected_outputs(
        spark,
        lambda text: parse_decimal_number(text, "decimal(38,9)"),
        expected | dict.fromkeys(invalid_inputs),
    )


def test_malformed_document_is_not_parsed_as_empty(spark):
    empty = ["{}", " {\n} ", '{"results": null}', '{"results": []}', '{"a": 1, "a": 2}']
    malformed = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "5",
        TRUNCATED_JSON,
        "<html>",
        "{} x",
        "{}{}",
        "{}}",
        "{'results': []}",
    ]
    malformed += [
        '{"results": "[]"}',
        '{"results": {}}',
        '{"results": 0}',
        '{"results": [{"value": NaN}]}',
    ]
    malformed += [
        '{},"x":1',
        '{},"complete":true} <html>',
        '{"resultset":{"count":1}}, "results":[{"value":1}]',
    ]
    malformed += ["{},{}", '{}],"parts":[{},{}', '{},{"seal":"0"}]} x', '{},{}],"x":[1']
    expected = dict.fromkeys(empty, 0) | dict.fromkeys(malformed)
    expected |= {
        '{"results":[1,{"value":1,"value":2}]}': 2,
        '{"seal": [1], "error": 1, "parts": 2}': 0,
    }
    assert_expected_outputs(
        spark, lambda _: F.array_size(parse_records_expr()), expected
    )


def test_parse_records_matches_json_loads_on_document_fragments(spark):
    def count_records(text):
        try:
            document = json.loads(text)
        except ValueError:
            return None
        results = document.get("results", []) if isinstance(document, dict) else "none"
        return len(results) if isinstance(results, list) else None

    valid_json = '{"metadata": {"resultset": {"count": 2}}, "results": [{"date": "a\\"]}", "value": 1.5}, {}], "x": [{}]}'
    spans = list(combinations(range(len(valid_json) + 1), 2))
    fragments = [valid_json[start:stop] for start, stop in spans] + [
        valid_json[:start] + valid_json[stop:] for start, stop in spans
    ]
    assert_expected_outputs(
        spark,
        lambda _: F.array_size(parse_records_expr()),
        {fragment: count_records(fragment) for fragment in fragments},
    )


def test_malformed_record_does_not_affect_other_records(spark):
    document = '{"results": [1, {"value": {"a": 1}, "datatype": "A"}, null, [], {"extra": 1, "datatype": "B"}]}'
    duplicate_key_document = '{"results": [1, {"datatype": "A", "datatype": "B"}]}'
    expected = {
        document: [None, "A", None, None, "B"],
        duplicate_key_document: [None, "B"],
    }
    assert_expected_outputs(spark, lambda _: parse_records_expr()["datatype"], expected)


def test_announced_count_requires_json_number(spark):
    template = '{{"metadata": {{"resultset": {{"count": {}}}}}}}'
    assert_expected_outputs(
        spark,
        announced_count,
        {template.format(7): 7, template.format('"7"'): None, '{"metadata": 1}': None},
    )


def test_surrogate_key_uses_null_placeholder_and_dimension_key_propagates_null(spark):
    df = create_small_dataframe(
        spark, [("Zürich", date(2024, 1, 2), None)], "a string, b date, c string"
    )
    composite_key, null_key, null_dimension_key = df.select(
        surrogate_key("a", "b", "c"), surrogate_key("c"), dimension_key("c")
    ).first()
    assert (
        composite_key
        == hashlib.md5(f"Zürich-2024-01-02-{NULL_PLACEHOLDER}".encode()).hexdigest()
    )
    assert (null_key, null_dimension_key) == ("f14cc5cdce0420f4a5a6b6d9d7b85f39", None)


def test_median_of_an_array(spark):
    assert_expected_outputs(
        spark,
        median,
        {(3.0, 1.0, 2.0): 2, (4.0, 1.0, 2.0, 9.0): 3, (): None, None: None},
        "array<double>",
    )


def test_sigma_clip_iterates_to_convergence_and_keeps_boundary_values(spark):
    def summarize_clipping(values):
        clipped = sigma_clip(values, 3)
        return F.array(F.size(clipped["kept"]), clipped["passes"])

    nested_outliers = (0.1,) * 20 + (1.0, 100.0, 10000.0)
    exactly_three_sigma = (20.1,) * 17 + (20.0, 20.2)
    cases = {
        nested_outliers: [20, 3],
        exactly_three_sigma: [19, 0],
        (0.1,) * 31: [31, 0],
    }
    assert_expected_outputs(spark, summarize_clipping, cases, "array<double>")
