import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from skyledger.functions.dates import parse_strict_date
from skyledger.functions.documents import is_json_object
from skyledger.functions.numbers import abs_exceeds
from skyledger.functions.text import parse_csv_fields, format_plain_decimal


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2025-7-1",
        "2025-07",
        " 2025-07-01",
        "2025-07-01\n",
        "0000-01-01",
    ]
    parsed = evaluate(
        spark, parse_strict_date("value"), ["2024-02-29", "1582-10-10", *invalid_dates]
    )
    assert parsed == [
        date(2024, 2, 29),
        date(1582, 10, 10),
        *[None] * len(invalid_dates),
    ]


def test_format_plain_decimal_returns_shortest_form_without_exponent(spark):
    rng = random.Random(1)
    values = [0.0, -0.0, 12.0, -0.0004, 1e-10, 1e7, -12345678.5, 1.25e12]
    values += [
        round(rng.uniform(-180, 180), rng.randint(0, 9)) * 10 ** -rng.randint(0, 8)
        for _ in range(500)
    ]
    formatted = [format(Decimal(repr(value)), "f") for value in values]
    expected = [text if "." in text else f"{text}.0" for text in formatted]
    assert (
        evaluate(spark, format_plain_decimal(F.col("value")), values, "double")
        == expected
    )


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['"' * 20_000, *["x"] * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(
            spark, parse_csv_fields(F.col("value")), buffer.getvalue().splitlines()
        )
        == records
    )


def test_parse_csv_fields_returns_null_for_malformed_quoting(spark):
    assert evaluate(spark, parse_csv_fields(F.col("value")), ['"open,1', '"a"b,1']) == [
        None,
        None,
    ]


def test_is_json_object_matches_stdlib_parser(spark):
    def parses_as_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Mutate a synthetic document at every position by truncating, deleting or inserting characters.
    valid_json = '{"a": [1, -2.5e3, null], "b": {"c": "d\\"e"}, "_checksum": "x"}'
    documents = [
        valid_json,
        "",
        "null",
        "[]",
        f"{valid_json},{valid_json}",
        f'{valid_json},{{"_checksum":1}}]',
    ]
    for pos in range(len(valid_json) + 1):
        documents += [valid_json[:pos], valid_json[:pos] + valid_json[pos + 1 :]]
        documents += [
            valid_json[:pos] + char + valid_json[pos:] for char in ",]}{'\"0 \tx"
        ]
    actual = evaluate(spark, is_json_object(F.col("value")), documents)
    assert [
        text
        for text, is_object in zip(documents, actual)
        if is_object != parses_as_object(text)
    ] == []


def test_abs_exceeds_tolerates_floating_point_error(spark):
    values = [4.4 - 2.4, -2.0000004, 2.000001, -2.1]
    assert evaluate(spark, abs_exceeds(F.col("value"), 2), values, "double") == [
        False,
        False,
        True,
        True,
    ]
