"""Tests for dump line parsing. All lines, including the malformed ones, are synthetic."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.operators import dumps

INTEGER_CASES = {
    "12": 12,
    "12.0": 12,
    "12.5": 13,
    "-12.5": -13,
    " +0034 ": 34,
    "1.2e+04": 12_000,
    "2147483647.49": 2**31 - 1,
    "-2147483648": -(2**31),
    "0.4" + "9" * 60: 0,
    "0" * 60 + "7": 7,
    "0e99999999999": 0,
    "1e-99999999": 0,
    "2147483647.5": "out_of_range",
    "3000000000": "out_of_range",
    "1e99999999999": "out_of_range",
    "": "not_a_number",
    "NaN": "not_a_number",
    "\N{ARABIC-INDIC DIGIT THREE}": "not_a_number",
    "7f": "not_a_number",
    "7\N{LINE SEPARATOR}": "not_a_number",
}

PRICE_CASES = {
    "5": Decimal("5.00"),
    "0.005": Decimal("0.01"),
    "-0.005": Decimal("-0.01"),
    "0.00499": Decimal("0.00"),
    "9999999999999999.99": Decimal("9999999999999999.99"),
    "9999999999999999.995": "out_of_range",
    '"1,250.00"': "not_a_number",
}


def create_lines_df(spark, lines):
    rows = [
        (line_id, "dump.csv", line_id + 2, line) for line_id, line in enumerate(lines)
    ]
    return spark.createDataFrame(
        rows, "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
    )


def parse_dump_lines(spark, lines):
    return dumps.parse_lines(create_lines_df(spark, lines)).orderBy("line_id").collect()


def test_parses_integers_in_decimal_and_scientific_notation(spark):
    parsed_rows = parse_dump_lines(
        spark, [f"1,1,1,1,1,0,5,1,{text}" for text in INTEGER_CASES]
    )
    assert (
        dict(zip(INTEGER_CASES, (row.reason or row.volume for row in parsed_rows)))
        == INTEGER_CASES
    )


def test_parses_prices_to_nearest_cent(spark):
    parsed_rows = parse_dump_lines(
        spark, [f"1,1,1,1,1,0,{text},1,1" for text in PRICE_CASES]
    )
    assert (
        dict(zip(PRICE_CASES, (row.reason or row.price for row in parsed_rows)))
        == PRICE_CASES
    )


def test_reject_reason_is_first_parse_error(spark):
    expected_errors = {
        '1,1,1,1,1,0,5,1,1,"cut off': ("open_quote", None),
        '1,"x': ("open_quote", None),
        "1,x,1": ("too_few_fields", None),
        "1,1,1e12,x,1,0,5,1,1": ("out_of_range", "system_id"),
        "1,1,1,1,1,0,5,1,": ("not_a_number", "volume"),
        '"lost, sorry",1,1,1,1,0,5,any,1': (None, None),
    }
    assert (
        dict(
            zip(
                expected_errors,
                (
                    (row.reason, row.field_name)
                    for row in parse_dump_lines(spark, expected_errors)
                ),
            )
        )
        == expected_errors
    )


def test_parses_long_lines_without_truncation(spark):
    long_field = '"' + 'say ""hi"", ' * 100_000 + '"'
    lines = [
        f"{long_field},1,1,1,1,0,5,1,9",
        f"1,1,1,1,1,0,5,1,9,{long_field}",
        f'1,1,1,1,1,0,5,1,9,{long_field}"',
    ]
    assert [row.reason or row.volume for row in parse_dump_lines(spark, lines)] == [
        9,
        9,
        "open_quote",
    ]


def split_fields_reference(line):
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    values = [
        field[1:-1].replace('""', '"') if re.fullmatch('".*"', field) else field
        for field in fields
    ]
    return tuple(
        None if in_quotes else value or None for value in (values + [""] * 9)[:9]
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text('"",,,,a\\ é', min_size=8, max_size=30).filter(str.strip),
        min_size=100,
        max_size=100,
    )
)
def test_extracted_fields_match_reference_parser(spark, lines):
    actual_rows = (
        dumps.extract_line_fields(create_lines_df(spark, lines))
        .orderBy("line_id")
        .collect()
    )
    assert [row[1:] for row in actual_rows] == [
        split_fields_reference(line) for line in lines
    ]
