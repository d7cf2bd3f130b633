"""Tests for parsing fields and lines into typed columns. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallydock import schema
from tallydock.functions.fields import parse_field
from tallydock.operators.parsing import parse_leniently, parse_strictly
from tallydock.session import changed_settings
from tallydock.sources.inline import create_inline_df
from tests.support import rows

INVALID_NUMBERS = (
    "",
    " 7",
    "7 ",
    "+7",
    "-",
    "1e3",
    "12,50",
    "n/a",
    "NULL",
    "٧",
    "7\u2028",
    "0x1F",
    "7L",
    "NaN",
)

PARSING_CASES = [
    (
        schema.INTEGER,
        {"007": 7, "-0": 0, "-2147483648": -(2**31)},
        (*INVALID_NUMBERS, "2147483648", "7.0"),
    ),
    (
        schema.KEY,
        {"9223372036854775807": 2**63 - 1, "0" * 30 + "1": 1},
        (*INVALID_NUMBERS, "9223372036854775808"),
    ),
    (
        schema.MONEY,
        {
            "5": Decimal(5),
            "-0.5": Decimal("-0.5"),
            "9999999999999.99": Decimal("9999999999999.99"),
        },
        (*INVALID_NUMBERS, ".5", "5.", "1.005", "1.500", "0" * 14),
    ),
    (
        schema.DATE,
        {
            "1996-02-29": date(1996, 2, 29),
            "0001-01-01": date(1, 1, 1),
            "1582-10-10": date(1582, 10, 10),
        },
        (
            "",
            "1997-02-29",
            "1996-13-01",
            "1996-2-1",
            "1996-02",
            "1996-02-01T",
            "1996-02-01 ",
            "0000-01-01",
        ),
    ),
    (schema.TEXT, {" ": " ", "NULL": "NULL", '"a"': '"a"'}, ("",)),
]


def make_lines_df(spark, lines):
    return create_inline_df(spark, [(line,) for line in lines], "line_text string")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("data_type", "readable", "unreadable"), PARSING_CASES)
def test_parse_field_accepts_only_exact_formats(
    spark, ansi, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = make_lines_df(spark, expected).select(
            "line_text", parse_field(col("line_text"), data_type)
        )
        assert dict(rows(parsed_df)) == expected


@pytest.mark.parametrize(
    ("suffix", "verdicts"),
    [
        (
            ".tbl",
            {
                "1|A|2|note|": (None, None),
                "1|A|2||": (None, None),
                "": ("empty_line", None),
                "x|A|2|note": ("too_few_fields", None),
                "x|A|2|note|z": ("too_many_fields", None),
                "1||x|note|": ("missing_value", "n_name"),
                "x||2|note|": ("bad_value", "n_nationkey"),
            },
        ),
        (
            ".csv",
            {
                '"1","A, ""B""",2,': (None, None),
                '1,A "B",2,note': ("bad_quoting", None),
                '1,A,2,"cut off': ("bad_quoting", None),
                "1,A,2": ("too_few_fields", None),
                "1,A,B,2,note": ("too_many_fields", None),
                '1,"",2,note': ("missing_value", "n_name"),
            },
        ),
    ],
)
def test_strict_parsing_reports_first_validation_error(spark, suffix, verdicts):
    parsed_df = parse_strictly(make_lines_df(spark, verdicts), schema.NATION, suffix)
    expected = [
        (line if reason else None, reason, column)
        for line, (reason, column) in verdicts.items()
    ]
    assert rows(parsed_df.select("rejection.*")) == expected


def test_lenient_parsing_sets_invalid_fields_to_null(spark):
    parsed_df = parse_leniently(
        make_lines_df(spark, ["x|A|2|note|more|", "1|A", "|||"]), schema.NATION
    )
    assert rows(parsed_df.drop("line_text")) == [
        (None, "A", 2, "note"),
        (1, "A", None, None),
        (None,) * 4,
    ]
