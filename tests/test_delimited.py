"""Test delimited formats against Python's `csv` module, exhaustively for short lines with special characters."""

from __future__ import annotations

import csv
import re
from itertools import product

from pyspark.sql.functions import col

from tallydock.functions.delimited import (
    csv_pieces,
    malformed_line_reason,
    swap_delimiters,
    tbl_line_as_csv,
)
from tallydock.sources.inline import create_inline_df
from tests.samples import EDGE_CASE_TEXTS
from tests.support import to_csv_line


def evaluate(spark, column_fn, lines) -> list:
    df = create_inline_df(spark, [(line,) for line in lines], "line string")
    return [row[0] for row in df.select(column_fn(col("line"))).collect()]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_fields_are_quoted_only_when_needed(spark):
    records = [
        *product(generate_all_strings('a," ', 2), repeat=3),
        *product(EDGE_CASE_TEXTS, repeat=3),
    ]
    lines = ["|".join(fields) + "|" for fields in records]
    converted = evaluate(spark, tbl_line_as_csv, lines)
    assert converted == [to_csv_line(fields) for fields in records]
    assert [tuple(fields) for fields in csv.reader(converted)] == records


def test_csv_lines_parse_only_with_valid_quoting(spark):
    field_pattern = '(?:[^,"]*|"(?:[^"]|"")*")'
    lines = generate_all_strings('a,"\\', 6)
    for line, (*values, unparsed) in zip(lines, evaluate(spark, csv_pieces, lines)):
        assert (unparsed == "") == bool(
            re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line)
        ), line
        if line and not unparsed:
            assert values == next(csv.reader([line])), line


def test_very_long_lines_do_not_cause_stack_overflow(spark):
    fields = ["x" * 500_000, '"' * 200_000, *["a,b", "c"] * 50_000]
    [converted] = evaluate(spark, tbl_line_as_csv, ["|".join(fields) + "|"])
    assert evaluate(spark, csv_pieces, [converted]) == [[*fields, ""]]


def test_malformed_line_reasons(spark):
    cases = {
        "a|b|": None,
        "||": None,
        "": "empty_line",
        "a|b": "too_few_fields",
        "a|b|c": "too_many_fields",
        "a|b| ": "too_many_fields",
        "a|b||": "too_many_fields",
    }
    assert evaluate(spark, lambda line: malformed_line_reason(line, 2), cases) == list(
        cases.values()
    )


def test_swap_delimiters_drops_only_trailing_pipe(spark):
    cases = {
        "a|b|": "a,b",
        "a|b": "a,b",
        'a,b|"|': 'a,b,"',
        "||": ",",
        "": "",
        "🚚| ": "🚚, ",
    }
    assert evaluate(spark, swap_delimiters, cases) == list(cases.values())
