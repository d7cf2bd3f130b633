"""Strict parsing of numbers and dates from strings.

Spark's casts trim whitespace, round, and accept exponents and partial dates. A load must do none of that, so the
format is validated with a regex first and the cast only checks numeric range and calendar validity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

INTEGER_PATTERN = "-?[0-9]+"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches `pattern`. Avoids `$`, which accepts a trailing Unicode line separator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def pattern_for_type(data_type: DataType) -> str:
    """Return the regex that values of a numeric or date type must match."""
    if isinstance(data_type, IntegralType):
        return INTEGER_PATTERN
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]{{1,{data_type.precision - data_type.scale}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, DateType):
        return DATE_PATTERN
    raise TypeError(f"delimited files cannot hold {data_type.simpleString()}")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is missing, empty or invalid for the type."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    return when(matches(text, pattern_for_type(data_type)), text.try_cast(data_type))
