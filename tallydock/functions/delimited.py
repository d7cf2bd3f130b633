"""Parsing and serialization for the `.tbl` and CSV formats.

A `.tbl` line has no quoting and a pipe after every field. A CSV line has commas between fields; fields are enclosed in
double quotes where needed, with inner quotes doubled. Spark's CSV source trims whitespace, treats backslashes as
escapes, skips empty lines and tolerates malformed quoting, so lines are parsed and built with string functions instead.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    repeat,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from tallydock.schema import Field

# Each match is anchored to the end of the previous one and uses possessive quantifiers to avoid backtracking, so
# matching takes linear time and constant stack space on any line.
_NEXT_FIELD_TO_QUOTE = r'\G((?:[^,"]*\|)?+)([^,"]*+[,"][^|]*+)'
_NEXT_CSV_FIELD = r'\G(?:"((?:[^"]++|"")*+)"|([^,"]*+)),'


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _contains_any(text: Column, characters: str) -> Column:
    """Return whether `text` contains any of `characters`. A few byte scans are faster than decoding for a regex."""
    return reduce(operator.or_, map(text.contains, characters))


def pipe_count(line: Column) -> Column:
    """Count the pipes in a line."""
    return octet_length(line) - octet_length(_replace(line, "|", ""))


def malformed_line_reason(
    line: Column, n_fields: Column | int, n_pipes: Column | None = None
) -> Column:
    """Return the reason a `.tbl` line is malformed, or null if it has exactly `n_fields` pipe-terminated fields."""
    n_pipes = pipe_count(line) if n_pipes is None else n_pipes
    return (
        when(line.endswith("|") & (n_pipes == n_fields), lit(None))
        .when(line == "", "empty_line")
        .when(n_pipes < n_fields, "too_few_fields")
        .otherwise("too_many_fields")
    )


def tbl_pieces(line: Column) -> Column:
    """Split a line on pipes. A well-formed line yields one element per field plus a trailing empty string."""
    return split(line, r"\|")


def tbl_field(line: Column, index: int) -> Column:
    """Extract the field at zero-based `index` without splitting the whole line; null if empty or unterminated."""
    prefix = substring_index(line, "|", index + 1)
    field = substring_index(prefix, "|", -1)
    return when((prefix != line) & (field != ""), field)


def tbl_line_as_csv(line: Column) -> Column:
    """Convert a well-formed `.tbl` line to CSV. Only fields containing a comma or quote are quoted."""
    return _fields_as_csv(_strip_trailing_pipe(line))


def padded_line_as_csv(line: Column, n_fields: Column) -> Column:
    """Convert any `.tbl` line to CSV with `n_fields` fields, dropping extra fields or padding with empty ones."""
    padded = concat(line, repeat(lit("|"), n_fields))
    return _fields_as_csv(call_function("substring_index", padded, lit("|"), n_fields))


def _fields_as_csv(fields: Column) -> Column:
    quoted = regexp_replace(_replace(fields, '"', '""'), _NEXT_FIELD_TO_QUOTE, '$1"$2"')
    return _replace(
        when(_contains_any(fields, ',"'), quoted).otherwise(fields), "|", ","
    )


def swap_delimiters(line: Column) -> Column:
    """Strip a line's trailing pipe and replace the remaining pipes with commas. Nothing is quoted."""
    return _replace(
        when(line.endswith("|"), _strip_trailing_pipe(line)).otherwise(line), "|", ","
    )


def _strip_trailing_pipe(line: Column) -> Column:
    """Drop the last byte of a line. Slicing as binary avoids counting its characters."""
    return substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")


def csv_pieces(line: Column) -> Column:
    """Split a single-line CSV record into its values plus the unparsed remainder, empty if the quoting is valid."""
    terminated_line = concat(line, lit(","))
    # A line never contains a line feed, so that is a safe terminator for the unquoted values.
    values = _replace(
        regexp_replace(terminated_line, _NEXT_CSV_FIELD, "$1$2\n"), '""', '"'
    )
    return when(line.contains('"'), split(values, "\n")).otherwise(
        split(terminated_line, ",")
    )


def csv_record(fields: Sequence[Field]) -> Column:
    """Serialize a typed row as CSV. Nulls become empty fields and empty strings are quoted, so both round-trip."""
    return array_join(array(*map(_csv_value, fields)), ",", "")


def csv_text(value: Column) -> Column:
    """Format a string as a CSV field, quoting it if it is empty or contains a comma, quote or line break."""
    quoted = concat(lit('"'), _replace(value, '"', '""'), lit('"'))
    return when((value == "") | _contains_any(value, ',"\r\n'), quoted).otherwise(value)


def _csv_value(field: Field) -> Column:
    return (
        csv_text(col(field.name)) if field.is_text else col(field.name).cast("string")
    )


def tbl_record(fields: Sequence[Field]) -> Column:
    """Serialize a typed row as a `.tbl` line, writing null as an empty field."""
    return array_join(
        array(*[col(field.name).cast("string") for field in fields], lit("")), "|", ""
    )


def fits_tbl(fields: Sequence[Field]) -> Column:
    """Return whether a row's strings are free of pipes and line breaks, which the `.tbl` format cannot escape."""
    return ~_contains_any(
        concat_ws("", *[field.name for field in fields if field.is_text]), "|\r\n"
    )
