"""Strategies for converting `.tbl` lines to CSV."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallydock.functions.delimited import (
    csv_record,
    padded_line_as_csv,
    malformed_line_reason,
    swap_delimiters,
    tbl_line_as_csv,
    tbl_pieces,
)
from tallydock.operators.inference import infer_types, inferred_csv_value
from tallydock.operators.joins import broadcast_if_small
from tallydock.operators.parsing import parse_leniently
from tallydock.schema import TABLES, Table
from tallydock.sinks.scratch import materialize
from tallydock.sources.storage import FileEntry, Storage
from tallydock.sources.text_files import count_first_line_pipes

# Takes a DataFrame with `line_text` and `width`. Adds `csv_line`, and a `reason` that is non-null for rejected lines.
Renderer = Callable[[DataFrame], DataFrame]


class UnusableSourceError(ValueError):
    """Raised when a source cannot be converted at all. The message is a short reason code."""


@dataclass(frozen=True)
class ConversionStrategy:
    """Defines how a source is converted to CSV.

    `width_of` returns a source's field count, or raises `UnusableSourceError`.
    `renderer_of` returns a source's `Renderer`. Sources that share a renderer are converted in the same job.
    """

    width_of: Callable[[Storage, FileEntry], int]
    renderer_of: Callable[[FileEntry], Renderer]


def first_line_width(storage: Storage, source: FileEntry) -> int:
    """Infer the field count from the number of pipes in the first line."""
    if not source.size:
        raise UnusableSourceError("empty")
    if not (n_fields := count_first_line_pipes(storage, source)):
        raise UnusableSourceError("no_fields")
    return n_fields


def declared_width(storage: Storage, source: FileEntry) -> int:
    """Return the column count of the table that matches the source's file name."""
    if source.stem not in TABLES:
        raise UnusableSourceError("unknown_table")
    return len(TABLES[source.stem].fields)


def _render_checked(lines: DataFrame) -> DataFrame:
    line, width = col("line_text"), col("width")
    return lines.withColumns(
        {
            "csv_line": tbl_line_as_csv(line),
            "reason": malformed_line_reason(line, width),
        }
    )


def _render_padded(lines: DataFrame) -> DataFrame:
    padded = padded_line_as_csv(col("line_text"), col("width"))
    return lines.withColumns({"csv_line": padded, "reason": lit(None)})


def _render_plain(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"csv_line": swap_delimiters(col("line_text")), "reason": lit(None)}
    )


def _render_inferred(lines: DataFrame) -> DataFrame:
    line, width = col("line_text"), col("width")
    column_types_df = infer_types(
        lines.filter(malformed_line_reason(line, width).isNull()), "file_no"
    )
    sorted_columns = sort_array(collect_list(struct("position", "inferred_type")))
    schemas_df = materialize(
        column_types_df.groupBy("file_no").agg(
            sorted_columns["inferred_type"].alias("types")
        )
    )
    types = coalesce("types", array_repeat(lit("text"), width))
    fields = zip_with(F.slice(tbl_pieces(line), 1, width), types, inferred_csv_value)
    return lines.join(broadcast_if_small(schemas_df), "file_no", "left").withColumns(
        {
            "csv_line": array_join(fields, ",", ""),
            "reason": when(line == "", "empty_line"),
        }
    )


@cache
def _typed_renderer(table: Table) -> Renderer:
    def render(lines: DataFrame) -> DataFrame:
        return parse_leniently(lines, table).withColumns(
            {
                "csv_line": csv_record(table.fields),
                "reason": when(col("line_text") == "", "empty_line"),
            }
        )

    return render


# Keep values verbatim, quoting where needed. Quarantine lines whose structure differs from the first line's.
CHECKED = ConversionStrategy(first_line_width, lambda source: _render_checked)

# Like CHECKED, but take the field count from the schema, so a malformed first line does not affect the other lines.
DECLARED = ConversionStrategy(declared_width, lambda source: _render_checked)

# Truncate each line, or pad it with empty fields, to the first line's field count. No line is rejected.
PADDED = ConversionStrategy(first_line_width, lambda source: _render_padded)

# Replace only the delimiters. Correct only if no value contains commas or quotes.
PLAIN = ConversionStrategy(lambda storage, source: 0, lambda source: _render_plain)

# Parse fields with the table schema and write them in canonical format. Unparseable fields become null.
TYPED = ConversionStrategy(
    declared_width, lambda source: _typed_renderer(TABLES[source.stem])
)

# Like TYPED, but for any schema: types are inferred by an initial scan of the whole file.
INFERRED = ConversionStrategy(first_line_width, lambda source: _render_inferred)

STRATEGIES = {
    "checked": CHECKED,
    "declared": DECLARED,
    "padded": PADDED,
    "plain": PLAIN,
    "typed": TYPED,
    "inferred": INFERRED,
}
