"""Business rules that must be applied consistently across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, instr, substr

# An order line counts as small if its quantity is below one fifth of the product's mean quantity.
SMALL_QUANTITY_DIVISOR = 5


def contains_in_order(column: str, first: str, second: str) -> Column:
    """Return whether the column contains `first` followed anywhere by `second`. Both are literals, not patterns."""
    text = col(column)
    return text.contains(first) & substr(
        text, instr(text, first) + len(first)
    ).contains(second)


def is_late() -> Column:
    """Return whether an order line was received after its commit date, or null if either date is null."""
    return col("l_receiptdate") > col("l_commitdate")


def is_small_quantity(total_quantity: Column, n_lines: Column) -> Column:
    """Return whether a line's quantity is unusually small for a product that sold `total_quantity` on `n_lines` lines.

    The comparison is cross-multiplied to avoid rounding.
    """
    return col("l_quantity") * (n_lines * SMALL_QUANTITY_DIVISOR) < total_quantity


def is_promotional() -> Column:
    """Return whether a product has a promotional type, or null if its type is null."""
    return col("p_type").startswith("PROMO")


def has_complaints() -> Column:
    """Return whether a supplier's comment mentions customer complaints, or null if the comment is null."""
    return contains_in_order("s_comment", "Customer", "Complaints")
