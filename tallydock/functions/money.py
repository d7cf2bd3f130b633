"""Exact money arithmetic. Amounts stay decimal; only ratios become floating point, in the last step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

# The span of the order history.
YEARS_OF_HISTORY = 7


def total_type(scale: int) -> DecimalType:
    """Return the output type for sums: a maximum-precision decimal with the given `scale`."""
    return DecimalType(38, scale)


def line_revenue() -> Column:
    """Return an order line's price after discount."""
    return col("l_extendedprice") * (1 - col("l_discount"))


def line_charge() -> Column:
    """Return an order line's price after discount and tax."""
    return line_revenue() * (1 + col("l_tax"))


def line_profit() -> Column:
    """Return an order line's revenue minus its supply cost from the joined offer."""
    return line_revenue() - col("ps_supplycost") * col("l_quantity")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def per_year(amount: Column) -> Column:
    """Convert a total over the whole order history to a yearly average."""
    return ratio(amount, lit(YEARS_OF_HISTORY))


def share(amount: Column, condition: Column) -> Column:
    """Aggregate the fraction of the total `amount` that comes from rows matching `condition`, 0 if none match."""
    return ratio(coalesce(F.sum(when(condition, amount)), lit(0)), F.sum(amount))
