"""Checksums for comparing two datasets without a join."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit, struct, when, xxhash64


def checksum(columns: Iterable[Column | str], only: Column | None = None) -> Column:
    """Aggregate rows into an order-independent checksum of `n_rows` and `digest`. `only` is an optional row filter.

    `xxhash64` skips nulls, so each column's null flag is hashed as well.
    """
    values = list(columns)
    row_hash = xxhash64(*values, *map(isnull, values)).cast("decimal(20,0)")
    row_filter = lit(True) if only is None else only
    return struct(
        count_if(row_filter).alias("n_rows"),
        F.sum(when(row_filter, row_hash)).alias("digest"),
    )
