"""Join helpers. Spark chooses the join strategy and prunes large tables with runtime filters."""

from __future__ import annotations

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallydock.sources.storage import Storage

MAX_LOOKUP_BYTES = 16 << 20
MAX_LOOKUP_ROWS = 100_000


def filter_lines_by_order_key_range(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the line items whose order key is between the minimum and maximum key in `orders`.

    Keys usually increase over time, so this effectively pushes an order date filter down to the line item scan.
    """
    key = col("o_orderkey")
    return lines.filter(
        col("l_orderkey").between(
            orders.agg(F.min(key)).scalar(), orders.agg(F.max(key)).scalar()
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a lookup table is small, based on its input file size or, without files, its row count.

    Shuffling on a low-cardinality key would leave most executors idle, so this applies even with auto-broadcast off.
    """
    if files := [unquote(uri) for uri in df.inputFiles()]:
        sizes = (Storage(df.sparkSession, file).total_size(file) for file in files)
        is_small = all(n_bytes <= MAX_LOOKUP_BYTES for n_bytes in accumulate(sizes))
    else:
        is_small = df.limit(MAX_LOOKUP_ROWS + 1).count() <= MAX_LOOKUP_ROWS
    return broadcast(df) if is_small else df


def join_group_totals(
    df: DataFrame, totals_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join group aggregates back to their rows, handling skewed keys.

    Spark splits a skewed join only if both inputs come directly from a shuffle for that join. An aggregate is already
    partitioned by its key and would skip that shuffle, sending a hot key to a single task. Rebalancing the totals
    restores the shuffle, and also lets Spark broadcast them if runtime statistics show they are small.
    """
    return df.join(totals_df.hint("rebalance"), key, how)
