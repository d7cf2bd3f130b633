"""Prepare supplier offers (`partsupp` rows) for joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallydock.schema import PARTSUPP


def deduplicate_offers(offers_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate offers on their key and `columns`, with the number of occurrences in `copies`.

    Otherwise, joining duplicate offers to their line items would produce a many-to-many fan-out.
    """
    return offers_df.groupBy(*PARTSUPP.key, *columns).agg(count("*").alias("copies"))
