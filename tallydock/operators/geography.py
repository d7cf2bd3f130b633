"""Filter suppliers and customers by nation and region.

Rows are filtered with semi joins, and nation names are joined last. This tells the optimizer that the result is no
larger than the source table, and lets intermediate shuffles carry keys instead of names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallydock.operators.joins import broadcast_if_small
from tallydock.sources.warehouse import Warehouse


def nations_named(warehouse: Warehouse, *names: str) -> DataFrame:
    """Return the nations whose name is in `names`."""
    return warehouse.nation.filter(col("n_name").isin(*names))


def nations_of_region(warehouse: Warehouse, region: str) -> DataFrame:
    """Return the nations in the given region."""
    region_df = warehouse.region.filter(col("r_name") == region)
    return warehouse.nation.join(
        broadcast_if_small(region_df),
        col("n_regionkey") == col("r_regionkey"),
        "left_semi",
    )


def nations_with_region(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Join each nation to its region."""
    return warehouse.nation.join(
        broadcast_if_small(warehouse.region),
        col("n_regionkey") == col("r_regionkey"),
        how,
    )


def suppliers_in(warehouse: Warehouse, nations_df: DataFrame) -> DataFrame:
    """Return the suppliers in the given nations."""
    return warehouse.supplier.join(
        broadcast_if_small(nations_df),
        col("s_nationkey") == col("n_nationkey"),
        "left_semi",
    )


def customers_in(warehouse: Warehouse, nations_df: DataFrame) -> DataFrame:
    """Return the customers in the given nations."""
    return warehouse.customer.join(
        broadcast_if_small(nations_df),
        col("c_nationkey") == col("n_nationkey"),
        "left_semi",
    )


def with_nation_names(
    df: DataFrame, nations_df: DataFrame, **join_keys: str
) -> DataFrame:
    """Add a nation name column per join key, e.g. `n_name="s_nationkey"`. Drop rows with no match in `nations_df`."""
    lookup_df = broadcast_if_small(nations_df.select("n_nationkey", "n_name"))
    for name_col, key_col in join_keys.items():
        df = df.join(lookup_df.toDF(key_col, name_col), key_col)
    return df
