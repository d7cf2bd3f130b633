"""Cast line items that another tool wrote with floating-point amounts and timestamps to the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from tallydock.schema import LINEITEM, Field, Table
from tallydock.sinks.scratch import scratch_path
from tallydock.sinks.sorted_out import stage_valid_and_rejected
from tallydock.sinks.staging import Staging
from tallydock.sources.storage import Storage, literal_glob
from tallydock.sources.warehouse import table_dir, table_path


def load_loose_parquet(
    spark: SparkSession,
    source: str,
    *,
    table: Table = LINEITEM,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load `<source>/<table>.parquet` into `target` with the declared types, and return the accepted rows.

    Rows with a null in a required column, or a value that cannot be cast, go to `<target>/quarantine/<table>`.
    An existing table is left unchanged unless `overwrite` is set.
    """
    target = target or scratch_path(spark, "typed")
    conformed = conform_to_schema(
        spark.read.parquet(literal_glob(f"{source}/{table.name}.parquet")), table
    )
    if overwrite or not Storage(spark, target).exists(table_path(target, table)):
        with Staging(spark, target) as staging:
            staged = stage_valid_and_rejected(staging, conformed)
            staging.publish(staged.rejected, f"quarantine/{table.name}", replace=True)
            staging.publish(staged.accepted, table_dir(table), replace=overwrite)
    return spark.read.schema(conformed.drop("rejection").schema).parquet(
        literal_glob(table_path(target, table))
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns present in `df`, adding a `rejection` column that is null for valid rows.

    Amounts are rounded half away from zero using their shortest decimal representation, so 1.005 becomes 1.01.
    """
    fields = [field for field in table.fields if field.name in df.columns]
    raw_aliases = {column: f"stored_{index}" for index, column in enumerate(df.columns)}
    typed = df.toDF(*raw_aliases.values()).withColumns(
        {
            field.name: _cast_to_declared_type(
                col(raw_aliases[field.name]), df.schema[field.name], field
            )
            for field in fields
        }
    )

    def is_invalid(field: Field) -> Column:
        return isnull(field.name) & (
            isnotnull(raw_aliases[field.name]) if field.nullable else True
        )

    invalid_index = col("first_faulty")
    is_missing = get(
        array(*[isnull(raw_aliases[field.name]) for field in fields]), invalid_index
    )
    rejection = struct(
        to_json(
            struct(*[col(alias).alias(column) for column, alias in raw_aliases.items()])
        ).alias("line_text"),
        when(is_missing, "missing_value").otherwise("bad_value").alias("reason"),
        get(lit([field.name for field in fields]), invalid_index).alias("column_name"),
    )
    first_invalid = coalesce(
        *[when(is_invalid(field), index) for index, field in enumerate(fields)]
    )
    return typed.withColumn("first_faulty", first_invalid).select(
        *[field.name for field in fields],
        when(invalid_index.isNotNull(), rejection).alias("rejection"),
    )


def _cast_to_declared_type(
    value: Column, source_field: StructField, target_field: Field
) -> Column:
    if isinstance(source_field.dataType, TimestampType):
        # Derive the timestamp's date in UTC. A plain cast would use the session time zone.
        value = lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
            secs=unix_seconds(value)
        )
    return value.try_cast(target_field.data_type)
