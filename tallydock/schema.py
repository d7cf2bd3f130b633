"""Schemas, primary keys and foreign keys of the eight warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

KEY = LongType()
INTEGER = IntegerType()
MONEY = DecimalType(15, 2)
DATE = DateType()
TEXT = StringType()


@dataclass(frozen=True)
class Field:
    """A column definition. Stored data may violate `width` and `nullable`; the audits report those violations."""

    name: str
    data_type: DataType
    width: int | None = None
    nullable: bool = False

    @property
    def is_text(self) -> bool:
        return self.data_type == TEXT


@dataclass(frozen=True)
class Table:
    """A table definition with its primary key and its fields in storage order."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{field.name} {field.data_type.simpleString()}" for field in self.fields
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `columns` of `child` to the primary key of `parent`."""

    child: Table
    columns: tuple[str, ...]
    parent: Table


# Warehouse column names, types and maximum string lengths. Keys are 64-bit because order keys overflow 32 bits.
REGION = Table(
    "region",
    key=("r_regionkey",),
    fields=(
        Field("r_regionkey", KEY),
        Field("r_name", TEXT, 25),
        Field("r_comment", TEXT, 152, nullable=True),
    ),
)
NATION = Table(
    "nation",
    key=("n_nationkey",),
    fields=(
        Field("n_nationkey", KEY),
        Field("n_name", TEXT, 25),
        Field("n_regionkey", KEY),
        Field("n_comment", TEXT, 152, nullable=True),
    ),
)
PART = Table(
    "part",
    key=("p_partkey",),
    fields=(
        Field("p_partkey", KEY),
        Field("p_name", TEXT, 55),
        Field("p_mfgr", TEXT, 25),
        Field("p_brand", TEXT, 10),
        Field("p_type", TEXT, 25),
        Field("p_size", INTEGER),
        Field("p_container", TEXT, 10),
        Field("p_retailprice", MONEY),
        Field("p_comment", TEXT, 23),
    ),
)
SUPPLIER = Table(
    "supplier",
    key=("s_suppkey",),
    fields=(
        Field("s_suppkey", KEY),
        Field("s_name", TEXT, 25),
        Field("s_address", TEXT, 40),
        Field("s_nationkey", KEY),
        Field("s_phone", TEXT, 15),
        Field("s_acctbal", MONEY),
        Field("s_comment", TEXT, 101),
    ),
)
PARTSUPP = Table(
    "partsupp",
    key=("ps_partkey", "ps_suppkey"),
    fields=(
        Field("ps_partkey", KEY),
        Field("ps_suppkey", KEY),
        Field("ps_availqty", INTEGER),
        Field("ps_supplycost", MONEY),
        Field("ps_comment", TEXT, 199),
    ),
)
CUSTOMER = Table(
    "customer",
    key=("c_custkey",),
    fields=(
        Field("c_custkey", KEY),
        Field("c_name", TEXT, 25),
        Field("c_address", TEXT, 40),
        Field("c_nationkey", KEY),
        Field("c_phone", TEXT, 15),
        Field("c_acctbal", MONEY),
        Field("c_mktsegment", TEXT, 10),
        Field("c_comment", TEXT, 117),
    ),
)
ORDERS = Table(
    "orders",
    key=("o_orderkey",),
    fields=(
        Field("o_orderkey", KEY),
        Field("o_custkey", KEY),
        Field("o_orderstatus", TEXT, 1),
        Field("o_totalprice", MONEY),
        Field("o_orderdate", DATE),
        Field("o_orderpriority", TEXT, 15),
        Field("o_clerk", TEXT, 15),
        Field("o_shippriority", INTEGER),
        Field("o_comment", TEXT, 79),
    ),
)
LINEITEM = Table(
    "lineitem",
    key=("l_orderkey", "l_linenumber"),
    fields=(
        Field("l_orderkey", KEY),
        Field("l_partkey", KEY),
        Field("l_suppkey", KEY),
        Field("l_linenumber", INTEGER),
        Field("l_quantity", MONEY),
        Field("l_extendedprice", MONEY),
        Field("l_discount", MONEY),
        Field("l_tax", MONEY),
        Field("l_returnflag", TEXT, 1),
        Field("l_linestatus", TEXT, 1),
        Field("l_shipdate", DATE),
        Field("l_commitdate", DATE),
        Field("l_receiptdate", DATE),
        Field("l_shipinstruct", TEXT, 25),
        Field("l_shipmode", TEXT, 10),
        Field("l_comment", TEXT, 44),
    ),
)

TABLES = {
    table.name: table
    for table in (REGION, NATION, PART, SUPPLIER, PARTSUPP, CUSTOMER, ORDERS, LINEITEM)
}

FOREIGN_KEYS = (
    ForeignKey(NATION, ("n_regionkey",), REGION),
    ForeignKey(SUPPLIER, ("s_nationkey",), NATION),
    ForeignKey(CUSTOMER, ("c_nationkey",), NATION),
    ForeignKey(PARTSUPP, ("ps_partkey",), PART),
    ForeignKey(PARTSUPP, ("ps_suppkey",), SUPPLIER),
    ForeignKey(ORDERS, ("o_custkey",), CUSTOMER),
    ForeignKey(LINEITEM, ("l_orderkey",), ORDERS),
    ForeignKey(LINEITEM, ("l_partkey",), PART),
    ForeignKey(LINEITEM, ("l_suppkey",), SUPPLIER),
    ForeignKey(LINEITEM, ("l_partkey", "l_suppkey"), PARTSUPP),
)
