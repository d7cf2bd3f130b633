"""Synthetic test data, including deliberately malformed lines.

Values are sampled from short lists so that ties, boundary dates and the reports' default parameters occur often.
"""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow as pa

from tallydock.schema import TABLES

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded ",
    "NULL",
    "a,b",
    ",",
    '"',
    '""',
    'say "no"',
    '","',
    "back\\slash",
    '\\"',
    "tab\t",
    "\\N",
    "#1",
    "größe 🚚",
    "$1",
    "nul\x00byte",
    "sep\u2028",
    "x" * 250,
)
TBL_UNSAFE_TEXTS = ("a|b", "two\nlines", "carriage\rreturn", "both\r\nends", '\n"\n')

DAYS = (
    "1992-01-01",
    "1994-12-31",
    "1995-01-01",
    "1995-12-31",
    "1996-01-01",
    "1996-03-14",
    "1996-03-15",
    "1996-03-16",
    "1996-03-31",
    "1996-04-01",
    "1996-07-01",
    "1996-09-01",
    "1996-09-30",
    "1996-10-01",
    "1996-12-31",
    "1997-01-01",
    "1998-03-31",
    "1998-04-01",
    "1998-09-02",
    "1998-09-03",
)
FIRST_ORDER_KEY = 2**33

_NATION_KEYS = (0, 0, 0, 1, 1, 2, 3, 4, 99)
_BALANCES = (-5, 0, 10, 10, 25.5, 900)
_VALUES_BY_COLUMN = {
    "p_name": ("amber bolt", "amber nut", "chamber lid", "Amber pin"),
    "p_brand": ("BR-11", "BR-12", "BR-12", "BR-13", "br-12"),
    "p_type": (
        "BASIC COATED ZINC",
        "BASIC COATED ZINC",
        "PROMO COATED TIN",
        "PROMO MATTE ZINC",
        " PROMO RAW TIN",
    ),
    "p_size": (1, 5, 5, 5, 9, 11),
    "p_container": ("MED BOX", "MED BOX", "MED BOX", "SM BOX", "LG PKG", "MED BOX "),
    "s_name": ("Supplier A", "Supplier B", "Supplier C", "supplier a", "Äther"),
    "s_nationkey": _NATION_KEYS,
    "s_acctbal": _BALANCES,
    "s_comment": (
        "fine",
        "fine",
        "",
        "CustomerComplaints",
        "Customer\nhas Complaints",
        "Complaints by Customer",
    ),
    "ps_availqty": (0, 5, 25, 500, 2**31 - 1),
    "ps_supplycost": (1.5, 1.5, 2, 30),
    "c_nationkey": _NATION_KEYS,
    "c_phone": ("10-555", "13-555", "29-555", "12-555", " 10-555", "1"),
    "c_acctbal": _BALANCES,
    "c_mktsegment": ("MARINE", "MARINE", "marine", "FARM"),
    "o_custkey": (*range(1, 21), *[1] * 10, 999),
    "o_orderstatus": ("F", "F", "F", "O", "f"),
    "o_orderpriority": ("1-URGENT", "2-HIGH", "5-LOW", "2-high"),
    "o_comment": (
        "",
        "plain",
        "plain",
        "specialrequests",
        "especially\nrequests",
        "requests special",
    ),
    "l_quantity": (0, 0.5, 1, 10, 11, 20, 24, 50, 290, -40),
    "l_extendedprice": (0, 0.01, 100, 100, -100, 12345.67, 987654321.09),
    "l_discount": (0, 0.04, 0.05, 0.06, 0.07, 0.08),
    "l_tax": (0, 0.03, 0.08),
    "l_returnflag": ("R", "R", "A", "r"),
    "l_linestatus": ("F", "O"),
    "l_shipinstruct": ("DELIVER IN PERSON", "DELIVER IN PERSON", "NONE"),
    "l_shipmode": ("AIR", "AIR REG", "AIR ", "MAIL", "SHIP"),
}
_VALUES_BY_TYPE = {
    "string": (*["plain"] * 30, *EDGE_CASE_TEXTS, *TBL_UNSAFE_TEXTS),
    "date": DAYS,
    "int": (0, 1),
    "decimal(15,2)": (0, -0.5, 100, 100, 2000),
}


def generate_edge_case_warehouse(seed: int = 3) -> dict[str, list[dict]]:
    """Generate rows keyed by table name, heavily skewed toward one product, one customer and one order."""
    rng = random.Random(seed)

    def make_row(table_name: str, **record) -> dict:
        for field in TABLES[table_name].fields:
            if field.name not in record and (
                field.name.endswith("key") or rng.random() > 0.07
            ):
                values = (
                    _VALUES_BY_COLUMN.get(field.name)
                    or _VALUES_BY_TYPE[field.data_type.simpleString()]
                )
                record[field.name] = rng.choice(values)
        return record

    def with_duplicates(records: list[dict]) -> list[dict]:
        records = records + rng.choices(records, k=len(records) // 8) + records[:1] * 20
        return rng.sample(records, len(records))

    nations = [
        (0, "VELMARA", 0),
        (1, "QUORRIN", 1),
        (2, "ESTOR", 0),
        (3, "LOST", 7),
        (4, "VELMARA", 1),
    ]
    partsupp_keys = [
        (part, supplier)
        for part in range(1, 43)
        for supplier in rng.sample(range(1, 27), 3)
    ]
    skewed_keys = partsupp_keys + partsupp_keys[:3] * 20 + [(2, 500), (500, 2)]
    line_numbers = {
        FIRST_ORDER_KEY + order: range(1, rng.randint(1, 7)) for order in range(1, 420)
    }
    line_numbers[FIRST_ORDER_KEY] = range(-70, 330)
    line_items = [
        make_row(
            "lineitem",
            l_orderkey=order,
            l_linenumber=number,
            l_partkey=part,
            l_suppkey=supplier,
        )
        for order, numbers in line_numbers.items()
        for number, (part, supplier) in zip(
            numbers, rng.choices(skewed_keys, k=len(numbers))
        )
    ]
    return {
        "region": [
            make_row("region", r_regionkey=key, r_name=name)
            for key, name in enumerate(("ARVENIA", "BOREL"))
        ],
        "nation": [
            make_row("nation", n_nationkey=key, n_name=name, n_regionkey=region)
            for key, name, region in nations
        ],
        "part": [make_row("part", p_partkey=key) for key in range(1, 41)],
        "supplier": [
            make_row("supplier", s_suppkey=key) for key in (*range(1, 25), 40, 41)
        ],
        "partsupp": with_duplicates(
            [
                make_row("partsupp", ps_partkey=part, ps_suppkey=supplier)
                for part, supplier in partsupp_keys
            ]
        ),
        "customer": [make_row("customer", c_custkey=key) for key in range(1, 81)],
        "orders": [
            make_row("orders", o_orderkey=FIRST_ORDER_KEY + order)
            for order in range(400)
        ],
        "lineitem": with_duplicates(line_items),
    }


def generate_loosely_typed_lines(seed: int = 4, n_rows: int = 500) -> pa.Table:
    """Generate line items with floating-point amounts (many on a half cent) and timestamps instead of dates."""
    rng = random.Random(seed)
    amounts = [
        *[rng.randrange(-(10**7), 10**7, 5) / 1000 for _ in range(200)],
        float("nan"),
        float("inf"),
        1e13,
        1e-9,
    ]

    def make_column(values: list, data_type: pa.DataType) -> pa.Array:
        return pa.array(
            [
                None if rng.random() < 0.02 else rng.choice(values)
                for _ in range(n_rows)
            ],
            data_type,
        )

    return pa.table(
        {
            name: make_column([1, 2, FIRST_ORDER_KEY], pa.int64())
            for name in ("l_orderkey", "l_partkey", "l_suppkey")
        }
        | {"l_linenumber": make_column([1, 2], pa.int32())}
        | {
            name: make_column(amounts, pa.float64())
            for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
        }
        | {
            name: make_column(["R", "r ", ""], pa.string())
            for name in ("l_returnflag", "l_linestatus")
        }
        | {
            "l_shipdate": make_column(
                [datetime(1996, 1, 1), datetime(1969, 12, 31, 23, 59, 59)],
                pa.timestamp("us"),
            )
        }
    )


def to_tbl_lines(table_name: str, records: list[dict]) -> list[str]:
    """Serialize records as `.tbl` lines, skipping any that contain a pipe or a line break."""
    string_rows = [
        [str(record.get(column, "")) for column in TABLES[table_name].columns]
        for record in records
    ]
    return [
        "".join(f"{field}|" for field in fields)
        for fields in string_rows
        if not set("|\r\n") & set("".join(fields))
    ]


def generate_edge_case_files(seed: int = 5) -> dict[str, list[str]]:
    """Generate lines keyed by file path. About a quarter are corrupted, but never a table's first line."""
    rng = random.Random(seed)

    def corrupt_random_field(line: str) -> str:
        fields = line.split("|")
        fields[rng.randrange(len(fields) - 1)] = rng.choice(
            ("", "n/a", "12,50", "1e3", "007", " 7", "1996-02-30")
        )
        return "|".join(fields)

    corruptions = (
        lambda line: "",
        lambda line: line[:-1],
        lambda line: line[: len(line) // 2],
        lambda line: line * 2,
        lambda line: line * 2 + line[:-1],
        lambda line: line + "surplus|",
        corrupt_random_field,
        corrupt_random_field,
    )

    def corrupt_lines(lines: list[str]) -> list[str]:
        return lines[:1] + [
            rng.choice(corruptions)(line) if rng.random() < 0.25 else line
            for line in lines
        ]

    full_load = {
        name: to_tbl_lines(name, records)
        for name, records in generate_edge_case_warehouse().items()
    }
    files = {
        f"full/{name}.tbl": corrupt_lines(lines) for name, lines in full_load.items()
    }
    for delta_number in (2, 1):
        delta_tables = generate_edge_case_warehouse(seed + delta_number)
        for name in ("orders", "lineitem"):
            files[f"delta_{delta_number}/{name}.tbl"] = corrupt_lines(
                to_tbl_lines(name, rng.sample(delta_tables[name], 80))
            )
    return files | {
        "full/customer.csv": [
            line[:-1].replace("|", ",") for line in full_load["customer"][5:]
        ],
        "hollow/orders.csv": ["1,2"],
        "hollow/orders.tbl": [],
        "odd/short first.v2.tbl": ["a|", "1|2|", "3|4|", "b|"],
        "odd/unclosed.tbl": ["1|2|3"],
        "odd/blob.tbl": ["x" * 5000],
        "odd/UPPER.TBL": ["1|"],
        "odd/part.tbl/": ["1|"],
    }
