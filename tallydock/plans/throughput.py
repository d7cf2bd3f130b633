"""Load test that measures cluster throughput, in reports per hour, with concurrent users."""

from __future__ import annotations

import random
import time
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tallydock.operators.geography import nations_with_region
from tallydock.parallel import map_concurrently
from tallydock.plans.suite import ParametersByReport, store_reports
from tallydock.reports import REPORTS
from tallydock.sinks.scratch import scratch_path
from tallydock.sources.inline import create_inline_df
from tallydock.sources.storage import Storage
from tallydock.sources.warehouse import Warehouse, WarehouseSource, open_warehouse

# Candidate values for parameters that are not sampled from the tables.
FULL_YEARS = range(1993, 1998)
SHIP_MODES = ("AIR", "MAIL", "RAIL", "SHIP", "TRUCK")
PRODUCT_SIZES = range(1, 51)
COMMENT_WORDS = (
    ("special", "pending", "unusual", "express"),
    ("requests", "packages", "accounts", "deposits"),
)


def report_suite_concurrent(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    n_sequences: int = 3,
    seed: int = 1,
    target: str | None = None,
) -> DataFrame:
    """Run `n_sequences` sequences of all reports concurrently, each with its own random order and parameters.

    Returns one row per sequence and report, with the overall `reports_per_hour`. Reports create no views, and each
    sequence writes to its own directory under `target`. Under the fair scheduler, each sequence gets its own pool.
    """
    warehouse = open_warehouse(spark, source)
    target = target or scratch_path(spark, "sequences")
    if Storage(spark, target).exists(f"{target}/sequence_1"):
        raise FileExistsError(
            f"{target} holds results already, which would be skipped and falsify the throughput"
        )
    rng = random.Random(seed)
    param_sets = sample_parameters(warehouse, n_sequences, rng)
    run_orders = [rng.sample(list(REPORTS), len(REPORTS)) for _ in param_sets]

    def run_sequence(sequence_no: int) -> list[tuple]:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", f"sequence-{sequence_no}"
        )
        reports = run_orders[sequence_no - 1]
        parameters = param_sets[sequence_no - 1]
        sequence_target = f"{target}/sequence_{sequence_no}"
        results = store_reports(
            spark,
            warehouse,
            sequence_target,
            reports=reports,
            parameters=parameters,
            workers=1,
        )
        return [
            (sequence_no, position, *report)
            for position, report in enumerate(results, start=1)
        ]

    start_time = time.perf_counter()
    sequences = map_concurrently(
        spark, run_sequence, range(1, n_sequences + 1), workers=n_sequences
    )
    reports_per_hour = (
        n_sequences * len(REPORTS) * 3600 / (time.perf_counter() - start_time)
    )
    return create_inline_df(
        spark,
        [(*row, reports_per_hour) for sequence in sequences for row in sequence],
        "sequence_no int, position int, report_no int, n_rows long, seconds double, parameters string, "
        "reports_per_hour double",
    )


def sample_parameters(
    warehouse: Warehouse, n_sets: int, rng: random.Random
) -> list[ParametersByReport]:
    """Generate random report parameter sets. Dimension values are sampled from the tables so that filters match."""
    seed = rng.getrandbits(32)
    nations = _sample_rows(
        nations_with_region(warehouse).select("n_name", "r_name"), 2 * n_sets, seed
    )
    product_attributes = warehouse.part.select(
        "p_name", "p_brand", "p_type", "p_size", "p_container"
    )
    products = _sample_rows(product_attributes, 3 * n_sets, seed)
    customers = _sample_rows(
        warehouse.customer.select("c_custkey", "c_mktsegment", "c_phone"),
        7 * n_sets,
        seed,
    )
    param_sets = []
    for i in range(n_sets):
        params = _sample_numeric_and_date_parameters(rng)
        if nations and products and customers:
            dim_params = _build_dimension_parameters(
                nations[i::n_sets], products[i::n_sets], customers[i::n_sets]
            )
            params = {
                report_no: params.get(report_no, {}) | dim_params.get(report_no, {})
                for report_no in REPORTS
            }
        param_sets.append(params)
    return param_sets


def _sample_rows(df: DataFrame, count: int, seed: int) -> list[Row]:
    """Sample `count` rows without nulls, repeating rows if there are too few. An empty table yields an empty list."""
    sample = df.dropna().orderBy(xxhash64(*df.columns, lit(seed))).take(count)
    return (sample * count)[:count]


def _sample_numeric_and_date_parameters(rng: random.Random) -> dict[int, dict]:
    def sample_start_date(months: range) -> date:
        return date(rng.choice(FULL_YEARS), rng.choice(months), 1)

    year_start_months = range(1, 2)
    quarter_start_months = range(1, 13, 3)
    all_months = range(1, 13)
    return {
        1: {"days": rng.randint(60, 120)},
        3: {"day": sample_start_date(all_months).replace(day=15)},
        4: {"start": sample_start_date(quarter_start_months)},
        5: {"start": sample_start_date(year_start_months)},
        6: {
            "start": sample_start_date(year_start_months),
            "discount": Decimal(rng.randint(2, 9)) / 100,
        },
        10: {"start": sample_start_date(quarter_start_months)},
        12: {
            "start": sample_start_date(year_start_months),
            "modes": rng.sample(SHIP_MODES, 2),
        },
        13: {"words": [rng.choice(words) for words in COMMENT_WORDS]},
        14: {"start": sample_start_date(all_months)},
        15: {"start": sample_start_date(quarter_start_months)},
        16: {"sizes": rng.sample(PRODUCT_SIZES, 8)},
        18: {"quantity": rng.randint(300, 315)},
        19: {
            "quantities": [
                rng.randint(lower_bound, lower_bound + 9) for lower_bound in (1, 10, 20)
            ]
        },
        20: {"start": sample_start_date(year_start_months)},
    }


def _build_dimension_parameters(
    nations: list[Row], products: list[Row], customers: list[Row]
) -> dict[int, dict]:
    (nation, partner_nation), product = nations, products[0]
    colour = product.p_name.partition(" ")[0]
    grade_and_finish, _, material = product.p_type.rpartition(" ")
    return {
        2: {"size": product.p_size, "material": material, "region": nation.r_name},
        3: {"segment": customers[0].c_mktsegment},
        5: {"region": nation.r_name},
        7: {"nations": (nation.n_name, partner_nation.n_name)},
        8: {
            "nation": nation.n_name,
            "region": nation.r_name,
            "product_type": product.p_type,
        },
        9: {"name_part": colour},
        11: {"nation": nation.n_name},
        16: {"excluded_brand": product.p_brand, "excluded_type": grade_and_finish},
        17: {"brand": product.p_brand, "container": product.p_container},
        19: {"brands": [row.p_brand for row in products]},
        20: {"name_start": colour, "nation": nation.n_name},
        21: {"nation": nation.n_name},
        22: {"codes": [customer.c_phone[:2] for customer in customers]},
    }
