"""Tests for the late delivery model: holdout accuracy and absence of target leakage."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, when, year

from tallydock import schema
from tallydock.analytics.late_delivery import late_delivery_model
from tallydock.sources.warehouse import Warehouse, open_warehouse
from tests.support import assert_same_rows, connect_duckdb, rows, write_warehouse

DATED_LINES_SQL = """
    SELECT DISTINCT l_orderkey, l_linenumber, l_receiptdate > l_commitdate AS late,
           l_commitdate - o_orderdate AS promised_days, year(o_orderdate) >= 1997 AS held_out
    FROM wh_lineitem JOIN wh_orders ON o_orderkey = l_orderkey
    WHERE late IS NOT NULL AND held_out IS NOT NULL
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_model_outperforms_base_rate_and_promised_days_baselines(spark, data_dir):
    lines = connect_duckdb(data_dir).sql(DATED_LINES_SQL).df()
    scored = (
        late_delivery_model(spark, data_dir)
        .toPandas()
        .merge(lines, on=["l_orderkey", "l_linenumber"])
    )
    assert (
        len(scored) == scored.held_out.sum() == lines.held_out.sum()
        and (scored.is_late == scored.late).all()
    )
    base_rate = lines.late[~lines.held_out].mean()
    assert ((scored.p_late - scored.late) ** 2).mean() <= 0.85 * (
        (base_rate - scored.late) ** 2
    ).mean()
    assert area_under_roc(scored.p_late, scored.late) >= area_under_roc(
        -scored.promised_days, scored.late
    )


def test_holdout_outcomes_do_not_leak_into_predictions(spark, odd_dir):
    original = open_warehouse(spark, odd_dir)
    is_holdout = year("o_orderdate") >= 1997
    outcomes = {
        "l_receiptdate": date_add("l_receiptdate", 400),
        "l_shipdate": None,
        "l_returnflag": None,
    }
    altered_df = original.lineitem.join(
        original.orders, col("l_orderkey") == col("o_orderkey")
    ).withColumns(
        {
            column: when(is_holdout, value).otherwise(col(column))
            for column, value in outcomes.items()
        }
    )
    altered = Warehouse(
        lambda table: (
            altered_df.select(*table.columns)
            if table is schema.LINEITEM
            else original.read(table)
        )
    )
    before, after = (
        rows(late_delivery_model(spark, source).drop("is_late"))
        for source in (original, altered)
    )
    assert before and all(0 <= p_late <= 1 for _, _, p_late in before)
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    ("past_receipts", "chance"),
    [([], 0.5), (["1996-03-01"], 1), (["1996-01-01"] * 2, 0)],
)
def test_handles_empty_or_single_class_training_data(
    spark, tmp_path, past_receipts, chance
):
    line_defaults = {"l_suppkey": 1, "l_commitdate": "1996-02-01"}
    receipts = [
        (2, "1996-01-01"),
        *[(1, receipt_date) for receipt_date in past_receipts],
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        orders=[
            {"o_orderkey": 1, "o_orderdate": "1996-01-01"},
            {"o_orderkey": 2, "o_orderdate": "1997-01-01"},
        ],
        lineitem=[
            {
                "l_orderkey": order_key,
                "l_linenumber": line_no,
                "l_receiptdate": receipt_date,
                **line_defaults,
            }
            for line_no, (order_key, receipt_date) in enumerate(receipts)
        ],
    )
    assert rows(late_delivery_model(spark, warehouse_dir)) == [
        (2, 0, False, pytest.approx(chance, abs=0.01))
    ]


def test_rare_category_affects_prediction(spark, tmp_path):
    train_rows = [(1, "MAIL", "1996-01-01"), (1, "MAIL", "1996-03-01")] * 1000 + [
        (1, "MULE", "1996-03-01")
    ] * 6
    line_defaults = {"l_suppkey": 1, "l_commitdate": "1996-02-01"}
    warehouse_dir = write_warehouse(
        tmp_path,
        orders=[
            {"o_orderkey": 1, "o_orderdate": "1996-01-01"},
            {"o_orderkey": 2, "o_orderdate": "1997-01-01"},
        ],
        lineitem=[
            {
                "l_orderkey": order_key,
                "l_linenumber": line_no,
                "l_shipmode": mode,
                "l_receiptdate": receipt_date,
                **line_defaults,
            }
            for line_no, (order_key, mode, receipt_date) in enumerate(
                [(2, "MAIL", "1997-02-01"), (2, "MULE", "1997-02-01"), *train_rows]
            )
        ],
    )
    mail_row, mule_row = sorted(rows(late_delivery_model(spark, warehouse_dir)))
    assert mule_row[-1] > mail_row[-1] + 0.2
