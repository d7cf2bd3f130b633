"""Tests for audits on small inputs with known results. The malformed lines are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallydock.audits import raw_files, tables
from tallydock.session import changed_settings
from tallydock.sources.raw import scan_folders
from tests import samples
from tests.support import (
    SMALL_BLOCK_SETTINGS,
    assert_same_rows,
    name_of,
    rows,
    write_archive,
    write_files,
    write_warehouse,
)


@pytest.mark.parametrize(
    "audit",
    [
        raw_files.field_count_profile,
        raw_files.infer_column_types,
        raw_files.audit_repeated_keys,
    ],
    ids=name_of,
)
def test_live_folders_and_archive_give_same_findings(spark, tmp_path, audit):
    files = {
        name: lines
        for name, lines in samples.generate_edge_case_files().items()
        if not name.startswith("full/")
    }
    root = write_files(
        tmp_path / "live",
        {name: "".join(f"{line}\n" for line in lines) for name, lines in files.items()},
    )
    with changed_settings(spark, SMALL_BLOCK_SETTINGS):
        live_findings = rows(audit(spark, scan_folders(spark, root)))
    assert_same_rows(
        live_findings, rows(audit(spark, write_archive(tmp_path / "archive", files)))
    )


def test_most_common_field_count_prefers_smaller_on_tie(spark, tmp_path):
    archive = write_archive(tmp_path, {"f/a.tbl": ["1|2|3|", "1|2|3|", "1|", "1|x"]})
    field_counts = raw_files.field_count_profile(spark, archive).select(
        "first_line_width", "usual_width"
    )
    assert set(rows(field_counts)) == {(3, 1)}


def test_type_inference_requires_90_percent_match(spark, tmp_path):
    columns = (
        ["1"] * 9 + ["x"],
        ["1"] * 8 + ["1.5"] * 2,
        ["1996-02-29"] * 9 + ["1997-02-29"],
        ["1"] * 8 + ["9" * 19] * 2,
        [""] * 10,
    )
    archive = write_archive(
        tmp_path, {"f/a.tbl": ["|".join(fields) + "|" for fields in zip(*columns)]}
    )
    inferred = (
        raw_files.infer_column_types(spark, archive)
        .orderBy("position")
        .select("inferred_type", "n_misfits")
    )
    assert rows(inferred) == [
        ("integer", 1),
        ("decimal", 0),
        ("date", 1),
        ("text", 0),
        ("text", 0),
    ]


def test_reconciliation_counts_duplicates(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        {"f/a.csv": ["1,x", "2,a,b"], "f/a.tbl": ["1|x|", "1|x|", "2|a,b|", "bad"]},
    )
    assert rows(raw_files.reconcile_csv_with_source(spark, archive)) == [
        ("f", "a.csv", 1, 2, 1, True)
    ]


def test_distinguishes_exact_duplicates_from_key_conflicts(spark, tmp_path):
    files = {
        "a/part.tbl": ["7|x|", "7|x|", "007|x|", "8|x|", "|x|", "|x|", "9", "9"],
        "b/part.tbl": ["8|y"],
    }
    duplicate_keys = raw_files.audit_repeated_keys(
        spark, write_archive(tmp_path, files)
    )
    assert sorted(rows(duplicate_keys)) == [
        ("part", "7", 2, 1, 1),
        ("part", "8", 2, 2, 2),
    ]


def test_order_totals_allow_one_cent_tolerance_and_deduplicate_lines(spark, tmp_path):
    line_item = {
        "l_linenumber": 1,
        "l_extendedprice": 100,
        "l_discount": 0.1,
        "l_tax": 0.05,
    }
    order_totals = {1: 94.51, 2: 94.52, 3: None, 4: 94.5, 5: 0}
    folder = write_warehouse(
        tmp_path,
        orders=[
            {"o_orderkey": key, "o_totalprice": total}
            for key, total in order_totals.items()
        ],
        lineitem=[
            *[{"l_orderkey": key, **line_item} for key in (1, 1, 2, 3, 4)],
            {"l_orderkey": 4, "l_linenumber": 2},
        ],
    )
    findings = tables.audit_order_totals(spark, folder).drop("o_totalprice")
    charge = Decimal("94.5")
    assert sorted(rows(findings)) == [
        (2, "mismatch", charge, 1),
        (3, "incomplete", charge, 1),
        (4, "incomplete", charge, 2),
        (5, "no_lines", None, 0),
    ]


def test_empty_tables_have_no_violations(spark, empty_dir):
    assert all(
        row.passes
        for row in tables.audit_declared_constraints(spark, empty_dir).collect()
    )
    assert {
        row[2:] for row in rows(tables.audit_missing_references(spark, empty_dir))
    } == {(0, 0, 0)}
