"""Tests for the CLI, run in the shared test SparkSession."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import tallydock
from tallydock import schema
from tallydock.cli import main
from tallydock.jobs import JOBS
from tallydock.statements import load_job_sql
from tests.support import assert_matches_sql, rows, text_of, write_files

ORDER_LINE = (
    "1|1|1|1|2.00|100.00|0.06|0.00|R|F|1997-01-01|1997-01-01|1997-01-01|NONE|AIR|a,b|\n"
)


def test_conversion_commands_return_expected_exit_codes(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.tbl": "1|a,b|\n", "empty/": ""})
    assert [
        main(["convert", path])
        for path in (folder, folder, f"{folder}/empty", f"{folder}/absent")
    ] == [0, 3, 2, 1]
    assert main(["convert", folder, "-o", "--recipe", "plain"]) == 0
    assert text_of(tmp_path / "in/a.csv") == "1,a,b\n"
    assert [main([command, folder]) for command in ("split", "merge", "merge")] == [
        0,
        0,
        2,
    ]
    assert text_of(tmp_path / "in/a.csv") == '1,"a,b"\n'
    assert [
        main(["convert-strictly", folder, str(tmp_path / "out")]) for _ in range(2)
    ] == [0, 3]


def test_converts_with_declared_and_inferred_schemas(spark, tmp_path):
    folder = write_files(
        tmp_path, {"region.tbl": "007|1.50||\n", "partsupp.tbl": "1|x|3|4|5|\n"}
    )
    assert main(["convert", folder, "--recipe", "typed"]) == 0
    assert (text_of(tmp_path / "region.csv"), text_of(tmp_path / "partsupp.csv")) == (
        "7,1.50,\n",
        "1,,3,4.00,5\n",
    )
    assert [
        main(["convert", folder, "--recipe", "inferred", *flags])
        for flags in ([], ["-o"])
    ] == [3, 0]
    assert (text_of(tmp_path / "region.csv"), text_of(tmp_path / "partsupp.csv")) == (
        "7,1.5,\n",
        "1,x,3,4,5\n",
    )


def test_output_option_writes_all_control_totals_and_verdicts(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {f"{day}/lineitem.tbl": ORDER_LINE for day in range(7)}
    )
    for command, n_rows in (("load", 7 * 16), ("convert-strictly", 7)):
        assert (
            main(
                [
                    command,
                    folder,
                    f"{tmp_path}/{command}",
                    "--output",
                    f"{tmp_path}/{command}-result",
                ]
            )
            == 0
        )
        assert spark.read.parquet(f"{tmp_path}/{command}-result").count() == n_rows


def test_load_report_and_export_end_to_end(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"lineitem.tbl": ORDER_LINE})
    warehouse = str(tmp_path / "warehouse")
    assert [main(["load", folder, warehouse]) for _ in range(2)] == [0, 3]
    parameters = '{"6": {"start": "1997-01-01"}}'
    assert (
        main(
            [
                "report",
                warehouse,
                str(tmp_path / "reports"),
                "--only",
                "6",
                "--parameters",
                parameters,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "reports/06_revenue_change"))) == [
        (6,)
    ]
    assert (
        main(["export", warehouse, str(tmp_path / "export"), "--suffix", ".tbl"]) == 0
    )
    assert text_of(tmp_path / "export/lineitem/00000000/lineitem.tbl") == ORDER_LINE
    assert (
        main(["chain", "pricing", str(tmp_path / "export"), str(tmp_path / "chain")])
        == 0
    )
    assert ",R,F,2.00,100.00,94.0000," in text_of(
        next(tmp_path.glob("chain/report/part-*"))
    )


def test_reports_and_exports_run_on_bucketed_warehouse(spark, tiny_dir, tmp_path):
    bucketed_dir = str(tmp_path / "bucketed")
    results_dir = tmp_path / "results"
    assert main(["bucket", tiny_dir, bucketed_dir, "2"]) == 0
    assert (
        main(["report", bucketed_dir, str(results_dir), "--bucketed", "--only", "4"])
        == 0
    )
    report_df = spark.read.parquet(str(results_dir / "04_order_priority_check"))
    assert assert_matches_sql(
        report_df, load_job_sql(JOBS["order_priority_check"]), tiny_dir
    )
    assert (
        main(["export", bucketed_dir, str(tmp_path / "export"), "--loadable-only"]) == 0
    )
    assert {path.name for path in (tmp_path / "export").iterdir()} == set(schema.TABLES)


def test_job_runs_on_live_folders_and_never_overwrites_output(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.tbl": "1|\nx|\n"})
    output = str(tmp_path / "out")
    command = [
        "run",
        "infer_column_types",
        folder,
        "--live",
        "--parameters",
        '{"percent": 50}',
        "--output",
        output,
    ]
    assert [main(command), main(command)] == [0, 1]
    assert spark.read.parquet(output).first().inferred_type == "integer"


def test_invalid_arguments_return_error_code(tmp_path):
    assert (
        main(
            [
                "run",
                "pricing_summary",
                str(tmp_path),
                "--parameters",
                '{"days": "many"}',
            ]
        )
        == 1
    )
    assert main(["run", "pricing_summary", str(tmp_path), "--live"]) == 1
    assert main(["report", str(tmp_path), str(tmp_path), "--only", "23"]) == 1
    with pytest.raises(SystemExit, match="1"):
        main(["run", "pricing_summary", str(tmp_path), "--parameters", "[]"])


def test_lists_jobs_and_ddl(capsys):
    assert main(["jobs"]) == main(["ddl"]) == 0
    stdout = capsys.readouterr().out
    assert all(f"{name}(" in stdout for name in JOBS)
    assert (
        stdout.count("CREATE TABLE") == len(schema.TABLES)
        and "l_tax DECIMAL(15,2) NOT NULL" in stdout
    )


def test_package_runs_as_module():
    root = Path(tallydock.__file__).parent.parent
    result = subprocess.run(
        [sys.executable, "-m", "tallydock", "nonsense"], cwd=root, capture_output=True
    )
    assert result.returncode == 1 and b"invalid choice" in result.stderr
