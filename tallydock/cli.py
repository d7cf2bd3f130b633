"""Convert, load, audit and report on a wholesale warehouse.

Exit codes: 0 done, 1 error, 2 no source files, 3 nothing written.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence
from typing import Any, NoReturn

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallydock.convert import pieces, strict
from tallydock.convert.folders import ExitCode, convert_folder
from tallydock.convert.recipes import STRATEGIES
from tallydock.export import csv_tables, database, tbl_files
from tallydock.jobs import JOBS, RAW_JOBS
from tallydock.load.warehouse import control_totals, load_warehouse
from tallydock.plans import buckets, from_files, suite
from tallydock.plans.parameters import ParameterError, bind_parameters
from tallydock.reports import REPORTS
from tallydock.schema import TABLES
from tallydock.session import build_session
from tallydock.sinks.scratch import materialize
from tallydock.sources.raw import scan_folders
from tallydock.sources.text_files import CSV, TBL
from tallydock.sources.warehouse import open_warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
PIPELINES = {
    "pricing": from_files.files_to_pricing_summary,
    "local-trade": from_files.files_to_local_supplier_volume,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Spark starts only once the arguments are found to be sound."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallydock").setLevel(logging.INFO)
    started = time.perf_counter()
    try:
        code = command(**arguments) or ExitCode.WRITTEN
    except (ValueError, OSError, PySparkException, Py4JError) as error:
        log.error("%s", error)
        code = ExitCode.ERROR
    log.info(
        "finished in %.1f s with exit code %d", time.perf_counter() - started, code
    )
    return code


def convert(
    folder: str, overwrite: bool, recipe: str, recursive: bool, target: str | None
) -> ExitCode:
    """Convert each NAME.tbl of a folder to one headerless NAME.csv."""
    spark = build_session()
    return convert_folder(
        spark,
        folder,
        overwrite,
        recipe=STRATEGIES[recipe],
        recursive=recursive,
        target=target,
    )


def convert_strictly(
    folder: str, target: str, overwrite: bool, output: str | None
) -> ExitCode:
    """Convert only those files below a folder in which every line is well formed."""
    spark = build_session(sized_for=folder)
    verdicts = materialize(
        strict.convert_all_or_nothing(spark, folder, target, overwrite=overwrite)
    )
    _write_or_show(verdicts, output)
    n_by_status = dict(verdicts.groupBy("status").count().collect())
    return ExitCode.of(
        sum(n_by_status.values()), n_by_status.get(strict.COMMITTED, 0), n_by_status
    )


def split(folder: str, recipe: str) -> ExitCode:
    """Convert each NAME.tbl below a folder to a directory NAME_out of CSV pieces."""
    return pieces.convert_to_parts(
        build_session(), folder, recipe=STRATEGIES[recipe]
    ).exit_code


def merge(folder: str) -> ExitCode:
    """Merge the pieces of each NAME_out below a folder into NAME.csv."""
    return pieces.merge_part_files(build_session(), folder).exit_code


def load(
    folder: str, target: str, suffix: str, overwrite: bool, output: str | None
) -> ExitCode:
    """Load the files below a folder into typed tables, and show or store their control totals."""
    spark = build_session(sized_for=folder)
    tables = load_warehouse(spark, folder, target, suffix=suffix, overwrite=overwrite)
    _write_or_show(
        control_totals(spark, tables).orderBy("folder", "table_name", "column_name"),
        output,
    )
    return ExitCode.of(
        sum(table.n_offered for table in tables), sum(table.n_added for table in tables)
    )


def chain(name: str, folder: str, target: str) -> None:
    """Go from raw files to a stored report in one restartable run."""
    _show(PIPELINES[name](build_session(sized_for=folder), folder, target))


def bucket(warehouse: str, target: str, n_buckets: int) -> None:
    """Copy a warehouse with orders and lines bucketed alike, for `report --bucketed`."""
    buckets.bucket_by_order(
        build_session(sized_for=warehouse), warehouse, target, n_buckets
    )


def report(
    warehouse: str,
    target: str,
    only: list[int],
    parameters: dict,
    bucketed: bool,
    overwrite: bool,
) -> None:
    """Run the standard reports and store each result. A restart skips those that are finished."""
    by_report = {int(number): values for number, values in parameters.items()}
    suite.bind_report_parameters(only, by_report)
    spark = build_session(sized_for=warehouse)
    source = buckets.open_bucketed(spark, warehouse) if bucketed else warehouse
    _show(
        suite.report_suite_run(
            spark,
            source,
            reports=only,
            parameters=by_report,
            target=target,
            overwrite=overwrite,
        )
    )


def export(
    warehouse: str, target: str, suffix: str, loadable_only: bool, overwrite: bool
) -> None:
    """Write the typed tables as headerless CSV or as .tbl files."""
    spark = build_session(sized_for=warehouse)
    tables = open_warehouse(spark, warehouse)
    if loadable_only:
        tables = database.filter_loadable_rows(tables)
    if suffix == TBL:
        _show(
            tbl_files.export_tbl_round_trip(
                spark, tables, target=target, overwrite=overwrite
            )
        )
    else:
        csv_tables.export_table_csv(spark, tables, target=target, overwrite=overwrite)


def ddl() -> None:
    """Print the CREATE TABLE statements of the eight tables."""
    print("\n\n".join(map(database.create_table_statement, TABLES.values())))


def jobs() -> None:
    """List the jobs that `run` takes, with their parameters."""
    for name, job in JOBS.items():
        parameters = ", ".join(bind_parameters(job, {}))
        print(f"{name}({parameters})\n    {inspect.getdoc(job).splitlines()[0]}")


def run(
    job: str, source: str, parameters: dict[str, Any], live: bool, output: str | None
) -> None:
    """Run one audit, report, analysis or stream, and show or store its result."""
    bound = bind_parameters(JOBS[job], parameters)
    if live and job not in RAW_JOBS:
        raise ParameterError(f"--live is for these jobs only: {', '.join(RAW_JOBS)}")
    spark = build_session(sized_for=source)
    _write_or_show(
        JOBS[job](spark, scan_folders(spark, source) if live else source, **bound),
        output,
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """The usual code for wrong arguments, 2, would read as "no source files"."""
        self.print_usage(sys.stderr)
        self.exit(ExitCode.ERROR, f"{self.prog}: {message}\n")


def _json_object(text: str) -> dict[str, Any]:
    try:
        return {**json.loads(text)}
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"not a JSON object: {text}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="tallydock", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable,
        *positional: str,
        overwrite: bool = False,
        output: bool = False,
    ) -> _Parser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name in positional:
            sub.add_argument(name)
        if overwrite:
            sub.add_argument(
                "-o",
                "--overwrite",
                action="store_true",
                help="replace output that is already there",
            )
        if output:
            sub.add_argument(
                "--output",
                help=f"store all rows as Parquet here, instead of showing {MAX_DISPLAY_ROWS}",
            )
        return sub

    sub = add(convert, overwrite=True)
    sub.add_argument("folder", nargs="?", default=".")
    sub.add_argument(
        "--recipe",
        choices=STRATEGIES,
        default="checked",
        help="how a line becomes a CSV line",
    )
    sub.add_argument(
        "--recursive", action="store_true", help="convert the subfolders too"
    )
    sub.add_argument("--target", help="write here instead of beside the sources")

    add(convert_strictly, "folder", "target", overwrite=True, output=True)
    add(split, "folder").add_argument("--recipe", choices=STRATEGIES, default="padded")
    add(merge, "folder")

    sub = add(load, "folder", "target", overwrite=True, output=True)
    sub.add_argument(
        "--suffix", choices=(TBL, CSV), default=TBL, help="the files to load"
    )

    sub = add(chain)
    sub.add_argument("name", choices=PIPELINES)
    sub.add_argument("folder")
    sub.add_argument("target")

    add(bucket, "warehouse", "target").add_argument("n_buckets", type=int)

    sub = add(report, "warehouse", "target", overwrite=True)
    sub.add_argument(
        "--bucketed",
        action="store_true",
        help="the warehouse was written by the bucket command",
    )
    sub.add_argument(
        "--only",
        type=int,
        nargs="+",
        default=list(REPORTS),
        metavar="NUMBER",
        help="the reports to run",
    )
    sub.add_argument(
        "--parameters",
        type=_json_object,
        default={},
        help='by report, as in {"1": {"days": 60}}',
    )

    sub = add(export, "warehouse", "target", overwrite=True)
    sub.add_argument(
        "--suffix", choices=(CSV, TBL), default=CSV, help="the format to write"
    )
    sub.add_argument(
        "--loadable-only",
        action="store_true",
        help="leave out the rows that unloadable_rows lists",
    )

    add(ddl)
    add(jobs)

    sub = add(run, output=True)
    sub.add_argument("job", choices=JOBS, metavar="job")
    sub.add_argument("source")
    sub.add_argument(
        "--parameters",
        type=_json_object,
        default={},
        help='as in {"start": "1997-01-01"}',
    )
    sub.add_argument(
        "--live",
        action="store_true",
        help="the source holds raw files, not an archive of them",
    )
    return parser
