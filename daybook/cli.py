"""Run daybook's jobs, and move tables in and out."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from daybook.jobs import JOBS
from daybook.plans.ingest.quarantine import QUARANTINE
from daybook.plans.ingest.typed_tables import ALL_FEEDS
from daybook.schemas import INPUT_TABLES, REPORTING_TABLES
from daybook.session import build_session
from daybook.settings import DateRange, LedgerRules
from daybook.sources import text_files
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse
from daybook.streaming.runner import Pace

_IMPORTABLE_TABLES = {table.name: table for table in INPUT_TABLES}
_OUTPUT_TABLES = {
    table.name: table
    for table in (*(feed.loaded for feed in ALL_FEEDS), *REPORTING_TABLES, QUARANTINE)
}
_WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": text_files.write_csv,
    "json": text_files.write_json,
}


def _parse_date_arg(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _load_ledger_rules(path: str) -> LedgerRules:
    return LedgerRules.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _build_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Map CLI options to the job's keyword arguments, exiting on any unsupported option."""
    job_params = inspect.signature(JOBS[options.job]).parameters
    trigger_config = Pace(options.files_per_batch, options.interval)
    arguments = {
        "output_dir": options.output_dir,
        "window": options.window and DateRange(*options.window),
        "season": options.season and DateRange(*options.season),
        "extract": options.extract and DateRange(*options.extract),
        "rules": options.rules,
        "run_days": options.run_days,
        "pace": trigger_config if trigger_config != Pace() else None,
    }
    if options.as_of:
        date_param = "run_day" if "run_day" in job_params else "as_of"
        if (
            date_param not in job_params
            and "window" in job_params
            and not options.window
        ):
            arguments["window"] = DateRange.trailing(options.as_of)
        else:
            arguments[date_param] = options.as_of
    job_kwargs = {name: value for name, value in arguments.items() if value is not None}
    if unsupported := [name for name in job_kwargs if name not in job_params]:
        raise SystemExit(f"{options.job} takes no {' and no '.join(unsupported)}")
    if "output_dir" in job_params and not options.output_dir:
        raise SystemExit(f"{options.job} writes tables, and so needs --output-dir")
    return job_kwargs


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = _build_job_arguments(options)
    result_df = JOBS[options.job](
        build_session(options.job), options.data_dir, **job_kwargs
    )
    if options.save:
        _WRITERS[options.format](result_df, options.save)
    else:
        result_df.show(truncate=40)


def _import_table(options: argparse.Namespace) -> None:
    spark = build_session()
    table = _IMPORTABLE_TABLES[options.table]
    if options.format == "json":
        df = text_files.read_json(spark, options.path, table)
    else:
        df = text_files.read_csv(spark, options.path, table, dict(options.set))
    DataFolder(spark, options.data_dir).add(table, df)


def _export_table(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.output_dir)
    table = _OUTPUT_TABLES[options.table]
    if not warehouse.holds(table):
        raise SystemExit(f"{options.output_dir} has no table {table.name}")
    _WRITERS[options.format](warehouse.read(table), options.path)


def _compact(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.output_dir)
    for table in _OUTPUT_TABLES.values():
        warehouse.compact(table, options.max_parts)
    for folder in warehouse.unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_command("jobs", _list_jobs, "list the jobs")

    add_arg = add_command("run", _run_job, "run a job, and show or save its result")
    date_range_kwargs = {
        "type": _parse_date_arg,
        "nargs": 2,
        "metavar": ("START", "END"),
    }
    add_arg("job", choices=JOBS, metavar="JOB")
    add_arg("--data-dir", required=True, help="the folder of the input tables")
    add_arg("--output-dir", help="where the job keeps the tables that it writes")
    add_arg(
        "--as-of",
        type=_parse_date_arg,
        help="the day of the run: yyyy-mm-dd or 'today'",
    )
    add_arg(
        "--run-days",
        type=_parse_date_arg,
        nargs="+",
        metavar="DAY",
        help="the days of scheduled runs",
    )
    add_arg(
        "--window",
        **date_range_kwargs,
        help="the days that the ledger and the vitals cover",
    )
    add_arg("--season", **date_range_kwargs, help="the days of the ski season")
    add_arg(
        "--extract",
        **date_range_kwargs,
        help="the first day of a new source, and the last to load",
    )
    add_arg(
        "--rules",
        type=_load_ledger_rules,
        help="a JSON file with changes to the ledger's rules",
    )
    add_arg(
        "--files-per-batch",
        type=int,
        help="the most files in one micro-batch of a stream",
    )
    add_arg(
        "--interval", help="keep a stream running at this interval, such as '1 minute'"
    )
    add_arg("--save", metavar="FOLDER", help="write the result to this new folder")
    add_arg("--format", choices=_WRITERS, default="parquet")

    add_arg = add_command(
        "import", _import_table, "add CSV or JSON files to an input table"
    )
    add_arg("table", choices=_IMPORTABLE_TABLES)
    add_arg("path", help="a file or a folder of files")
    add_arg("--data-dir", required=True)
    add_arg("--format", choices=("csv", "json"), default="csv")
    add_arg("--set", nargs=2, action="append", default=[], metavar=("COLUMN", "VALUE"))

    add_arg = add_command(
        "export", _export_table, "write a loaded or reporting table to a new folder"
    )
    add_arg("table", choices=_OUTPUT_TABLES)
    add_arg("path")
    add_arg("--output-dir", required=True)
    add_arg("--format", choices=_WRITERS, default="csv")

    add_arg = add_command(
        "compact", _compact, "merge each table's parts and list the unused folders"
    )
    add_arg("--output-dir", required=True)
    add_arg(
        "--max-parts",
        type=int,
        default=1,
        help="leave tables with this many parts alone",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    options.action(options)
