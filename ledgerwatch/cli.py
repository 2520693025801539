"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from ledgerwatch.functions.dates import get_fiscal_period, to_local_date
from ledgerwatch.jobs import JOBS
from ledgerwatch.session import build_session
from ledgerwatch.sources.runs import start_run

COMMANDS = {**JOBS, "start_run": start_run}


def _build_job_options(now: datetime) -> dict[str, dict]:
    """Return the argparse settings for each job parameter. Date defaults are derived from `now`."""
    date_option = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "input_dir": {"required": True, "help": "folder of the input tables"},
        "output_dir": {
            "required": True,
            "help": "folder of the tables that the job keeps",
        },
        "workbook_dir": {
            "help": "read workbooks from CNPJ/FOLDER/NAME files below this folder"
        },
        "destinations": {
            "nargs": "*",
            "help": "folders that get a copy of every snapshot",
        },
        "complete_only": {
            "action": "store_true",
            "help": "publish no partial extracts",
        },
        "run_id": {
            "type": int,
            "help": "the run under which restored snapshots are stored",
        },
        "clock": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "ISO time with zone",
        },
        "today": {**date_option, "default": to_local_date(now)},
        "day": {**date_option, "required": True},
        "since": {**date_option, "required": True},
        "year": {"default": get_fiscal_period(now)[0], "help": "fiscal year"},
        "company": {"help": "company code of settlement requests"},
        "count": {"type": int, "help": "how many to keep"},
        "files_per_batch": {"type": int, "help": "most files of a table in one batch"},
        "complete_through": {
            "type": int,
            "help": "the last run whose rows have all been written",
        },
        "every_amount": {
            "action": "store_true",
            "help": "also compare undeclared amounts",
        },
        "split": {
            "action": "store_true",
            "help": "a file per sheet for groups longer than one",
        },
        "memory": {
            "type": int,
            "help": "how many snapshots a model's features look back on",
        },
    }


def _build_parser(
    jobs: Mapping[str, Callable], options: Mapping[str, dict]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerwatch")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter, option in options.items():
            if parameter in inspect.signature(job).parameters:
                subparser.add_argument("--" + parameter.replace("_", "-"), **option)
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    more_options: Mapping[str, dict] | None = None,
) -> None:
    """Run a job and write its output to `--result`, or show the first rows if no path is given."""
    options = _build_job_options(datetime.now(timezone.utc)) | dict(more_options or {})
    arguments = vars(_build_parser(jobs, options).parse_args(argv))
    job = jobs[arguments.pop("job")]
    result_path = arguments.pop("result", None)
    result_df = job(SparkSession.getActiveSession() or build_session(), **arguments)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
