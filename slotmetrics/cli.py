"""Command-line interface: ``python -m slotmetrics <job> <data folder> [options]``."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, time
from types import ModuleType

from pyspark.sql import DataFrame

from slotmetrics.plans import (
    accounts,
    audits,
    estimates,
    ingest,
    maintenance,
    reports,
    routines,
    steps,
    streams,
    trends,
)
from slotmetrics.session import build_session
from slotmetrics.sources.database import Database
from slotmetrics.sources.upstream import (
    Retries,
    Transport,
    cookie_from_environment,
    http_transport,
    live_upstream,
)

# Read credentials from environment variables, since command-line arguments are visible to other users on the host.
COOKIE_ENV_VAR = "SLOTMETRICS_COOKIE"
DATABASE_ENV_VARS = {
    "user": "SLOTMETRICS_DB_USER",
    "password": "SLOTMETRICS_DB_PASSWORD",
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that depend only on the input tables, keyed by name."""
    return discover_jobs(
        reports,
        ingest,
        routines,
        maintenance,
        accounts,
        audits,
        trends,
        estimates,
        streams,
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _transport(url: str) -> Transport:
    return http_transport(url, cookie_from_environment(COOKIE_ENV_VAR))


def _database(url: str) -> Database:
    return Database(
        url,
        {
            key: os.environ[name]
            for key, name in DATABASE_ENV_VARS.items()
            if name in os.environ
        },
    )


# argparse settings for each keyword-only job parameter.
_OPTIONS = {
    "as_of": {"type": date.fromisoformat, "help": "the date of the run, as yyyy-mm-dd"},
    "at": {"type": time.fromisoformat, "help": "the time of the run in UTC, as hh:mm"},
    "backup": {
        "help": "the folder of the backups; by default one inside the warehouse"
    },
    "buckets": {
        "type": int,
        "help": "into how many parts to divide each day's facts; by default by their number",
    },
    "columns": {
        "nargs": 10,
        "metavar": "NAME",
        "help": "the column names in the backup",
    },
    "count": {"type": int, "help": "how many to keep, draw, form or run"},
    "database": {"type": _database, "help": "a JDBC address"},
    "days_back": {
        "type": int,
        "help": "how many days before the run the requested day lies",
    },
    "default_recipients": {
        "nargs": "+",
        "help": "the addresses of accounts that have set none",
    },
    "fields": {
        "type": json.loads,
        "help": "the service's own key for each item column that differs, as JSON",
    },
    "files": {"help": "a backup file, or a folder of them"},
    "files_per_batch": {"type": int, "help": "the most files to read in one batch"},
    "folded": {"action": "store_true", "help": "keep one row per day and slot"},
    "held_back_days": {
        "type": int,
        "help": "how many of the last days to test on instead of learning from",
    },
    "labels": {
        "type": json.loads,
        "help": "your words for column names, TOTAL, other and unknown, as JSON",
    },
    "min_history_days": {
        "type": int,
        "help": "the days that a slot needs to be judged by its own history",
    },
    "min_names": {
        "type": int,
        "help": "the different names that it takes to propose a keyword",
    },
    "min_peers": {
        "type": int,
        "help": "the slots that a day needs for them to be compared",
    },
    "number": {
        "type": int,
        "help": "which backup to restore, counted from 1; by default the latest",
    },
    "seed": {"type": int, "help": "picks another sample"},
    "span_days": {
        "type": int,
        "help": "the days that a level must hold before and after a shift",
    },
    "sql_table": {"help": "the name of the fact table in Spark's catalog"},
    "stored": {
        "action": "store_true",
        "help": "work on the warehouse's live facts instead of slot_facts",
    },
    "table": {"help": "the table name in the backup"},
    "upstream": {"type": _transport, "help": "the address of the report service"},
    "wanted": {"nargs": "+", "help": "the texts to look for"},
    "warehouse": {"help": "the folder of the stored tables"},
    "waves": {
        "type": int,
        "help": "in how many parts to send the requests; each lands before the next",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the reporting jobs and warehouse steps."""
    parser = argparse.ArgumentParser(
        "slotmetrics", description="Daily ad-slot reporting on Spark."
    )
    return add_subcommands(parser, get_jobs() | discover_jobs(steps), _OPTIONS)


def add_subcommands(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable[..., DataFrame]],
    options: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """Add one subcommand per job, with an option for each of its keyword-only parameters."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        if "data_dir" in parameters:
            subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("--master", help="the Spark master")
        subparser.add_argument(
            "--output",
            help="a new folder for the result, as Parquet, instead of a preview",
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(flag, **kwargs, **options[parameter.name])
        if "upstream" in parameters:
            subparser.add_argument(
                "--connections",
                type=int,
                default=4,
                help="the open requests of each task",
            )
            subparser.add_argument(
                "--rate",
                type=float,
                help="the most requests per second, over all tasks",
            )
            subparser.add_argument(
                "--attempts",
                type=int,
                default=Retries.attempts,
                help="the most tries per request",
            )
        if "database" in parameters:
            subparser.add_argument(
                "--connections",
                type=int,
                default=8,
                help="the connections to the database",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one reporting job or warehouse step."""
    run_command(build_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments, then write or show its result."""
    options = dict(vars(args))
    job = options.pop("job")
    master = options.pop("master")
    output = options.pop("output")
    connections, rate, attempts = (
        options.pop(name, None) for name in ("connections", "rate", "attempts")
    )
    if options.get("upstream"):
        options["upstream"] = live_upstream(
            options["upstream"], connections, rate, retries=Retries(attempts)
        )
    if options.get("database"):
        options["database"] = replace(options["database"], connections=connections)
    result_df = job(build_session(master), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)
