"""Command-line argument parsing and command dispatch."""

import argparse
import inspect
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.commands import COMMANDS, STREAMS, query
from roadflow.functions.speeds import TRAFFIC_CLASSES
from roadflow.operators.forecasting import HORIZONS
from roadflow.operators.selection import MONTHS
from roadflow.plans.catalog import discover_queries
from roadflow.session import build_session
from roadflow.sources.folders import Location
from roadflow.sources.table import retry_on_concurrent_change

# Option definitions shared by all commands. Defaults and required flags come from each command's signature.
_OPTIONS = {
    "at": {
        "type": datetime.fromisoformat,
        "help": "the local time to act for, like 2022-02-17T08:30",
    },
    "bin_width": {"type": float, "help": "give a histogram with bins of this many mph"},
    "borough": {"help": "only this borough"},
    "cap": {"type": int, "help": "the most records to land per link"},
    "checkpoint": {"help": "the shared folder in which the stream keeps its progress"},
    "connection": {
        "help": "a JSON file with the JDBC url and further options, such as user and password"
    },
    "csv": {"help": "the bulk export, a CSV file or a folder of them"},
    "data": {"help": "the dataset folder"},
    "days_ago": {"type": int, "help": "the baseline's look-back in days"},
    "dry_run": {
        "action": "store_true",
        "help": "show the readings without storing them",
    },
    "every": {"help": "the interval between micro-batches"},
    "feed": {"help": "the source's records, as Parquet"},
    "folder": {"help": "the landing folder"},
    "history": {"help": "the history table"},
    "horizon": {"type": int, "choices": HORIZONS, "help": "the hours to forecast"},
    "hour": {"type": int, "help": "only this hour of the day, 0 to 23"},
    "include_new": {
        "action": "store_true",
        "help": "also load links that have no history yet",
    },
    "job": {"choices": list(STREAMS), "help": "the stream to run"},
    "limit": {
        "type": int,
        "help": "land only this many of the newest records, in one file",
    },
    "link_ids": {"type": int, "nargs": "+", "help": "only these links"},
    "links": {"help": "the link table"},
    "live": {"help": "the live table"},
    "max_files": {"type": int, "help": "the most feed files per micro-batch"},
    "models": {"help": "the model table"},
    "month": {
        "choices": MONTHS,
        "metavar": "MONTH",
        "help": "only this month, by its English name",
    },
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "once": {"action": "store_true", "help": "stop when what has landed is done"},
    "page": {"type": int, "help": "only this page of each link, counted from 1"},
    "rejects": {"help": "the table for links that cannot be stored"},
    "root": {"help": "the folder of the link, history and live tables"},
    "schedules": {"help": "the downloaded schedule documents, as Parquet"},
    "shapes": {"help": "the raw geometry, as Parquet"},
    "since": {
        "type": date.fromisoformat,
        "help": "use the readings since the start of this day",
    },
    "source": {"help": "Parquet files or, with --connection, a database query"},
    "stale_only": {
        "action": "store_true",
        "help": "keep the models that still reach far enough",
    },
    "target": {"help": "the table that the stream maintains"},
    "team": {"help": "the team whose home games count"},
    "traffic": {"choices": TRAFFIC_CLASSES, "help": "only this congestion class"},
    "trim_ids": {
        "type": int,
        "nargs": "*",
        "help": "links whose polyline has a stray last character",
    },
    "view": {
        "choices": ("links", "summary", "map", "corridors"),
        "help": "what to report",
    },
    "year": {"type": int, "help": "only this year"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="roadflow", description="Road-sensor speed analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=description,
            description=description,
            epilog=_list_queries() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        for parameter in list(signature.parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **_OPTIONS[parameter.name],
            )
        if signature.return_annotation is not None:
            subparser.add_argument(
                "--output", help="save the rows as Parquet in this new folder"
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command and return its result, or None if it has no result or `--output` is set."""
    options = dict(vars(args))
    command = options.pop("command")
    output_path = options.pop("output", None)
    if output_path is None:
        return command(spark, **options)
    if Location(spark, output_path).exists():
        raise FileExistsError(output_path)
    # Use append mode for retries: a failed attempt leaves the directory behind but commits no rows.
    return retry_on_concurrent_change(
        lambda: command(spark, **options).write.parquet(output_path, mode="append")
    )


def main() -> None:
    """Parse the command line, run the command and show the first rows of its result."""
    args = build_parser().parse_args()
    spark = build_session(f"roadflow {args.command.__name__}")

    def run_and_show() -> None:
        if (result_df := run(spark, args)) is not None:
            result_df.show(truncate=40)

    retry_on_concurrent_change(run_and_show)


def _list_queries() -> str:
    summaries = (
        f"  {name:29}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in discover_queries().items()
    )
    return "\n".join(["queries:", *summaries])
