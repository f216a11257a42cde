"""CLI for ``python -m stowage COMMAND ROOT [options]``. Options are derived from each command's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence

from stowage.commands import COMMANDS
from stowage.session import build_session
from stowage.sources.catalog import dataset_filter

log = logging.getLogger("stowage")


def _get_command_options(command: Callable) -> list[inspect.Parameter]:
    """Return the parameters after the session and root, expanding ``**selection`` to those of ``dataset_filter``."""
    options = dict(inspect.signature(command).parameters)
    if options.pop("selection", None):
        options |= inspect.signature(dataset_filter).parameters
    return list(options.values())[2:]


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query or job."""
    parser = argparse.ArgumentParser(
        prog="stowage", description="Run a query or job on the tables in a folder."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("root", help="folder that holds the input tables")
        for option in _get_command_options(command):
            option_type = str if option.default is None else type(option.default)
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=option_type,
                default=option.default,
                help="default: %(default)r",
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the whole result in this new folder, as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser(commands)
    args = parser.parse_args(argv)
    command = commands[args.command]
    options = {
        option.name: getattr(args, option.name)
        for option in _get_command_options(command)
    }
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session()
    start_time = time.monotonic()
    try:
        result_df = command(spark, args.root, **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"stowage {args.command}: {error}\n")
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.schema(result_df.schema).parquet(args.save)
    if "position" in result_df.columns:
        result_df = result_df.orderBy("position")
    result_df.show(args.show, truncate=False)
    log.info("%s took %.1f s", args.command, time.monotonic() - start_time)
