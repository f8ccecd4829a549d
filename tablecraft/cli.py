"""Command-line interface: ``tablecraft list``, ``tablecraft run JOB INPUT`` and ``tablecraft current FOLDER NAME``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from tablecraft.catalog import JOBS
from tablecraft.session import build_session
from tablecraft.sources.editions import Editions, publish


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the requested command."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "current":
        version = Editions(build_session(args.master), args.output, args.name).current()
        if version is None:
            parser.error(f"nothing has been published as {args.name} in {args.output}")
        print(version.folder)
        return

    job, options = jobs[args.job], dict(args.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if not options.keys() <= set(valid_options):
        parser.error(
            f"the options of {args.job} are: {', '.join(valid_options) or 'none'}"
        )
    if "output_dir" in valid_options:
        options.setdefault("output_dir", args.output)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablecraft").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = job(spark, args.input, **options)
    if args.output:
        with publish(spark, args.output, f"results/{args.job}") as version:
            version.write_table("rows", result_df)
    else:
        result_df.show()


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablecraft")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and what it is for")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "input", metavar="INPUT", help="the folder of input tables or files"
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="publish the results here instead of showing the first rows",
    )
    run_parser.add_argument(
        "--master", help="the Spark master; by default the launcher's"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    current_parser = subparsers.add_parser(
        "current", help="print the folder that holds the current edition of an output"
    )
    current_parser.add_argument(
        "output", metavar="FOLDER", help="the folder that the job was given as --output"
    )
    current_parser.add_argument(
        "name", metavar="NAME", help="the output's name within that folder"
    )
    current_parser.add_argument(
        "--master", help="the Spark master; by default the launcher's"
    )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON if valid and keeping it as a string otherwise."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
