"""Run the jobs of a configuration file."""

import argparse
from collections.abc import Sequence

from doorstep.jobs.config import load_config
from doorstep.jobs.extraction import save_default_schemas
from doorstep.jobs.staged import StagedRun
from doorstep.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    schemas_parser = subparsers.add_parser(
        "schemas",
        help="store the schemas that extracted tables must fit, if none are there",
    )
    run_parser = subparsers.add_parser(
        "run", help="run the job's unfinished tasks in order"
    )
    status_parser = subparsers.add_parser(
        "status", help="show which of the job's tasks are finished"
    )
    for subparser in (schemas_parser, run_parser, status_parser):
        subparser.add_argument(
            "config", help="a JSON or YAML file on any file system that Spark can reach"
        )
    task_group = run_parser.add_mutually_exclusive_group()
    task_group.add_argument("--only", metavar="TASK", help="run this task alone")
    task_group.add_argument(
        "--stop-after", metavar="TASK", help="run no task after this one"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Print an error and exit with status 1 if the configuration or input is invalid."""
    parser = _parser()
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        config = load_config(spark, args.config)
        if args.command == "schemas":
            save_default_schemas(spark, config)
        elif args.command == "run":
            StagedRun(spark, config).start(args.only, args.stop_after).show(
                truncate=False
            )
        else:
            StagedRun(spark, config).progress().show(truncate=False)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
