"""Command-line interface: list jobs, run a job, or run a single stage against an output directory."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from factorloom.errors import StageError
from factorloom.plans import catalog, stages
from factorloom.session import get_session
from factorloom.sources.tables import OutputFolder

# Parsers for --set values, keyed by parameter type. All other types are parsed as JSON.
_ARG_PARSERS = {str: str, str | None: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0

    is_job = args.command == "run"
    func = catalog.jobs()[args.name] if is_job else stages.STAGES[args.name]
    try:
        parameters = _parse_parameters(func, args.set, supplied=2 if is_job else 1)
    except ValueError as error:
        parser.error(f"{args.name}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    spark = get_session(args.master)
    try:
        if not is_job:
            stages.run_stages(
                OutputFolder(spark, args.output_dir, args.format),
                {args.name: parameters},
            )
        elif args.save:
            func(spark, args.data_dir, **parameters).write.parquet(args.save)
        else:
            func(spark, args.data_dir, **parameters).show(truncate=False)
    except (AnalysisException, StageError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="factorloom", description="Multi-factor equity research on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    run_parser = subparsers.add_parser(
        "run", help="run a job over a market data folder"
    )
    run_parser.add_argument("name", choices=catalog.jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder instead of showing it",
    )

    stage_parser = subparsers.add_parser(
        "stage", help="run one stage from the tables that earlier stages wrote"
    )
    stage_parser.add_argument("name", choices=stages.STAGES)
    stage_parser.add_argument("output_dir")
    stage_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")

    for subparser in (run_parser, stage_parser):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="set a parameter",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _list_jobs() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.jobs(area).items():
            print(f"  {name:<33}{inspect.getdoc(job).splitlines()[0]}")


def _parse_parameters(
    func: Callable, settings: Sequence[str], supplied: int
) -> dict[str, object]:
    """Parse NAME=VALUE settings into keyword arguments for ``func``, skipping its first ``supplied`` parameters."""
    declared_params = dict(list(inspect.signature(func).parameters.items())[supplied:])
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in declared_params:
            raise ValueError(
                f"there is no parameter {name!r}; it takes {', '.join(declared_params) or 'none'}"
            )
        try:
            kwargs[name] = _ARG_PARSERS.get(
                declared_params[name].annotation, json.loads
            )(raw_value)
        except ValueError as error:
            raise ValueError(
                f"cannot read {raw_value!r} as a value of {name}"
            ) from error
    for name, parameter in declared_params.items():
        if parameter.default is parameter.empty and name not in kwargs:
            raise ValueError(f"--set {name}=VALUE is required")
    return kwargs
