"""CLI with one subcommand per job, exposing its parameters as options, plus ``sql`` to query the star schema."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from shopstrata.catalog import JOBS, Job
from shopstrata.errors import ShopstrataError
from shopstrata.plans.warehouse import register_star_schema
from shopstrata.session import build_session
from shopstrata.sources.scratch import scratch_scope
from shopstrata.sources.tables import OutputFolder

SQL_COMMAND = "sql"
_SHARED_PARAMETERS = ("spark", "data_dir", "output_dir")


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one command and return the exit status."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    if not args.output_dir and (args.save or args.command == SQL_COMMAND):
        parser.error(
            "--output-dir is needed to save a result or to query the star schema"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shopstrata").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            _output_result(_run_command(spark, args), args)
    except ShopstrataError as error:
        print(f"shopstrata: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--output-dir", help="where tables are written; without it, nothing is kept"
    )
    shared.add_argument(
        "--save",
        choices=("parquet", "csv"),
        help="write the result to results/ in the output folder",
    )
    shared.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print of an unsaved result",
    )
    shared.add_argument("--master", help="Spark master, unless spark-submit sets it")

    parser = argparse.ArgumentParser(
        prog="shopstrata", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(
                name, parents=[shared], help=summary, description=description
            ),
            job,
        )
    if jobs is JOBS:
        sql = subparsers.add_parser(
            SQL_COMMAND,
            parents=[shared],
            help="Query the star schema in the output folder.",
        )
        sql.add_argument(
            "statement",
            help="Spark SQL over dim_customers_processed and fact_transactions",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("--data-dir", required=True, help="the folder of input tables")
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in _SHARED_PARAMETERS:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_get_argument_options(type_hints[name]),
            )


def _get_argument_options(annotation: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter with this type annotation."""
    if isinstance(annotation, UnionType):
        return _get_argument_options(
            str if str in get_args(annotation) else get_args(annotation)[0]
        )
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "*", "type": get_args(annotation)[0]}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation}


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == SQL_COMMAND:
        register_star_schema(OutputFolder(spark, args.output_dir))
        return spark.sql(args.statement)
    _, *parameters = inspect.signature(args.job).parameters
    return args.job(spark, **{name: getattr(args, name) for name in parameters})


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        result.show(args.show, truncate=False)
        return
    output = OutputFolder(result.sparkSession, args.output_dir)
    write = output.replace_csv if args.save == "csv" else output.replace
    write(f"results/{args.command}", result)
