"""Run the jobs, streams and queries from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fieldtally import catalog, filesystem
from fieldtally.commands import JOBS, loads, repairs
from fieldtally.commands.options import OUTPUT_OPTIONS, instant, output
from fieldtally.scratch import scratch_scope
from fieldtally.session import build_session
from fieldtally.sinks.store import Store
from fieldtally.streaming.running import utc_now


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and remove its scratch files afterwards."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldtally").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog.discover_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    spark = build_session()
    with scratch_scope(spark):
        if args.command == "query":
            output(
                catalog.discover_queries()[args.name](spark, args.data_dir),
                args.to,
                args.format,
            )
        else:
            args.job(_open_store(spark, args), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job, options in JOBS.items():
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("store", help="the store's root folder")
        job_parser.add_argument(
            "--create",
            action="store_true",
            help="start an empty store if there is none",
        )
        job_parser.add_argument(
            "--run-time", type=instant, default=utc_now(), help="ISO time; default: now"
        )
        for flag, kwargs in options:
            job_parser.add_argument(flag, **kwargs)

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument(
        "name", choices=catalog.discover_queries(), metavar="NAME"
    )
    query_parser.add_argument(
        "data_dir", help="a folder of <table>.parquet, or a store"
    )
    for flag, kwargs in OUTPUT_OPTIONS:
        query_parser.add_argument(flag, **kwargs)
    return parser


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the store, exiting if it does not exist and the command is not allowed to create it.

    A mistyped path must not be treated as an empty store, or a refresh would publish empty reports.
    """
    allow_create = (
        args.job in (loads.adopt, loads.backfill, repairs.rebuild) or args.create
    )
    if not allow_create and not filesystem.exists(spark, args.store):
        raise SystemExit(
            f"There is no store at {args.store}. Pass --create to start an empty one."
        )
    return Store(spark, args.store)
