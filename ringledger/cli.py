"""Run a job or a predefined query. Jobs read their settings from environment variables."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from ringledger import entrypoints
from ringledger.plans.catalog import QUERIES, STREAMS
from ringledger.session import job_session
from ringledger.settings import SettingsError
from ringledger.sources.lake import NoInputError

JOBS = {
    "extract": entrypoints.extract,
    "analytics": entrypoints.analytics,
    "backfill": entrypoints.backfill,
    "repair": entrypoints.repair,
    "arrivals": entrypoints.arrivals,
    "merge": entrypoints.merge,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command == "list":
            for name, query in QUERIES.items():
                print(f"{name:33}{_get_docstring_summary(query)}")
        elif args.command == "query":
            _run_query(args.name, args.data_dir, args.output)
        elif args.command == "stream":
            _run_stream(args.name, args.data_dir, args.folder)
        else:
            JOBS[args.command]()
    except (SettingsError, NoInputError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        subparsers.add_parser(name, help=_get_docstring_summary(job))
    subparsers.add_parser("list", help="Name the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="as shown by 'list'"
    )
    query_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show a preview"
    )
    stream_parser = subparsers.add_parser(
        "stream", help="Bring a streaming job's table up to date."
    )
    stream_parser.add_argument(
        "name", choices=STREAMS, metavar="name", help=", ".join(STREAMS)
    )
    stream_parser.add_argument(
        "data_dir", help="the folder in which the tables' files arrive"
    )
    stream_parser.add_argument(
        "folder", help="the job's table and checkpoint; the same folder resumes"
    )
    return parser


def _run_query(name: str, data_dir: str, output_dir: str | None) -> None:
    with job_session(name, None, os.environ) as spark:
        result = QUERIES[name](spark, data_dir)
        if output_dir:
            result.write.parquet(output_dir)
        else:
            result.show(truncate=False)


def _run_stream(name: str, data_dir: str, job_dir: str) -> None:
    with job_session(name, None, os.environ) as spark:
        STREAMS[name](spark, data_dir, job_dir)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]
