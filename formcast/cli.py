"""Command-line interface. Run ``python -m formcast <command> --help`` for usage."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from formcast.ml.registry import standard_models
from formcast.plans.weekly import Delivery, read_delivery, run_week
from formcast.queries import (
    backtests,
    design,
    exploration,
    features,
    forecasts,
    ingest,
    inspection,
    snapshots,
    streams,
)
from formcast.session import start_session
from formcast.sources.landing import (
    filter_catalogue_files,
    filter_player_files,
    read_files,
)
from formcast.sources.store import Store

QUERY_MODULES = (
    ingest,
    snapshots,
    features,
    exploration,
    design,
    backtests,
    inspection,
    forecasts,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formcast")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all queries and what they give")

    query = subparsers.add_parser("query", help="run one query")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--tables", required=True, help="folder of the input tables")
    query.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    query.set_defaults(job=_run_query)

    weekly = subparsers.add_parser(
        "weekly", help="ingest, rebuild features, forecast and validate"
    )
    weekly.add_argument("--store", required=True, help="folder that keeps all results")
    weekly.add_argument(
        "--run", required=True, help="name of this week's run; repeat it to resume"
    )
    source = weekly.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of the fetch tables")
    source.add_argument("--files", help="folder of responses, one to a JSON file")
    weekly.add_argument(
        "--take-over",
        action="store_true",
        help="start from the players, teams and documents beside the fetch tables",
    )
    weekly.add_argument(
        "--models", nargs="+", choices=list(standard_models()), help="default: all"
    )
    weekly.set_defaults(job=_run_weekly)

    compact = subparsers.add_parser(
        "compact", help="merge the small files of a store's logs"
    )
    compact.add_argument("--store", required=True, help="folder that keeps the logs")
    compact.set_defaults(job=_run_compaction)

    for subparser in (query, weekly, compact):
        subparser.add_argument(
            "--output", help="new folder to write the result to as Parquet"
        )
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return all_queries()[options.name](spark, options.tables, **dict(options.set))


def _run_weekly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.tables:
        delivery = read_delivery(spark, options.tables, options.take_over)
    else:
        files_df = read_files(spark, options.files)
        delivery = Delivery(
            filter_catalogue_files(files_df), filter_player_files(files_df)
        )
    models = standard_models().only(*(options.models or standard_models()))
    return run_week(Store(spark, options.store), delivery, options.run, models)


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.store)
    store.compact_logs()
    return store.document_log.file_counts().orderBy("retrieval_day")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "weekly" and options.take_over and not options.tables:
        parser.error("--take-over needs --tables")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("formcast").setLevel(logging.INFO)
    result_df = options.job(start_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
