"""Run a job on the given paths, or a query on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.database import SETTING_PREFIX, Database
from millrace.plans.consumption import file_jobs, line_jobs
from millrace.plans.envelopes import jobs as envelopes
from millrace.plans.flights import jobs as flights
from millrace.plans.planets import jobs as planets
from millrace.plans.prices import jobs as prices
from millrace.plans.relay import detection, monitors
from millrace.plans.relay import jobs as relay
from millrace.session import build_session

# Each function becomes a subcommand of its subject, and its parameters become CLI options.
JOBS: dict[str, Sequence[Callable]] = {
    "consumption": (
        file_jobs.join_files,
        file_jobs.copy_then_join,
        file_jobs.join_drifting_lines,
        file_jobs.merge_open_records,
        file_jobs.append_consumption,
        file_jobs.import_folder,
        line_jobs.join_lines,
        line_jobs.fan_out_lines,
        line_jobs.join_arriving_lines,
        line_jobs.split_strictly,
        line_jobs.quarantine_faulty_lines,
    ),
    "envelopes": (
        envelopes.ingest_on_arrival,
        envelopes.load_record_files,
        envelopes.backfill,
        envelopes.upsert_latest_records,
    ),
    "relay": (
        relay.publish_files,
        relay.load_topic,
        relay.relay_files,
        relay.collect_dead_letters,
        detection.load_with_detected_schema,
        monitors.report_hourly_loads,
        monitors.total_by_activity,
    ),
    "planets": (
        planets.import_csv,
        planets.ingest_posts,
        planets.ingest_arriving_posts,
        planets.export_as_text,
        planets.store_catalogue,
        planets.merge_posts,
    ),
    "flights": (
        flights.train_and_score,
        flights.tune_and_compare,
        flights.tune_and_save,
        flights.score_test_flights,
        flights.train_from_export,
        flights.deliver_random_split,
        flights.train_and_save,
        flights.score_departures,
    ),
    "prices": (
        prices.keep_daily_prices,
        prices.train_and_predict,
        prices.forecast_single_feed,
        prices.train_models,
        prices.train_shared_model,
        prices.release,
        prices.retrain,
        prices.answer_requests,
        prices.answer_arriving_requests,
    ),
}

# Help text for options shared by several commands.
_OPTION_HELP = {
    "source": "the input: a file, a pattern, or a folder that is read at every depth",
    "consumption": "the consumption exports",
    "activities": "the list of activity codes",
    "data_dir": "the folder of stored Parquet tables",
    "target": "the folder to write to",
    "compression": "how the written files are compressed",
    "table": "the name of the table",
    "model_dir": "the folder that holds the versions of the model",
    "quarantine": "the folder for input that can't be used",
    "checkpoint": "the folder in which the stream remembers what it has done",
    "every": "keep running and look for input at this interval, such as '1 minute'",
    "upload_format": "whether each upload is a file of its own or a row of a Parquet file",
    "load_id": "a name for this load; running it again under the same name adds nothing twice",
    "seed": "the same seed and input give the same result",
}


def get_queries(subject: str) -> list[Callable]:
    """Return the subject's public query functions, which take a session and a data directory."""
    module = import_module(f"millrace.plans.{subject}.queries")
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def _build_argument_kwargs(parameter: inspect.Parameter, type_hint: object) -> dict:
    required = parameter.default is parameter.empty
    kwargs = {"required": True} if required else {"default": parameter.default}
    kwargs["help"] = _OPTION_HELP.get(parameter.name)
    if type_hint is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif type_hint in (int, float):
        kwargs["type"] = type_hint
    elif type_hint is DataFrame:
        kwargs["metavar"] = "PARQUET"
    elif get_origin(type_hint) is Literal:
        kwargs["choices"] = get_args(type_hint)
    return kwargs


def _add_commands(
    parser: argparse.ArgumentParser, functions: Sequence[Callable]
) -> None:
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions:
        description = inspect.getdoc(function).replace("``", "")
        command = commands.add_parser(
            function.__name__.replace("_", "-"),
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(function=function)
        type_hints = get_type_hints(function)
        for name, parameter in inspect.signature(function).parameters.items():
            if type_hints[name] not in (SparkSession, Database):
                option = "--" + name.replace("_", "-")
                command.add_argument(
                    option, **_build_argument_kwargs(parameter, type_hints[name])
                )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for the ``SUBJECT JOB`` and ``query SUBJECT QUERY`` commands."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(conf=[], output=None)
    groups = parser.add_subparsers(required=True, metavar="SUBJECT")
    query = groups.add_parser(
        "query", help="Reports and replays on a folder of stored tables."
    )
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query_groups = query.add_subparsers(required=True, metavar="SUBJECT")
    for subject, jobs in JOBS.items():
        summary = import_module(f"millrace.plans.{subject}").__doc__
        _add_commands(groups.add_parser(subject, help=summary), jobs)
        _add_commands(
            query_groups.add_parser(subject, help=summary), get_queries(subject)
        )
    return parser


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str, type_hint: object
) -> object:
    if type_hint is SparkSession:
        return spark
    if type_hint is Database:
        database = Database.from_session(spark)
        if database is None:
            raise SystemExit(f"this job needs the setting {SETTING_PREFIX}url")
        return database
    value = getattr(args, name)
    return spark.read.parquet(value) if type_hint is DataFrame else value


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and print its result, blocking on active streaming queries."""
    type_hints = get_type_hints(args.function)
    del type_hints["return"]
    result = args.function(
        **{n: _resolve_argument(spark, args, n, t) for n, t in type_hints.items()}
    )
    if args.output:
        result.write.parquet(args.output)
        return
    for item in result if isinstance(result, tuple) else [result]:
        if isinstance(item, DataFrame):
            item.show(truncate=40)
        elif isinstance(item, StreamingQuery):
            if item.isActive:
                spark.streams.awaitAnyTermination()
        elif item is not None:
            print(item)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI in a dedicated Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    with build_session(f"millrace {args.function.__name__}", dict(args.conf)) as spark:
        run(spark, args)
