"""Run a job against a persistent warehouse, a predefined query, or an ad hoc SQL query."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fairsky.functions.times import utc_midnight
from fairsky.operators.areas import BoundingBox
from fairsky.parameters import CONFIDENCE_LEVEL, HORIZON_HOURS
from fairsky.plans import (
    answers,
    archive,
    ingest,
    inventory,
    publishing,
    questions,
    runs,
    training,
)
from fairsky.plans.reporting import JobError, log
from fairsky.queries.catalog import get_all_queries
from fairsky.session import build_session
from fairsky.sources.dimensions import build_dimension_tables
from fairsky.sources.schemas import TABLE_SCHEMAS
from fairsky.sources.tables import read_table, read_tables, stream_table
from fairsky.sources.warehouse import Warehouse
from fairsky.streaming import panel, requests


@dataclass(frozen=True)
class Job:
    """A job definition whose `run` function takes input tables, a warehouse and options.

    If `streamed` is set, the first table is read as a streaming source.
    """

    run: Callable
    tables: tuple[str, ...] = ()
    options: tuple[str, ...] = ()
    streamed: bool = False


_PAYLOAD_TABLES = ("api_payloads", "locations")
_REQUEST_TABLES = ("activity_requests", "issued_forecasts")
_WEATHER_TABLES = ("weather_data",)

JOBS = {
    "ingest": Job(ingest.ingest_hourly, _PAYLOAD_TABLES),
    "load": Job(ingest.load_weather_table, _WEATHER_TABLES),
    "start-rolling": Job(ingest.start_rolling_panel, _WEATHER_TABLES),
    "refresh": Job(ingest.refresh_rolling_panel, _PAYLOAD_TABLES, ("run_date",)),
    "manifest": Job(archive.write_manifest, ("store_objects",), ("folder", "base_url")),
    "box-series": Job(
        archive.extract_box_series, ("grid_daily",), ("variable", "box", "run_date")
    ),
    "area-series": Job(archive.extract_area_series, ("areas", "grid_daily")),
    "trip-odds": Job(archive.export_trip_odds, ("areas", "grid_daily")),
    "climatology": Job(archive.store_climatology, ("grid_daily",)),
    "train": Job(training.train_series_models, _WEATHER_TABLES, ("target",)),
    "retrain": Job(training.retrain_series_models, _WEATHER_TABLES, ("before",)),
    "forecast": Job(
        training.forecast_from_models, options=("horizon", "confidence_level")
    ),
    "regress": Job(
        training.forecast_with_regressors, _WEATHER_TABLES, ("target", "horizon")
    ),
    "publish": Job(publishing.publish_forecasts, ("issued_forecasts",), ("horizon",)),
    "export": Job(
        publishing.export_forecasts,
        ("issued_forecasts",),
        ("source_table", "lead_hours"),
    ),
    "respond": Job(answers.answer_forecast_requests, _REQUEST_TABLES),
    "assess": Job(answers.assess_requests, _REQUEST_TABLES),
    "salvage-replies": Job(answers.salvage_replies, ("advisor_replies",)),
    "run-payloads": Job(
        runs.run_from_payloads, _PAYLOAD_TABLES, ("start_at", "horizon")
    ),
    "run-verdicts": Job(
        runs.run_to_verdicts, ("weather_data", "activity_requests"), ("start_at",)
    ),
    "run-archive": Job(
        runs.run_from_archive,
        ("store_objects", "grid_daily"),
        ("folder", "base_url", "box", "run_date", "start_at"),
    ),
    "stream-payloads": Job(
        panel.upsert_payloads, _PAYLOAD_TABLES, ("interval",), streamed=True
    ),
    "stream-rollup": Job(
        panel.roll_up_readings, _WEATHER_TABLES, ("interval",), streamed=True
    ),
    "stream-quality": Job(
        panel.monitor_quality, _WEATHER_TABLES, ("interval",), streamed=True
    ),
    "stream-requests": Job(
        requests.assess_arriving_requests, _REQUEST_TABLES, ("interval",), streamed=True
    ),
}

_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the date that fixes the rolling window",
    },
    "before": {
        "type": lambda text: utc_midnight(date.fromisoformat(text)),
        "required": True,
        "help": "train on the history before this UTC date",
    },
    "box": {
        "type": lambda text: BoundingBox(*map(float, text.split(","))),
        "required": True,
        "help": "lat_min,lat_max,lon_min,lon_max",
    },
    "folder": {"required": True, "help": "the archive's folder in the object store"},
    "base_url": {"required": True, "help": "what to put before each object key"},
    "variable": {"default": "prectotcorr", "help": "the archive variable"},
    "target": {"help": "one parameter name or service code; all six if left out"},
    "horizon": {
        "type": int,
        "default": HORIZON_HOURS,
        "help": "the hours that a forecast covers",
    },
    "confidence_level": {
        "type": float,
        "default": CONFIDENCE_LEVEL,
        "help": "the level of the intervals",
    },
    "source_table": {
        "default": "issued_forecasts",
        "help": "the source to name in the metadata",
    },
    "lead_hours": {
        "type": int,
        "default": 168,
        "help": "how many hours of each series to export",
    },
    "start_at": {"help": "the stage at which to restart"},
    "interval": {
        "help": "keep watching at this interval, such as '5 minutes', rather than stop when caught up"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a job, a SQL query or the quality gate fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (JobError, ValueError) as error:
        log.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fairsky", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=_list_queries
    )

    def add_command(
        name: str, summary: str, **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.set_defaults(**defaults)
        return subparser

    query_parser = add_command("query", "Run a ready-made query.", command=_run_query)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument(
        "--output",
        help="write the result here as Parquet rather than show its first rows",
    )

    sql_parser = add_command(
        "sql", "Answer a SQL question about the input tables.", command=_answer_question
    )
    sql_parser.add_argument("question")
    sql_parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="a JSON object with the :named parameters",
    )
    sql_parser.add_argument(
        "--output",
        help="write all rows here as Parquet rather than show the first page",
    )

    advise_parser = add_command(
        "advise", "Judge one activity at one place and time.", command=_advise
    )
    for name, arg_type in (
        ("lat", float),
        ("lon", float),
        ("start", str),
        ("end", str),
        ("activity", str),
    ):
        advise_parser.add_argument(name, type=arg_type)

    forecast_parser = add_command(
        "forecast-at",
        "Give the interpolated forecast for one place and time range.",
        command=_forecast_at,
    )
    for name, arg_type in (
        ("name", str),
        ("lat", float),
        ("lon", float),
        ("start", str),
        ("end", str),
    ):
        forecast_parser.add_argument(name, type=arg_type)

    describe_parser = add_command(
        "describe",
        "Describe tables of an input or warehouse folder.",
        command=_describe_tables,
    )
    describe_parser.add_argument("tables", nargs="+")

    add_command(
        "gate",
        "Check whether the history and the issued forecasts may be trusted.",
        command=_run_quality_gate,
    )

    for name, job in JOBS.items():
        subparser = add_command(
            name,
            job.run.__doc__.splitlines()[0],
            command=_run_job,
            job=job,
            own_forecast=False,
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder for the job's output"
        )
        subparser.add_argument(
            "--database",
            default="weather",
            help="the catalog database of the warehouse's tables",
        )
        if "issued_forecasts" in job.tables:
            subparser.add_argument(
                "--own-forecast",
                action="store_true",
                help="read the warehouse's forecast table",
            )
        for option in job.options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in get_all_queries().items():
        print(f"{name:32}{query.__doc__}")
    return 0


def _run_query(arguments: argparse.Namespace) -> int:
    result = get_all_queries()[arguments.name](_get_or_create_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    return 0


def _answer_question(arguments: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    tables = {
        name: read_table(spark, arguments.data, name)
        for name in TABLE_SCHEMAS
        if name in arguments.question.lower()
    }
    row_limit = None if arguments.output else questions.PAGE_ROWS
    result = questions.run_query(
        arguments.question,
        tables | build_dimension_tables(spark),
        arguments.parameters,
        row_limit,
    )
    if not result.success:
        raise JobError(f"{result.error_type}: {result.error}")
    if arguments.output:
        result.rows.write.parquet(arguments.output)
    else:
        result.rows.show(row_limit, truncate=False)
    print(f"{result.total_rows} rows in all, {result.elapsed_ms} ms")
    return 0


def _advise(arguments: argparse.Namespace) -> int:
    forecasts = read_table(_get_or_create_session(), arguments.data, "issued_forecasts")
    advice = answers.advise(
        forecasts,
        arguments.lat,
        arguments.lon,
        arguments.start,
        arguments.end,
        arguments.activity,
    )
    print(json.dumps(advice, indent=2, ensure_ascii=False))
    return 0


def _forecast_at(arguments: argparse.Namespace) -> int:
    forecasts = read_table(_get_or_create_session(), arguments.data, "issued_forecasts")
    location = arguments.name, arguments.lat, arguments.lon
    response = answers.forecast_at(forecasts, *location, arguments.start, arguments.end)
    print(json.dumps(response, indent=2, default=str, ensure_ascii=False))
    return int(response["status"] != "ok")


def _describe_tables(arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(_get_or_create_session(), arguments.data, "inputs")
    descriptions = (
        inventory.describe_tables(warehouse, arguments.tables).toArrow().to_pylist()
    )
    print(json.dumps(descriptions, indent=2, default=str, ensure_ascii=False))
    return int(any(table["error"] for table in descriptions))


def _run_quality_gate(arguments: argparse.Namespace) -> int:
    result = publishing.run_quality_gate(
        *read_tables(
            _get_or_create_session(), arguments.data, "weather_data", "issued_forecasts"
        )
    )
    return 0 if result.report["passed"] else 1


def _run_job(arguments: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    job = arguments.job
    warehouse = Warehouse(spark, arguments.warehouse, arguments.database)

    def read_input(name: str) -> DataFrame:
        if name == "issued_forecasts" and arguments.own_forecast:
            return warehouse.read(training.FORECAST_TABLE, TABLE_SCHEMAS[name])
        reader = stream_table if job.streamed and name == job.tables[0] else read_table
        return reader(spark, arguments.data, name)

    options = {option: getattr(arguments, option) for option in job.options}
    result = job.run(*map(read_input, job.tables), warehouse, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return 0
