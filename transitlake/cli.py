"""Command-line interface with one subcommand per stream, and `run` for the named jobs."""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from transitlake import schemas
from transitlake.plans.catalog import JOBS
from transitlake.session import build_session
from transitlake.sources import layouts
from transitlake.sources.inputs import stream_input, stream_snapshot_files
from transitlake.sources.keyed_tables import CopyOnWriteTable, MergeOnReadTable
from transitlake.sources.storage import BatchFolder
from transitlake.sources.topics import DEFAULT_PARTITIONS, open_topic
from transitlake.streaming import ingest, publish
from transitlake.streaming.flow import (
    STOP_GRAIN,
    TRIP_GRAIN,
    StreamingPipeline,
    Locations,
)
from transitlake.streaming.runner import Run

_UPSERT_POLICIES = {
    "newest": layouts.newest_wins,
    "last-commit": layouts.last_commit_wins,
    "last-poll": layouts.last_poll_wins,
}
_MESSAGE_KINDS = {"trips": publish.TRIPS, "timetables": publish.TIMETABLES}
_STORAGE_TYPES = {"copy-on-write": CopyOnWriteTable, "merge-on-read": MergeOnReadTable}
_SILVER_GRAINS = {"stops": STOP_GRAIN, "trips": TRIP_GRAIN}
_LOCATION_HELP = {
    "polls": "a Parquet file or folder of feed polls",
    "poll-files": "a folder of <feed_name>/<poll_id>.pb files",
    "updates": "a Parquet file or folder of parsed trip messages",
    "topic": "a topic folder, or kafka://host:port/name",
    "bronze": "the folder of the trip table",
    "silver": "the folder of the silver table",
    "table": "the folder of the table",
    "quarantine": "the folder for input that cannot be used",
    "checkpoint": "the folder in which the stream keeps its progress",
    "data": "the folder with the input tables",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command using `spark`, or a new session if none is given."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    app_name = f"transitlake {options.command}"
    options.handler(
        spark or build_session(app_name, options.master, dict(options.conf)), options
    )


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the trip updates in feed polls to a topic."""
    publish.start_publisher(
        _polls(spark, options),
        open_topic(spark, options.topic, options.partitions),
        BatchFolder(spark, options.quarantine),
        _build_run_config(options),
        _MESSAGE_KINDS[options.kind],
        options.max_entities,
    ).awaitTermination()


def _run_bronze(spark: SparkSession, options: Namespace) -> None:
    """Stream the trip topic into the trip table."""
    records = open_topic(spark, options.topic).read_stream()
    table = _get_bronze_table(spark, options)
    quarantine = BatchFolder(spark, options.quarantine)
    ingest.start_bronze(
        records, table, quarantine, _build_run_config(options)
    ).awaitTermination()


def _run_silver(spark: SparkSession, options: Namespace) -> None:
    """Stream trip changes into a silver table."""
    if options.bronze:
        changes = _get_bronze_table(spark, options).change_stream()
        version = _UPSERT_POLICIES[options.policy](schemas.RECORD_POSITION)
    else:
        changes = stream_input(spark, options.updates, schemas.TRIP_UPDATE)
        changes = changes.selectExpr("*", "bigint(batch_no) AS commit_no")
        version = _UPSERT_POLICIES[options.policy](schemas.LOG_POSITION)
    grain = _SILVER_GRAINS[options.shape]
    table = _STORAGE_TYPES[options.storage](
        spark, options.silver, grain.layout(version)
    )
    grain.start(changes, table, _build_run_config(options)).awaitTermination()


def _rebuild_silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a copy-on-write stop table from all commits of the trip table."""
    layout = layouts.silver_stops(
        _UPSERT_POLICIES[options.policy](schemas.RECORD_POSITION)
    )
    table = CopyOnWriteTable(spark, options.silver, layout)
    ingest.rebuild_silver_stops(_get_bronze_table(spark, options), table)


def _run_timetable(spark: SparkSession, options: Namespace) -> None:
    """Stream the timetable topic into a table of arrivals and departures."""
    records = open_topic(spark, options.topic).read_stream()
    table = CopyOnWriteTable(spark, options.table, layouts.TIMETABLE_SPEC)
    quarantine = BatchFolder(spark, options.quarantine)
    ingest.start_timetable(
        records, table, quarantine, _build_run_config(options)
    ).awaitTermination()


def _run_flow(spark: SparkSession, options: Namespace) -> None:
    """Run bronze and silver together, and the publisher too if polls are given."""
    locations = Locations(
        options.topic, options.bronze, options.silver, options.quarantine
    )
    StreamingPipeline(
        spark,
        locations,
        _polls(spark, options),
        _STORAGE_TYPES[options.storage],
        policy=_UPSERT_POLICIES[options.policy],
        shape=_SILVER_GRAINS[options.shape],
        max_entities=options.max_entities,
        partitions=options.partitions,
    ).run(_build_run_config(options))


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a named job on a data folder."""
    job = JOBS[options.job]
    settings = {name: _parse_json_or_text(value) for name, value in options.set}
    job_params = list(inspect.signature(job).parameters)[2:]
    if not settings.keys() <= set(job_params):
        raise SystemExit(
            f"the settings of {options.job} are: {', '.join(job_params) or 'none'}"
        )
    result = job(spark, options.data, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _polls(spark: SparkSession, options: Namespace) -> DataFrame | None:
    if options.poll_files:
        return stream_snapshot_files(spark, options.poll_files)
    return (
        stream_input(spark, options.polls, schemas.FEED_SNAPSHOT)
        if options.polls
        else None
    )


def _get_bronze_table(spark: SparkSession, options: Namespace) -> MergeOnReadTable:
    version = _UPSERT_POLICIES[options.policy](schemas.RECORD_POSITION)
    return MergeOnReadTable(spark, options.bronze, layouts.bronze_trips_spec(version))


def _build_run_config(options: Namespace) -> Run:
    return Run(options.checkpoint, options.every)


def _parse_json_or_text(value: str):
    try:
        return json.loads(value)
    except ValueError:
        return value


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="transitlake")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *locations: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        if "checkpoint" in locations:
            subparser.add_argument(
                "--every", help="keep running, for example every '30 seconds'"
            )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        _add_key_value_option(subparser, "conf", "a Spark setting")
        return subparser

    publisher = add_command(
        "publish", _run_publish, "topic", "quarantine", "checkpoint"
    )
    _add_exclusive_options(publisher, "polls", "poll-files")
    _add_choice_option(publisher, "kind", _MESSAGE_KINDS, "the form of the messages")
    _add_publisher_options(publisher)

    bronze = add_command(
        "bronze", _run_bronze, "topic", "bronze", "quarantine", "checkpoint"
    )
    _add_choice_option(bronze, "policy", _UPSERT_POLICIES, "which row wins")

    silver = add_command("silver", _run_silver, "silver", "checkpoint")
    _add_exclusive_options(silver, "bronze", "updates")
    _add_silver_options(silver)

    rebuild = add_command("rebuild-silver", _rebuild_silver, "bronze", "silver")
    _add_choice_option(rebuild, "policy", _UPSERT_POLICIES, "which row wins")

    add_command(
        "timetable", _run_timetable, "topic", "table", "quarantine", "checkpoint"
    )

    flow = add_command(
        "flow", _run_flow, "topic", "bronze", "silver", "quarantine", "checkpoint"
    )
    _add_exclusive_options(flow, "polls", "poll-files", required=False)
    _add_publisher_options(flow)
    _add_silver_options(flow)

    job = add_command("run", _run_job, "data")
    job.add_argument("job", choices=JOBS, metavar="job", help="a name from `list`")
    job.add_argument("--output", help="write the result to this new Parquet folder")
    _add_key_value_option(job, "set", "a setting of the job, such as work_dir=...")

    subparsers.add_parser("list", help="List the named jobs.")
    return parser


def _add_publisher_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-entities", type=int, help="use only a snapshot's first entities"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="of a topic folder (%(default)s)",
    )


def _add_silver_options(parser: ArgumentParser) -> None:
    _add_choice_option(parser, "policy", _UPSERT_POLICIES, "which row wins")
    _add_choice_option(parser, "shape", _SILVER_GRAINS, "what a row is")
    _add_choice_option(parser, "storage", _STORAGE_TYPES, "how silver is kept")


def _add_exclusive_options(
    parser: ArgumentParser, *locations: str, required: bool = True
) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    for location in locations:
        group.add_argument(f"--{location}", help=_LOCATION_HELP[location])


def _add_choice_option(
    parser: ArgumentParser, name: str, choices: dict, help_text: str
) -> None:
    default = next(iter(choices))
    parser.add_argument(
        f"--{name}", choices=choices, default=default, help=f"{help_text} ({default})"
    )


def _add_key_value_option(parser: ArgumentParser, name: str, help_text: str) -> None:
    parser.add_argument(
        f"--{name}",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )
