"""The command line: one command per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpace.jobs import (
    enforcement,
    full_run,
    master_data,
    migration,
    publishing,
    readmission,
    reports,
)
from roadpace.operators.records import flatten_records
from roadpace.operators.road import Road
from roadpace.operators.validation import cast_camera_events
from roadpace.plans.catalog import QUERIES
from roadpace.plans.inputs import TABLES
from roadpace.schemas import LATENCY_SCHEMA, PROGRESS_SCHEMA, VIOLATION_RECORD_SCHEMA
from roadpace.session import build_session
from roadpace.settings import StreamSettings, TrendSettings
from roadpace.sources import csv_files
from roadpace.sources.feed import Feed, FolderFeed, KafkaFeed
from roadpace.sources.location import Location
from roadpace.sources.master_tables import MasterTables
from roadpace.sources.tables import write_table
from roadpace.sources.violation_store import ViolationStore
from roadpace.streaming import intake, movement, speeding, upserts, watermarked
from roadpace.streaming.enforcement import LiveEnforcement
from roadpace.streaming.landing import LandingTable
from roadpace.streaming.progress import ProgressLog
from roadpace.streaming.registrations import RegistrationJob
from roadpace.streaming.runner import run_jobs

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], None]

_STREAMING_JOBS = {
    job.name: job
    for job in (
        intake.ArchiveJob,
        speeding.InstantViolationJob,
        speeding.IntervalStatsJob,
        speeding.SlidingTrendJob,
        speeding.LeaderboardJob,
        speeding.OffenderAlertJob,
        upserts.StoreUpsertJob,
        movement.PassageJob,
        movement.UnmatchedEntryJob,
        movement.JourneyJob,
        watermarked.WatermarkedPassageJob,
        watermarked.WatermarkedIntervalStatsJob,
    )
}

_PATH_ARGUMENT_HELP = {
    "cameras": "CSV file of the cameras",
    "registry": "CSV export of the vehicle registry",
    "master-data": "folder of the master tables",
    "store": "folder of the violation store",
    "records": "table of plate-day records",
    "data-dir": "folder of input tables",
    "output": "folder to write to",
}


def _get_table_location(args: Arguments, path: str) -> Location:
    return Location(path, args.table_format, dict(args.table_option))


def _get_output_location(args: Arguments) -> Location:
    return _get_table_location(args, args.output)


def _read_table(
    spark: SparkSession, args: Arguments, path: str, schema: StructType
) -> DataFrame:
    return spark.read.load(
        path,
        args.table_format,
        schema,
        **_get_table_location(args, path).spark_options(),
    )


def _read_overrides(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return csv_files.read_overrides(spark, args.overrides) if args.overrides else None


def _get_master_tables(spark: SparkSession, args: Arguments) -> MasterTables:
    folder = _get_table_location(args, args.master_data)
    if not {"cameras", "vehicles"} <= set(folder.names(spark)):
        raise ValueError(
            f"no master tables under {args.master_data}; run load-master-data first"
        )
    return MasterTables(spark, folder)


def _load_road(spark: SparkSession, args: Arguments) -> Road:
    return Road.from_tables(
        _get_master_tables(spark, args).cameras(), _read_overrides(spark, args)
    )


def _get_event_files(args: Arguments) -> str | dict[int, str]:
    return args.events or {int(camera): path for camera, path in args.camera_events}


def _build_feed(args: Arguments) -> Feed:
    topics = tuple(args.topic)
    if args.feed_folder:
        return FolderFeed(args.feed_folder, topics)
    return KafkaFeed(
        args.kafka,
        topics,
        args.starting_offsets,
        args.max_messages_per_batch,
        args.senders,
    )


def _build_stream_settings(args: Arguments) -> StreamSettings:
    return StreamSettings(
        lateness=args.lateness_minutes, trigger_interval=args.trigger_seconds
    )


def _get_violation_store(spark: SparkSession, args: Arguments) -> ViolationStore:
    # An unwritten store reads as empty, and a mistyped path must not blank out a report.
    folder = _get_table_location(args, args.store)
    if "entries" not in folder.names(spark):
        raise ValueError(f"no violations are stored under {args.store}")
    return ViolationStore(spark, folder)


def _get_report_location(args: Arguments) -> Location:
    return Location(args.output, args.format)


def load_master_data(spark: SparkSession, args: Arguments) -> None:
    """Replace the camera and vehicle tables from their CSV exports."""
    master_data.load_master_data(
        spark, args.cameras, args.registry, _get_table_location(args, args.master_data)
    )


def merge_registrations(spark: SparkSession, args: Arguments) -> None:
    """Upsert a later registry export into the vehicle table."""
    lines = csv_files.read_registrations(spark, args.registry)
    master_data.merge_registrations(_get_master_tables(spark, args), lines)


def stream_registrations(spark: SparkSession, args: Arguments) -> None:
    """Upsert registry exports as they appear in a folder, and log what each line did."""
    job = RegistrationJob(
        spark, _get_output_location(args), _get_master_tables(spark, args)
    )
    lines = csv_files.stream_registrations(spark, args.registry)
    run_jobs([job], lines, StreamSettings(trigger_interval=args.trigger_seconds))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the cameras' CSV files to their topics, one message per batch."""
    publishing.publish_camera_files(
        spark,
        _get_event_files(args),
        _build_feed(args),
        _get_output_location(args),
        args.target_events,
        args.single_line,
    )


def land(spark: SparkSession, args: Arguments) -> None:
    """Stream the topics' events into a table, resuming from its checkpoint."""
    table = LandingTable(spark, _get_output_location(args))
    messages = _build_feed(args).read_stream(spark)
    if args.starting_offsets == "latest":
        table.skip_backlog(messages)
    table.run(messages, StreamSettings(trigger_interval=args.trigger_seconds))


def enforce(spark: SparkSession, args: Arguments) -> None:
    """Run live enforcement on the feed, resuming from its checkpoints."""
    system = LiveEnforcement(
        spark,
        _get_output_location(args),
        _load_road(spark, args),
        _build_stream_settings(args),
    )
    messages = _build_feed(args).read_stream(spark)
    if args.starting_offsets == "latest":
        system.detections.skip_backlog(messages)
    system.run(messages)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Keep live views of the feed up to date, resuming from their checkpoints."""
    if args.feed_folder and args.starting_offsets == "latest":
        raise ValueError(
            "views of topic folders always start from the earliest message"
        )
    road = _load_road(spark, args)
    settings = _build_stream_settings(args)
    watermark = {"lateness": settings.lateness, "topics": args.topic}
    extras = {
        speeding.LeaderboardJob: {"vehicles": _get_master_tables(spark, args).vehicles},
        movement.PassageJob: {"settings": settings},
        movement.UnmatchedEntryJob: {"settings": settings},
        watermarked.WatermarkedPassageJob: watermark,
        watermarked.WatermarkedIntervalStatsJob: watermark,
    }
    views = [_STREAMING_JOBS[name] for name in args.views]
    jobs = [
        view(spark, _get_output_location(args), road, **extras.get(view, {}))
        for view in views
    ]
    progress = ProgressLog(spark, _get_output_location(args) / "progress")
    run_jobs(jobs, _build_feed(args).read_stream(spark), settings, progress)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Merge the violations in the cameras' CSV files into the store."""
    events = csv_files.read_camera_events(
        spark, _get_event_files(args), args.single_line
    )
    enforcement.backfill(
        cast_camera_events(events), _load_road(spark, args), _get_output_location(args)
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Reread the feed in batch: add what lateness hid, and set aside unusable messages."""
    messages = _build_feed(args).read(spark)
    enforcement.backfill_from_feed(
        messages, _load_road(spark, args), _get_output_location(args)
    )
    publishing.quarantine_unusable_messages(messages, _get_output_location(args))


def replay_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Readmit the feed's rejects that only lack a camera id, and store what they reveal."""
    readmission.replay_quarantine(
        _build_feed(args).read(spark),
        _load_road(spark, args),
        _get_output_location(args),
    )


def import_records(spark: SparkSession, args: Arguments) -> None:
    """Merge plate-day records from another system into the store."""
    records = _read_table(spark, args, args.records, VIOLATION_RECORD_SCHEMA)
    ViolationStore(spark, _get_table_location(args, args.store)).merge(
        flatten_records(records).distinct()
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the store as a flat table with one folder per date."""
    enforcement.export_violations(
        _get_violation_store(spark, args).entries(), _get_output_location(args)
    )


def compact_store(spark: SparkSession, args: Arguments) -> None:
    """Write the store's nested records, and merge its small files. Stop its live job first."""
    _get_violation_store(spark, args).compact(
        args.date and [day.isoformat() for day in args.date]
    )


def compact_vehicles(spark: SparkSession, args: Arguments) -> None:
    """Fold the upserts into the vehicle table. Stop the jobs that use it first."""
    _get_master_tables(spark, args).compact()


def migrate(spark: SparkSession, args: Arguments) -> None:
    """Copy tables to another storage format, and verify every copy row by row."""
    target = Location(args.output, args.target_format, dict(args.target_option))
    schemas = {name: TABLES[name] for name in args.tables}
    migration.migrate_tables(
        spark, schemas, _get_table_location(args, args.data_dir), target
    )


def trend_report(spark: SparkSession, args: Arguments) -> None:
    """Write the trend of instantaneous violations, its percentiles and its extremes."""
    settings = TrendSettings(
        interval=args.interval_minutes,
        speed_spike_percent=args.speed_spike_percent,
        count_spike_percent=args.count_spike_percent,
        red_count=args.red_count,
        orange_count=args.orange_count,
        frame_intervals=args.frame_intervals,
    )
    reports.trend_report(
        _get_violation_store(spark, args).entries(),
        _get_report_location(args),
        settings,
    )


def daily_report(spark: SparkSession, args: Arguments) -> None:
    """Write the top violators and the summary of one date or of all."""
    vehicles = _get_master_tables(spark, args).vehicles()
    reports.daily_report(
        _get_violation_store(spark, args).entries(),
        vehicles,
        _get_report_location(args),
        args.date,
    )


def map_report(spark: SparkSession, args: Arguments) -> None:
    """Write the map's cameras, routes and totals."""
    reports.map_report(
        _get_violation_store(spark, args).entries(),
        _load_road(spark, args),
        _get_report_location(args),
    )


def deployment_report(spark: SparkSession, args: Arguments) -> None:
    """Compare deployments of live enforcement by their latency and progress logs."""
    latency = {
        name: _read_table(spark, args, log, LATENCY_SCHEMA)
        for name, log, _ in args.deployment
    }
    progress = {
        name: _read_table(spark, args, log, PROGRESS_SCHEMA)
        for name, _, log in args.deployment
    }
    reports.deployment_report(latency, progress, _get_report_location(args))


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Run the whole system once, from the CSV files to the daily report."""
    files = args.cameras, args.registry, _get_event_files(args)
    full_run.run_from_files(
        spark,
        *files,
        _get_output_location(args),
        _read_overrides(spark, args),
        args.single_line,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of Parquet tables and write its result."""
    result = QUERIES[args.name](spark, args.data_dir)
    write_table(result, _get_report_location(args) / args.name)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_event_files(command: argparse.ArgumentParser) -> None:
    files = command.add_mutually_exclusive_group(required=True)
    files.add_argument(
        "--events", help="folder with a camera_id=<id> folder of CSV files each"
    )
    files.add_argument(
        "--camera-events",
        nargs=2,
        action="append",
        metavar=("ID", "CSV"),
        help="once per camera",
    )
    command.add_argument(
        "--single-line",
        action="store_true",
        help="no cell holds a line break, so split files",
    )


def _add_storage(command: argparse.ArgumentParser, side: str = "table") -> None:
    command.add_argument(
        f"--{side}-format", default="parquet", help="any file format of Spark"
    )
    command.add_argument(
        f"--{side}-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )


def _add_feed(command: argparse.ArgumentParser) -> None:
    feed = command.add_mutually_exclusive_group(required=True)
    feed.add_argument(
        "--kafka", metavar="BROKERS", help="comma-separated host:port of brokers"
    )
    feed.add_argument(
        "--feed-folder", help="folder with a topic=<name> folder per camera"
    )
    command.add_argument(
        "--topic", action="append", default=[], help="by default, every camera's"
    )
    command.add_argument(
        "--starting-offsets",
        default=KafkaFeed.starting_offsets,
        help="earliest or latest",
    )
    kafka = command.add_argument_group("for Kafka")
    kafka.add_argument("--max-messages-per-batch", type=int)
    kafka.add_argument(
        "--senders", type=int, default=1, help="per topic; several can reorder it"
    )


def _add_overrides(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--overrides", help="CSV file of limits and windows per camera"
    )


def _add_lateness(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--lateness-minutes", type=_minutes, default=StreamSettings.lateness
    )


def _add_trigger(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--trigger-seconds",
        type=_seconds,
        help="keep running; by default, catch up and stop",
    )


def _add_format(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--format", choices=("parquet", "orc", "json", "csv"), default="parquet"
    )


def _add_trend_settings(command: argparse.ArgumentParser) -> None:
    defaults = TrendSettings()
    command.add_argument("--interval-minutes", type=_minutes, default=defaults.interval)
    command.add_argument(
        "--speed-spike-percent", type=float, default=defaults.speed_spike_percent
    )
    command.add_argument(
        "--count-spike-percent", type=float, default=defaults.count_spike_percent
    )
    command.add_argument("--red-count", type=int, default=defaults.red_count)
    command.add_argument("--orange-count", type=int, default=defaults.orange_count)
    command.add_argument(
        "--frame-intervals", type=int, default=defaults.frame_intervals
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each is named and described by its handler."""
    parser = argparse.ArgumentParser(
        prog="roadpace", description="Road speed enforcement on Spark"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: CommandHandler,
        locations: str,
        *options: Callable[[argparse.ArgumentParser], None],
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler, overrides=None)
        for location in locations.split():
            command.add_argument(
                f"--{location}", required=True, help=_PATH_ARGUMENT_HELP[location]
            )
        for add_options in (*options, _add_storage):
            add_options(command)
        return command

    live = (_add_feed, _add_overrides, _add_lateness, _add_trigger)
    add(load_master_data, "cameras registry master-data")
    add(merge_registrations, "registry master-data")
    add(stream_registrations, "registry master-data output", _add_trigger)
    add(publish, "output", _add_event_files, _add_feed).add_argument(
        "--target-events",
        type=int,
        help="split larger batches into messages of about this size",
    )
    add(land, "output", _add_feed, _add_trigger)
    add(enforce, "master-data output", *live)
    add(watch, "master-data output", *live).add_argument(
        "views", nargs="+", choices=_STREAMING_JOBS
    )
    add(backfill, "master-data output", _add_event_files, _add_overrides)
    add(repair, "master-data output", _add_feed, _add_overrides)
    add(replay_quarantine, "master-data output", _add_feed, _add_overrides)
    add(import_records, "records store")
    add(export, "store output")
    add(compact_store, "store").add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="by default, every date",
    )
    add(compact_vehicles, "master-data")
    add(migrate, "data-dir output", partial(_add_storage, side="target")).add_argument(
        "tables", nargs="+", choices=TABLES
    )
    add(trend_report, "store output", _add_format, _add_trend_settings)
    add(daily_report, "store master-data output", _add_format).add_argument(
        "--date", type=date.fromisoformat, help="by default, every date"
    )
    add(map_report, "store master-data output", _add_format)
    add(deployment_report, "output", _add_format).add_argument(
        "--deployment",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "LATENCY_LOG", "PROGRESS_LOG"),
    )
    add(run_all, "cameras registry output", _add_event_files, _add_overrides)
    add(query, "data-dir output", _add_format).add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Faulty input or settings end it with a one-line message."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadpace").setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except ValueError as error:
        raise SystemExit(f"roadpace: {error}") from error
