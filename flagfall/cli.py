"""Command-line interface. Exits with status 1 if an error-severity data quality check fails."""

import csv
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall import catalog
from flagfall.operators.diffing import diff_by_key
from flagfall.operators.reshape import union_by_name
from flagfall.operators.suite import ChecksFailed, Outcome
from flagfall.plans.loading import redeliveries, zone_editions
from flagfall.plans.loading.monthly import MonthlyLoader
from flagfall.plans.loading.settling import settle_rides
from flagfall.plans.models.marts import FACT, Warehouse
from flagfall.plans.models.staging import stage_trips, stage_zones
from flagfall.plans.quality import casts, layouts
from flagfall.plans.quality.trip_checks import trip_checks
from flagfall.plans.warehouse import layers
from flagfall.plans.warehouse.build import run_all_checks, run_build
from flagfall.plans.warehouse.quarantine import publish_with_quarantine
from flagfall.plans.warehouse.samples import ROWS_PER_FILE, write_samples
from flagfall.session import create_local_session, create_session
from flagfall.sources.csv import read_lines
from flagfall.sources.layouts import MIXED_CASE_COLUMNS, RAW_COLUMNS
from flagfall.sources.lookup import read_zone_lookup
from flagfall.sources.monthly import (
    FILE_MONTH,
    file_manifest,
    find_files,
    read_monthly_files,
)
from flagfall.streaming import records, totals
from flagfall.streaming.feeds import read_delivery_stream, read_trip_stream
from flagfall.streaming.sinks import await_all

log = logging.getLogger(__name__)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build and validate all models, skipping those downstream of an error."""
    warehouse = Warehouse(spark, args.warehouse)
    files = find_files(spark, args.source)
    checks = trip_checks(_get_raw_columns(args))
    _report_outcome(
        args, run_build(spark, args.source, args.zones, args.warehouse, checks)
    )
    MonthlyLoader(warehouse, warehouse.dimension.read()).adopt(files)


def check(spark: SparkSession, args: Namespace) -> None:
    """Write both marts to a trial warehouse and run all checks without stopping on failure."""
    warehouse = Warehouse(spark, args.warehouse)
    lookup_df = read_zone_lookup(spark, args.zones)
    checks = trip_checks(_get_raw_columns(args))
    _report_outcome(
        args, run_all_checks(warehouse, _read_source(spark, args), lookup_df, checks)
    )


def check_files(spark: SparkSession, args: Namespace) -> None:
    """Validate the column names of each monthly file individually."""
    _report_outcome(
        args, layouts.check_file_schemas(spark, args.source, _get_raw_columns(args))
    )


def check_casts(spark: SparkSession, args: Namespace) -> None:
    """Find raw numeric values that a build would reject, set to null or round."""
    sources = {"monthly_files": read_monthly_files(spark, args.source)}
    _report_outcome(args, casts.check_casts(Warehouse(spark, args.warehouse), sources))


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish the marts from dirty source files, quarantining invalid rows."""
    raw_df = _read_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    _output_result(
        args, publish_with_quarantine(warehouse, raw_df, _zones(spark, args))
    )


def sample(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the sample of each monthly file and print the samples' stable path pattern."""
    print(write_samples(spark, args.source, args.folder, args.rows))


def manifest(spark: SparkSession, args: Namespace) -> None:
    """Show the row count and size in bytes of each monthly file."""
    _output_result(args, file_manifest(spark, args.source))


def drift(spark: SparkSession, args: Namespace) -> None:
    """Show schema drift per monthly file: missing columns, extra columns and type changes."""
    drift_df = layouts.report_schema_drift(spark, args.source, _get_raw_columns(args))
    _output_result(args, drift_df.filter("drift <> 'same'"))


def load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new and changed monthly files into the fact table."""
    loader = MonthlyLoader(
        Warehouse(spark, args.warehouse), _zones(spark, args), args.quarantine
    )
    for path in loader.load(args.source, args.force):
        print(path)


def merge_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Merge redelivered records into the fact table, building it from the source if missing."""
    warehouse = Warehouse(spark, args.warehouse)
    zones_df = warehouse.current_zones(_zones(spark, args))
    if not warehouse.fact.exists():
        redeliveries.store_deduplicated_fact(
            warehouse, _read_source(spark, args), zones_df
        )
    redeliveries.merge_deliveries(
        warehouse, spark.read.parquet(args.deliveries), zones_df, args.feed
    )


def settle(spark: SparkSession, args: Namespace) -> None:
    """Keep each ride's latest delivered total in the fact table and show superseded trip IDs."""
    _output_result(args, settle_rides(Warehouse(spark, args.warehouse)))


def merge_zones(spark: SparkSession, args: Namespace) -> None:
    """Merge a new version of the zone CSV into the dimension and restate the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_lines(spark, args.zones)
    merged_df = zone_editions.update_zones(warehouse, lines)
    _output_result(args, merged_df.filter("merge_action <> 'unchanged'"))


def diff(spark: SparkSession, args: Namespace) -> None:
    """Diff the fact table against that of an older warehouse, by trip ID and column."""
    old_df, new_df = (
        Warehouse(spark, path).fact.read() for path in (args.older, args.warehouse)
    )
    _output_result(args, diff_by_key(old_df, new_df, "trip_id"))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Register both marts in a catalog database. Later writes keep the entries up to date."""
    Warehouse(spark, args.warehouse).publish_in(args.database)


def publish_layers(spark: SparkSession, args: Namespace) -> None:
    """Register all seven models in the staging, intermediate and marts catalog databases."""
    warehouse = Warehouse(spark, args.warehouse)
    lookup_df = read_zone_lookup(spark, args.zones)
    layers.publish_layers(warehouse, args.source, lookup_df, args.prefix)


def folders(spark: SparkSession, args: Namespace) -> None:
    """Print a table's active Parquet directories, or its superseded ones."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    for folder in table.superseded_folders() if args.superseded else table.folders():
        print(folder)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files. Must not run while another job is writing to the table."""
    Warehouse(spark, args.warehouse).table(args.table).compact()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to the fact table, hourly demand, feed quality and pickup sessions."""
    warehouse = Warehouse(spark, args.warehouse)
    zones_df = warehouse.current_zones(_zones(spark, args))
    trip_stream = read_trip_stream(spark, args.source, args.files_per_batch)
    await_all(
        records.ingest_fact(trip_stream, zones_df, warehouse, args.every),
        totals.count_hourly_demand(trip_stream, zones_df, warehouse, args.every),
        totals.monitor_quality(trip_stream, zones_df, warehouse, args.every),
        totals.track_pickup_sessions(trip_stream, warehouse, args.every),
    )


def stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Run streaming queries that deduplicate trips and upsert the latest redelivered records."""
    warehouse = Warehouse(spark, args.warehouse)
    trip_stream = read_trip_stream(spark, args.source, args.files_per_batch)
    delivery_stream = read_delivery_stream(spark, args.deliveries, args.files_per_batch)
    await_all(
        records.store_distinct_trips(
            trip_stream, delivery_stream, warehouse, args.every
        ),
        records.upsert_latest_records(delivery_stream, warehouse, args.every),
    )


def profile(spark: SparkSession, args: Namespace) -> None:
    """Run a profile or an audit on monthly files."""
    raw_df = read_monthly_files(spark, args.source)
    _run_job(
        args,
        {
            "raw": lambda: raw_df,
            "staged": lambda: stage_trips(raw_df, keep=[FILE_MONTH]),
        },
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or a statistical model on the stored marts."""
    warehouse = Warehouse(spark, args.warehouse)
    months = {date.fromisoformat(f"{month}-01") for month in args.month or ()}
    fact_df = union_by_name(
        [*map(warehouse.trips_of_month, months)] or [warehouse.fact.read()]
    )
    _run_job(args, {"fact": lambda: fact_df, "zones": warehouse.dimension.read})


def query(spark: SparkSession, args: Namespace) -> None:
    """Run any job end to end on a dataset directory."""
    _run_job(args, {"spark": lambda: spark, "data_dir": lambda: args.data})


_OPTIONS = {
    "--source": {"required": True, "help": "path pattern of the monthly Parquet files"},
    "--zones": {
        "required": True,
        "help": "the zone lookup, as a .csv file or as Parquet",
    },
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--deliveries": {
        "required": True,
        "help": "path pattern of the redelivered records",
    },
    "--data": {"required": True, "help": "a folder with one <table>.parquet per table"},
    "--folder": {"required": True, "help": "where the samples go"},
    "--rows": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "rows to keep from each file",
    },
    "--mixed-case": {
        "action": "store_true",
        "help": "expect column names such as VendorID",
    },
    "--force": {"action": "store_true", "help": "load unchanged files again too"},
    "--quarantine": {
        "action": "store_true",
        "help": "set aside rows that would stop the load",
    },
    "--database": {"required": True, "help": "a database of the session's catalog"},
    "--prefix": {
        "default": "",
        "help": "what the names of the layers' databases start with",
    },
    "--feed": {
        "type": int,
        "default": 0,
        "help": "of tied deliveries, the higher feed's wins",
    },
    "--older": {
        "required": True,
        "help": "the folder of the warehouse to compare with",
    },
    "--table": {"default": FACT, "help": f"the table's name; default: {FACT}"},
    "--superseded": {
        "action": "store_true",
        "help": "list replaced and unfinished writes",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "--month": {
        "action": "append",
        "help": "only trips picked up in this month, such as 2026-01",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}

_COMMANDS = {
    build: ("--source", "--zones", "--warehouse", "--mixed-case", "--save"),
    check: ("--source", "--zones", "--warehouse", "--mixed-case", "--save"),
    check_files: ("--source", "--mixed-case", "--save"),
    check_casts: ("--source", "--warehouse", "--save"),
    quarantine: ("--source", "--zones", "--warehouse", "--save"),
    sample: ("--source", "--folder", "--rows"),
    manifest: ("--source", "--save"),
    drift: ("--source", "--mixed-case", "--save"),
    load: ("--source", "--zones", "--warehouse", "--force", "--quarantine"),
    merge_deliveries: ("--source", "--deliveries", "--zones", "--warehouse", "--feed"),
    settle: ("--warehouse", "--save"),
    merge_zones: ("--zones", "--warehouse", "--save"),
    diff: ("--older", "--warehouse", "--save"),
    publish: ("--warehouse", "--database"),
    publish_layers: ("--source", "--zones", "--warehouse", "--prefix"),
    folders: ("--warehouse", "--table", "--superseded"),
    compact: ("--warehouse", "--table"),
    stream: ("--source", "--zones", "--warehouse", "--every", "--files-per-batch"),
    stream_deliveries: (
        "--source",
        "--deliveries",
        "--warehouse",
        "--every",
        "--files-per-batch",
    ),
}

_JOB_COMMANDS = {
    profile: (catalog.PROFILES, ("--source", "--save")),
    report: (catalog.REPORTS, ("--warehouse", "--month", "--save")),
    query: (catalog.QUERIES, ("--data", "--save")),
}


def create_parser() -> ArgumentParser:
    """Build the argument parser. Job parameters with defaults are exposed as CLI options."""
    parser = ArgumentParser(
        prog="flagfall", description="A taxi trip warehouse on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        _add_command(subparsers, command, options)
    for command, (jobs, options) in _JOB_COMMANDS.items():
        job_subparsers = _add_command(subparsers, command).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, job in jobs.items():
            _add_job_options(_add_parser(job_subparsers, name, job, options), job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = create_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    spark = spark or (
        create_local_session(args.local) if args.local else create_session()
    )
    try:
        args.command(spark, args)
    except ChecksFailed as exc:
        log.error("checks failed: %s", exc)
        return 1
    return 0


def _add_parser(
    subparsers, name: str, handler: Callable, options: Sequence[str]
) -> ArgumentParser:
    parser = subparsers.add_parser(
        name, help=catalog.summary(handler), description=handler.__doc__
    )
    for option in options:
        parser.add_argument(option, **_OPTIONS[option])
    return parser


def _add_command(
    subparsers, command: Callable, options: Sequence[str] = ()
) -> ArgumentParser:
    parser = _add_parser(
        subparsers, command.__name__.replace("_", "-"), command, options
    )
    parser.set_defaults(command=command)
    return parser


def _add_job_options(parser: ArgumentParser, job: catalog.Job) -> None:
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if (default := parameter.default) is not parameter.empty:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option, type=parse, default=default, help=f"default: {default}"
            )


def _run_job(args: Namespace, inputs: Mapping[str, Callable[[], object]]) -> None:
    params = inspect.signature(args.job).parameters
    _output_result(
        args,
        args.job(*(inputs[p]() if p in inputs else getattr(args, p) for p in params)),
    )


def _get_raw_columns(args: Namespace) -> Sequence[str]:
    return MIXED_CASE_COLUMNS if args.mixed_case else RAW_COLUMNS


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_monthly_files(spark, args.source, with_name=True)


def _zones(spark: SparkSession, args: Namespace) -> DataFrame:
    return stage_zones(read_zone_lookup(spark, args.zones))


def _output_result(args: Namespace, df: DataFrame) -> None:
    """Write the result to Parquet, or print all rows as TSV, fetching one partition at a time."""
    if args.save:
        df.write.parquet(args.save)
    else:
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _report_outcome(args: Namespace, outcome: Outcome) -> None:
    _output_result(args, outcome.report)
    if outcome.failed:
        raise ChecksFailed("see the report")
