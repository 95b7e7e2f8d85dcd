"""Command-line interface. Exits with 1 if a data quality check fails and 2 if a job cannot run."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chalkline.errors import ChalklineError, MissingTableError
from chalkline.jobs import (
    builds,
    checks,
    identity,
    predictions,
    reports,
    streams,
    tables,
)
from chalkline.operators.frames import create_run_summary
from chalkline.plans import build, dashboard, data_tests, incremental, sync
from chalkline.plans.catalog import CHAT_TABLES
from chalkline.plans.programme import Programme
from chalkline.session import session_builder
from chalkline.settings import DEFAULTS, PARTITION_GRAINS, Settings
from chalkline.sources import exports, files, lookups
from chalkline.sources.inputs import read_input
from chalkline.sources.schemas import FEEDS, LOOKUPS

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (builds, tables, reports, checks, identity, predictions)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _ingest(data: Programme, args: argparse.Namespace) -> bool:
    """Ingest new JSON Lines exports and CSV lookups into the input directory."""
    spark, key_violations = data.spark, 0
    if args.exports:
        feeds = [
            name for name in files.list_names(spark, args.exports) if name in FEEDS
        ]
        if not feeds:
            raise MissingTableError(
                f"{args.exports} has no folder that is named after a feed"
            )
        _show(
            exports.profile_feeds(
                exports.land_exports(spark, args.exports, data.input_dir, feeds)
            )
        )
    if args.lookups:
        lookup_names = [
            name
            for name in LOOKUPS
            if files.exists(spark, f"{args.lookups}/{name}.csv")
        ]
        if not lookup_names:
            raise MissingTableError(
                f"{args.lookups} has no CSV file that is named after a lookup"
            )
        load_results = lookups.load_lookups(
            spark, args.lookups, data.input_dir, lookup_names
        )
        key_violations = sum(
            lookup.null_keys + lookup.repeated_keys for lookup in load_results.values()
        )
    return key_violations == 0


def _build(data: Programme, args: argparse.Namespace) -> bool:
    """Rebuild all chat tables in the warehouse."""
    if not args.gated:
        _show(build.build_warehouse(data))
        return True
    _show(build.build_with_quality_gates(data).orderBy("outcome", "table_name"))
    return not data.warehouse.reporting(build.BUILD_OUTCOMES).notes()["run_failed"]


def _test(data: Programme, _: argparse.Namespace) -> bool:
    """Run the data tests against the stored tables without modifying them."""
    results = data_tests.run_checks(data, CHAT_TABLES)
    _show(create_run_summary(data.spark, results, data_tests.RESULT_SCHEMA))
    return all(result.outcome != data_tests.ERROR for result in results)


def _refresh(data: Programme, args: argparse.Namespace) -> bool:
    """Rebuild a table and its downstream dependents from stored upstream tables."""
    print("refreshed:", ", ".join(build.refresh_with_downstream(data, args.table)))
    return True


def _publish(data: Programme, args: argparse.Namespace) -> bool:
    """Publish the reporting tables to stable paths for a dashboard."""
    _show(dashboard.publish_dashboard(data, args.destination))
    return True


def _sync(data: Programme, args: argparse.Namespace) -> bool:
    """Incrementally merge a feed, starting from its stored cursor."""
    source_df = read_input(
        data.spark, data.input_dir, args.feed, exports.LANDING_COLUMNS
    )
    print(sync.sync_feed(data.warehouse, args.feed, source_df, args.start))
    return True


def _merge_captures(data: Programme, args: argparse.Namespace) -> bool:
    """Merge recently received phone captures into the stored registry."""
    captures = data.input("phone_captures")
    since = datetime.fromtimestamp(sync.parse_cursor_seconds(args.since), UTC)
    new_captures = captures.filter(col("received_at") >= since)
    users = data.input("programme_users")
    audit_trail = incremental.merge_phone_captures(
        data.warehouse, users, captures, new_captures
    )
    _show(audit_trail.groupBy("change").count())
    return True


def _stream(data: Programme, args: argparse.Namespace) -> bool:
    """Run a streaming query that updates a live table as files arrive in the raw tables."""
    streams.start_live_table(data, args.table, args.every).query.awaitTermination()
    return True


def _run(data: Programme, args: argparse.Namespace) -> bool:
    """Run a single job and display or save its result."""
    result = JOBS[args.job](data.spark, data.input_dir, data.settings)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        _show(result)
    return True


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add_arg = parser.add_argument
    add_arg("--input", required=True, help="folder of the raw tables and lookups")
    add_arg(
        "--calendar-start", type=date.fromisoformat, default=DEFAULTS.calendar_start
    )
    add_arg(
        "--build-date",
        type=date.fromisoformat,
        help="default: the day of the latest message sync",
    )
    add_arg("--reply-window-seconds", type=int, default=DEFAULTS.reply_window_seconds)
    add_arg(
        "--apply-exclusions",
        action="store_true",
        help="leave out test and struck-off accounts",
    )
    add_arg(
        "--time-zone", default=DEFAULTS.time_zone, help="zone in which days are cut"
    )
    add_arg(
        "--partition-grain", choices=PARTITION_GRAINS, default=DEFAULTS.partition_grain
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chalkline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, requires_warehouse: bool = True
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, parents=[_build_common_parser()], help=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse",
            dest="warehouse_dir",
            required=requires_warehouse,
            help="output folder",
        )
        subparser.set_defaults(action=handler, reuse_stored=False)
        return subparser.add_argument

    add_arg = add_command("ingest", _ingest, requires_warehouse=False)
    add_arg("--exports", help="folder with one subfolder of JSON Lines files per feed")
    add_arg("--lookups", help="folder of CSV lookups")
    add_arg = add_command("build", _build)
    add_arg(
        "--gated",
        action="store_true",
        help="skip the tables below one that fails a data test",
    )
    add_command("test", _test)
    add_arg = add_command("refresh", _refresh)
    add_arg("table", choices=CHAT_TABLES, metavar="table")
    add_arg = add_command("publish", _publish)
    add_arg(
        "--destination",
        required=True,
        help="folder that gets one subfolder of Parquet files per table",
    )
    add_arg(
        "--reuse-stored",
        action="store_true",
        help="publish the warehouse's tables without rebuilding them",
    )
    add_arg = add_command("sync", _sync)
    add_arg("feed", choices=("messages", "message_statuses"))
    add_arg(
        "--start", required=True, help="the first cursor, as ISO text or epoch seconds"
    )
    add_arg = add_command("merge-captures", _merge_captures)
    add_arg(
        "--since",
        required=True,
        help="earliest upload time, as ISO text or epoch seconds",
    )
    add_arg = add_command("stream", _stream)
    add_arg("table", choices=streams.LIVE_TABLES)
    add_arg(
        "--every", help="interval such as '5 minutes'; without it, catch up and stop"
    )
    add_arg = add_command("run", _run, requires_warehouse=False)
    add_arg("job", choices=JOBS, metavar="job", help="one of: %(choices)s")
    add_arg(
        "--reuse-stored",
        action="store_true",
        help="read the warehouse's tables where it has them",
    )
    add_arg("--save-to", help="new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        settings = Settings(
            **{field.name: getattr(args, field.name) for field in fields(Settings)}
        )
        spark = session_builder().getOrCreate()
        return 0 if args.action(Programme(spark, args.input, settings), args) else 1
    except ChalklineError as exc:
        print(f"chalkline: {exc}", file=sys.stderr)
        return 2
