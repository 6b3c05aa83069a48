"""Command-line interface. `python -m linewatch --help` lists the commands."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from time import monotonic, sleep

from pyspark.sql import SparkSession

from linewatch.analytics.deliveries import check_headers
from linewatch.feeds import union_feed_checks
from linewatch.functions.instants import DAY, HOUR, MINUTE, to_instant
from linewatch.jobs.report import run_report
from linewatch.jobs.strict_load import load_strictly
from linewatch.plans.catalogue import QUERIES, TOPICS, get_topic_queries, summary
from linewatch.plans.defaults import (
    FORECAST_START,
    REPORT_TIME,
    RETENTION_HORIZON,
    TRAINING_END,
)
from linewatch.schemas import MONITORING, PROVISIONING, Feed
from linewatch.session import session_builder
from linewatch.sources.csv_folders import read_files
from linewatch.streaming.catalogue import LIVE_JOBS
from linewatch.streaming.ingest import FeedStore

_EVERY_HELP = (
    'keep running, and catch up this often ("5 minutes"); otherwise do so once'
)
_SECONDS_PER_UNIT = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}
_QUERY_INSTANT_OPTIONS = {
    "as_of": f"the cut-off (default {REPORT_TIME})",
    "trained_through": f"the end of a model's training (default {TRAINING_END})",
    "start": f"the first hour of a forecast (default {FORECAST_START})",
    "horizon": f"through when events expire or ids are erased (default {RETENTION_HORIZON})",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments are rejected before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _run_query_command:
        query_params = inspect.signature(QUERIES[options.name]).parameters
        if unsupported := _get_instant_options(options).keys() - query_params:
            parser.error(
                f"{options.name} takes no {' or '.join(map(_format_flag, sorted(unsupported)))}"
            )
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linewatch",
        description="Outage analytics on monitoring and provisioning feeds.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=summary(handler), description=summary(handler)
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    report = add_command("report", _run_report_command)
    ingest = add_command("ingest", _run_ingest_command)
    check = add_command("check", _run_check_command)
    query = add_command("query", _run_query_command)
    live = add_command("live", _run_live_command)
    add_command("list", _list)

    for input_parser in (report, ingest, check):
        input_parser.add_argument(
            "monitoring_dir", help="folder of CSV files with status reports"
        )
        input_parser.add_argument(
            "provisioning_dir", help="folder of CSV files with assignments"
        )
    for load_parser in (report, ingest):
        load_parser.add_argument(
            "--csv-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="an option of Spark's CSV source, such as mode FAILFAST; may be repeated",
        )
    report.add_argument(
        "query_time", type=_parse_instant_arg, help="such as 2025-04-10T12:00:00Z"
    )
    report.add_argument(
        "--output-dir", help="keep the report's tables in a new folder here"
    )
    report.add_argument(
        "--store-dir", help="keep ingested tables here and load only new files"
    )
    ingest.add_argument(
        "store_dir", help="where the tables and their checkpoints are kept"
    )
    ingest.add_argument("--every", type=_seconds, help=_EVERY_HELP)
    check.add_argument(
        "output_dir", help="a new folder for the accepted and the rejected lines"
    )

    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="a store of the ingest command, or recorded tables"
    )
    for name, help_text in _QUERY_INSTANT_OPTIONS.items():
        query.add_argument(
            _format_flag(name), type=_parse_instant_arg, metavar="TIME", help=help_text
        )
    query.add_argument(
        "--output-dir", help="write the result to this new Parquet folder"
    )

    live.add_argument(
        "name", choices=LIVE_JOBS, metavar="name", help="see the list command"
    )
    live.add_argument("store_dir", help="the store of the ingest command to follow")
    live.add_argument(
        "job_dir", help="where the job keeps its tables and its checkpoint"
    )
    mode_group = live.add_mutually_exclusive_group()
    mode_group.add_argument("--every", type=_seconds, help=_EVERY_HELP)
    mode_group.add_argument(
        "--settle",
        action="store_true",
        help="take all deliveries so far as complete, even if a feed's ingest has stopped",
    )

    for display_parser in (report, check, query, live):
        display_parser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to show"
        )
    return parser


def _parse_instant_arg(text: str) -> datetime:
    try:
        return to_instant(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _seconds(text: str) -> int:
    if not (
        match := re.fullmatch(rf"([1-9]\d*) ?({'|'.join(_SECONDS_PER_UNIT)})s?", text)
    ):
        raise argparse.ArgumentTypeError(
            f'expected an interval like "5 minutes", not {text!r}'
        )
    return int(match[1]) * _SECONDS_PER_UNIT[match[2]]


def _run_periodically(action: Callable[[], None], every: int | None) -> None:
    """Run `action` repeatedly with at least `every` seconds between starts, or once if None."""
    while True:
        started_at = monotonic()
        action()
        if every is None:
            return
        sleep(max(0.0, started_at + every - monotonic()))


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_instant_options(options: argparse.Namespace) -> dict[str, datetime]:
    return {
        name: value
        for name in _QUERY_INSTANT_OPTIONS
        if (value := getattr(options, name))
    }


def _get_spark_session(job_name: str) -> SparkSession:
    return session_builder(f"linewatch {job_name}").getOrCreate()


def _get_feed_dirs(options: argparse.Namespace) -> dict[Feed, str]:
    return {MONITORING: options.monitoring_dir, PROVISIONING: options.provisioning_dir}


def _run_report_command(options: argparse.Namespace) -> None:
    """Load both feeds, then report customers in downtime and business outage durations."""
    report = run_report(
        _get_spark_session("report"),
        options.monitoring_dir,
        options.provisioning_dir,
        options.query_time,
        output_dir=options.output_dir,
        store_dir=options.store_dir,
        csv_options=dict(options.csv_option),
    )
    print(f"Summary as of {options.query_time.isoformat()}")
    report.summary.show(vertical=True, truncate=False)
    print("Customers in downtime")
    report.customers_in_downtime.show(options.show, truncate=False)
    print("Business outages")
    report.business_downtimes.show(options.show, truncate=False)
    if options.output_dir:
        print(f"The full report is in {report.path}")


def _run_ingest_command(options: argparse.Namespace) -> None:
    """Load the feeds' new CSV files into a store of typed tables."""
    store = FeedStore(_get_spark_session("ingest"), options.store_dir)
    _run_periodically(
        lambda: store.catch_up(_get_feed_dirs(options), dict(options.csv_option)),
        options.every,
    )
    store.row_counts().show()


def _run_check_command(options: argparse.Namespace) -> None:
    """Validate and load the feeds' CSV files, and show invalid headers and rejected lines."""
    spark = _get_spark_session("check")
    files = {
        feed: read_files(spark, feed_dir)
        for feed, feed_dir in _get_feed_dirs(options).items()
    }
    header_checks = union_feed_checks(
        files, lambda feed: check_headers(files[feed], feed)
    )
    print("Files with a faulty header")
    header_checks.where("verdict != 'ok'").show(options.show, truncate=False)
    print("Rejected lines")
    load_strictly(spark, files, options.output_dir).groupBy(
        "feed", "reason"
    ).count().show()


def _run_query_command(options: argparse.Namespace) -> None:
    """Run one query, and show or write its result."""
    spark = _get_spark_session(options.name)
    result = QUERIES[options.name](
        spark, options.data_dir, **_get_instant_options(options)
    )
    if options.output_dir:
        result.write.parquet(options.output_dir)
    else:
        result.show(options.show, truncate=False)


def _run_live_command(options: argparse.Namespace) -> None:
    """Run a streaming job on a feed store, resuming from its last checkpoint."""
    spark = _get_spark_session(options.name)
    job = LIVE_JOBS[options.name](spark, options.job_dir)
    _run_periodically(
        lambda: FeedStore(spark, options.store_dir).serve(job), options.every
    )
    if options.settle:
        job.settle()
    job.read().show(options.show, truncate=False)


def _list(options: argparse.Namespace) -> None:
    """List the available queries and streaming jobs with their descriptions."""
    sections = {summary(topic): get_topic_queries(topic) for topic in TOPICS}
    sections["Streaming jobs for the live command."] = LIVE_JOBS
    for heading, entries in sections.items():
        print(heading)
        for name, entry in entries.items():
            print(f"  {name:34}{summary(entry)}")
        print()
