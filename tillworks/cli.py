"""Command-line interface: ``python -m tillworks`` or ``spark-submit tillworks/__main__.py``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import discover_jobs
from tillworks.operators.replies import answer_opening_slots
from tillworks.plans.assurance import run_consistency_checks
from tillworks.plans.corrections import redrive
from tillworks.plans.inputs import open_books_from_tables, read_rates
from tillworks.plans.settlement import settle_order_backlog, settle_through
from tillworks.session import build_session
from tillworks.sources.database import Database
from tillworks.sources.store import Store
from tillworks.sources.tables import read_table, write_table
from tillworks.sources.topic import send_to_topic, subscribe, read_parquet_stream
from tillworks.streaming.batches import TRIGGER_EVERY_3_SECONDS, TRIGGER_AVAILABLE_NOW
from tillworks.streaming.catalog import post_with_changes, publish_catalog
from tillworks.streaming.deployed import open_database_books, post_to_database
from tillworks.streaming.settlement import start_settlement
from tillworks.streaming.subscription import follow_from_latest
from tillworks.streaming.topic_monitors import (
    start_archiving,
    start_request_tracking,
    start_traffic_monitor,
)

MONITORS = {
    "archive": start_archiving,
    "traffic": start_traffic_monitor,
    "requests": start_request_tracking,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    else:
        options.run(spark or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Settle orders on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    def add_command(name, handler, summary, reads_tables=True):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        if reads_tables:
            subparser.add_argument(
                "--input", required=True, help="folder of input tables"
            )
        subparser.set_defaults(run=handler)
        return subparser

    job_parser = add_command(
        "run", _run_job, "run one job, and show or store what it returns"
    )
    job_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    job_parser.add_argument(
        "--output", help="new folder for the result and any tables the job writes"
    )
    job_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="first day that a model may not learn from",
    )

    backlog_parser = add_command(
        "backlog", _run_backlog, "settle all stored messages that the books lack"
    )
    daily_parser = add_command(
        "daily", _run_daily, "settle whole days, and close the books for each"
    )
    daily_parser.add_argument(
        "--through", required=True, type=date.fromisoformat, help="last UTC day"
    )

    stream_parser = add_command(
        "stream", _run_stream, "settle a stream every 3 seconds until stopped"
    )
    catalog_group = stream_parser.add_mutually_exclusive_group()
    catalog_group.add_argument(
        "--changes", action="store_true", help="follow the catalog's change feed"
    )
    catalog_group.add_argument(
        "--jdbc-url", help="keep catalog and ledger in this database"
    )
    stream_parser.add_argument(
        "--jdbc-login", type=Path, help="JSON file of connection properties"
    )
    stream_parser.add_argument(
        "--latest",
        action="store_true",
        help="skip what the folder holds at the first start",
    )
    stream_parser.add_argument(
        "--slots",
        action="store_true",
        help="answer the input's reply slots as they open",
    )
    stream_parser.add_argument(
        "--reply-to", nargs=2, metavar=("BROKERS", "TOPIC"), help="send replies on"
    )

    monitor_parser = add_command(
        "monitor", _run_monitor, "archive or watch the topic", reads_tables=False
    )
    monitor_parser.add_argument("monitor", choices=MONITORS)
    monitor_parser.add_argument(
        "--store", required=True, help="folder for the monitor's tables"
    )

    for subparser in (stream_parser, monitor_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--folder", help="watch a folder for Parquet files of raw messages"
        )
        source_group.add_argument(
            "--kafka", nargs=2, metavar=("BROKERS", "TOPIC"), help="follow a topic"
        )
        subparser.add_argument(
            "--option", action="append", default=[], help="KEY=VALUE for the source"
        )
        subparser.add_argument(
            "--drain",
            dest="trigger",
            action="store_const",
            const=TRIGGER_AVAILABLE_NOW,
            default=TRIGGER_EVERY_3_SECONDS,
            help="stop when the input is used up",
        )

    check_parser = add_command(
        "check", _run_check, "test the books against each other; fail if they disagree"
    )
    redrive_parser = add_command(
        "redrive", _run_redrive, "settle the messages quarantined for want of rates"
    )
    catalog_parser = add_command(
        "catalog", _run_catalog, "write the catalog with every known change in it"
    )

    for subparser in (
        backlog_parser,
        daily_parser,
        stream_parser,
        check_parser,
        redrive_parser,
        catalog_parser,
    ):
        subparser.add_argument(
            "--books", required=True, help="folder that holds, or will hold, the books"
        )
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    optional_args = {
        "output_dir": options.output and f"{options.output}/tables",
        "cutoff": options.cutoff,
    }
    job_kwargs = {
        name: optional_args[name]
        for name in inspect.signature(job).parameters
        if optional_args.get(name)
    }
    result_df = job(spark, options.input, **job_kwargs)
    (
        write_table(result_df, options.output, options.job)
        if options.output
        else result_df
    ).show()


def _run_backlog(spark: SparkSession, options: argparse.Namespace) -> None:
    settle_order_backlog(spark, options.input, options.books).groupBy(
        "outcome"
    ).count().show()


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    closings_df = settle_through(spark, options.input, options.books, options.through)
    closings_df.orderBy("day", ascending=False).show()


def _run_redrive(spark: SparkSession, options: argparse.Namespace) -> None:
    redrive(Store(spark, options.books), read_rates(spark, options.input)).groupBy(
        "outcome"
    ).count().show()


def _run_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_catalog(
        Store(spark, options.books),
        read_table(spark, options.input, "commodity_changes"),
    ).show()


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    # Safe to collect: there is only one row per rule.
    results = run_consistency_checks(
        Store(spark, options.books), options.input
    ).collect()
    for rule, checked_count, violation_count in results:
        print(f"{rule}: {violation_count} of {checked_count} broken")
    if any(result.broken for result in results):
        raise SystemExit(1)


def _read_message_stream(
    spark: SparkSession, options: argparse.Namespace, subscriber: Store | None = None
) -> DataFrame:
    source_options = dict(option.split("=", 1) for option in options.option)
    if options.kafka:
        return subscribe(spark, *options.kafka, **source_options)
    if subscriber:
        return follow_from_latest(subscriber, options.folder, **source_options)
    return read_parquet_stream(spark, options.folder, **source_options)


def _run_monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    start_monitor = MONITORS[options.monitor]
    start_monitor(
        _read_message_stream(spark, options),
        Store(spark, options.store),
        options.trigger,
    ).awaitTermination()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.books)
    read_input = partial(read_table, spark, options.input)
    callbacks = {}
    if options.jdbc_url:
        jdbc_properties = (
            json.loads(options.jdbc_login.read_text()) if options.jdbc_login else {}
        )
        database = Database(spark, options.jdbc_url, jdbc_properties)
        open_database_books(store, database, read_input("opening_totals"))
        callbacks["post"] = partial(post_to_database, database=database)
    else:
        open_books_from_tables(store, options.input)
    if options.changes:
        callbacks["post"] = partial(
            post_with_changes, current_changes=partial(read_input, "commodity_changes")
        )
    if options.slots:
        callbacks["answer"] = partial(
            answer_opening_slots, current_slots=partial(read_input, "reply_slots")
        )
    if options.reply_to:
        callbacks["send_replies"] = lambda replies_df: send_to_topic(
            replies_df, *options.reply_to
        )

    load_rates = partial(read_rates, spark, options.input)
    messages_df = _read_message_stream(
        spark, options, subscriber=store if options.latest else None
    )
    start_settlement(
        messages_df, store, load_rates, options.trigger, **callbacks
    ).awaitTermination()
