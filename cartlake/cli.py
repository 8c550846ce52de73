"""Run the lake's jobs from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cartlake.concurrency import run_concurrently
from cartlake.contracts import ORDERS, REVIEWS, declarations
from cartlake.exports import uploads
from cartlake.kpis import dashboard
from cartlake.kpis.periods import DEFAULT_PERIOD, Period
from cartlake.lake import checks, compaction, erasure, load
from cartlake.lake.layout import Lake
from cartlake.quality import log, report, validation
from cartlake.quality.quarantine import Quarantine
from cartlake.session import build_session
from cartlake.sources.tables import SourceFolder
from cartlake.sources.topics import FileTopics, KafkaTopics, Transport
from cartlake.streaming.dead_letters import DeadLetters
from cartlake.streaming.drift import SchemaDrift
from cartlake.streaming.live import DEFAULT_INTERVAL
from cartlake.streaming.monitors import DailyDeliveryKpis, ReviewWindows, TopicHealth
from cartlake.streaming.orders import CurrentOrders, OrderCustomers, UnpaidOrders
from cartlake.streaming.products import ProductHistory
from cartlake.streaming.replays import FreshMessages
from cartlake.streaming.reviews import LateReviews
from cartlake.streaming.runner import TRIGGER_AVAILABLE_NOW, await_streams

QUERY_PACKAGES = (
    "lake",
    "kpis",
    "quality",
    "exports",
    "analytics",
    "streaming",
    "models",
)
LIVE_TABLES = {
    "current_orders": CurrentOrders,
    "order_customers": OrderCustomers,
    "unpaid_orders": UnpaidOrders,
    "product_history": ProductHistory,
    "late_reviews": LateReviews,
    "topic_health": TopicHealth,
    "schema_drift": SchemaDrift,
    "fresh_messages": FreshMessages,
    "dead_letters": DeadLetters,
    "review_windows": ReviewWindows,
    "daily_delivery_kpis": DailyDeliveryKpis,
}
FOLDER_HELP = {
    "sources": "folder of input tables, in Parquet or CSV",
    "files": "folder of uploaded CSV files, with a subfolder for each source table",
    "lake": "root folder of the lake",
    "output": "folder for what the job stores",
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [
        import_module(f"cartlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.progress)


def _open_topics(spark: SparkSession, args: Namespace) -> Transport:
    if args.kafka:
        return KafkaTopics(spark, args.kafka, receipts=f"{args.lake}/receipts")
    return FileTopics(spark, f"{args.lake}/topics")


def _show_tables(args: Namespace, **tables: DataFrame) -> None:
    for title, rows in tables.items():
        print(title)
        rows.show(args.rows, truncate=80)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Publish the sources, and take them through bronze, silver and gold."""
    sources = SourceFolder(spark, args.sources)
    _show_tables(
        args,
        account=load.run(
            sources, _open_topics(spark, args), _open_lake(spark, args), args.send_id
        ),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Only publish the sources, for a lake that is following its topics."""
    load.publish(
        SourceFolder(spark, args.sources), _open_topics(spark, args), args.send_id
    )


def _upload(spark: SparkSession, args: Namespace) -> None:
    """Publish uploaded CSV files, each by its own header."""
    messages = uploads.to_messages(uploads.read_folder(spark, args.files))
    load.send(messages, "source_table", _open_topics(spark, args), args.send_id)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep bronze, silver and gold current until stopped."""
    sources = SourceFolder(spark, args.sources)
    await_streams(
        *load.start_all_streams(
            _open_lake(spark, args), _open_topics(spark, args), sources
        )
    )


def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the lake's topics or tables."""
    table = LIVE_TABLES[args.table](spark, f"{args.lake}/live/{args.table}")
    if isinstance(table, ReviewWindows):
        stream = _open_lake(spark, args).bronze.stream(REVIEWS)
    elif isinstance(table, DailyDeliveryKpis):
        stream = _open_lake(spark, args).gold.stream(ORDERS)
    else:
        stream = _open_topics(spark, args).subscribe(*table.topics)
    await_streams(
        table.start(stream, TRIGGER_AVAILABLE_NOW if args.once else DEFAULT_INTERVAL)
    )
    _show_tables(args, **{args.table: table.read()})


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the after-load assertions."""
    _show_tables(args, checks=checks.check_layers(_open_lake(spark, args)))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of every lake table."""
    for table in _open_lake(spark, args).tables:
        outcome = compaction.compact(table, args.target_bytes)
        print(f"{table.name}: {outcome.files_before} files, now {outcome.files_after}")


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase buyers and their orders from the tables of a lake whose streams are stopped."""
    lake = _open_lake(spark, args)
    buyers = (
        spark.read.parquet(args.buyers)
        if args.buyers
        else erasure.find_inactive_buyers(lake, args.inactive_since)
    )
    _show_tables(args, account=erasure.erase(lake, buyers))
    print(
        "The erased rows remain on disk until you remove what the superseded command lists."
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List what compactions and erasures have replaced, to be removed once all streams have caught up."""
    for path in _open_lake(spark, args).superseded():
        print(path)


def _kpis(spark: SparkSession, args: Namespace) -> None:
    """Show the delivery, review, payment and category KPIs."""
    _show_tables(
        args,
        **dashboard.build_panels(
            _open_lake(spark, args), Period(args.start, args.end), args.state
        ),
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Check the sources against their contracts, and append to the validation log."""
    findings = validation.validate_tables(
        spark, SourceFolder(spark, args.sources).as_found()
    )
    stored = log.ValidationLog(spark, args.output)
    verdicts = log.summary(stored.append(findings))
    _show_tables(
        args, verdicts=verdicts, recent_violations=log.recent_violations(stored.lines())
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Save a quality report on each source table, and show the scores."""
    tables = SourceFolder(spark, args.sources).as_found()
    store = report.ReportStore(spark, args.output)
    store.save(
        report.build_reports(
            spark, {table.name: rows for table, rows in tables.items()}
        )
    )
    _show_tables(args, scores=report.scores(store.read()))


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split each source table into clean and rejected rows."""
    tables = SourceFolder(spark, args.sources).as_found()
    quarantine = Quarantine(spark, args.output)
    run_concurrently(spark, lambda table: quarantine.gate(tables[table], table), tables)
    _show_tables(
        args,
        **{f"rejected {table.name}": quarantine.rejected(table) for table in tables},
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one named query on the sources."""
    query = discover_queries()[args.name]
    if args.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} stores nothing; use --save to keep its result.")
    result = (
        query(spark, args.sources, args.output)
        if args.output
        else query(spark, args.sources)
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        _show_tables(args, **{args.name: result})


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show of each result"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable[[SparkSession, Namespace], None], *folders: str
    ) -> ArgumentParser:
        options = commands.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        options.set_defaults(job=job)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
        if "lake" in folders:
            options.add_argument(
                "--progress", help="folder of the layers' stream checkpoints"
            )
            options.add_argument(
                "--kafka", help="bootstrap servers; by default topics are files"
            )
        return options

    commands.add_parser("list", help="List the named queries.")
    commands.add_parser("contracts", help="Print the source tables' contracts as JSON.")
    for sending in (
        command(_load, "sources", "lake"),
        command(_publish, "sources", "lake"),
    ):
        sending.add_argument(
            "--send-id",
            default=load.INITIAL_SEND_ID,
            help="name of this delivery of data",
        )
    upload = command(_upload, "files", "lake")
    upload.add_argument(
        "--send-id", required=True, help="name of this delivery of data"
    )
    command(_follow, "sources", "lake")
    live = command(_live, "lake")
    live.add_argument("table", choices=LIVE_TABLES)
    live.add_argument("--once", action="store_true", help="stop when caught up")
    command(_check, "lake")
    compact = command(_compact, "lake")
    compact.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    chosen = command(_erase, "lake").add_mutually_exclusive_group(required=True)
    chosen.add_argument(
        "--buyers", help="Parquet table with the customer_unique_id of each buyer"
    )
    chosen.add_argument(
        "--inactive-since",
        type=datetime.fromisoformat,
        help="all who last bought before then",
    )
    command(_superseded, "lake")
    kpis = command(_kpis, "lake")
    kpis.add_argument(
        "--start", type=datetime.fromisoformat, default=DEFAULT_PERIOD.start
    )
    kpis.add_argument("--end", type=datetime.fromisoformat, default=DEFAULT_PERIOD.end)
    kpis.add_argument(
        "--state", help="limit the delivery breakdowns to one customer state"
    )
    for job in (_validate, _profile, _quarantine):
        command(job, "sources", "output")
    query = command(_query, "sources")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--output", help=FOLDER_HELP["output"])
    query.add_argument("--save", help="new folder for the result, in Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "contracts":
        print(declarations())
    else:
        logging.basicConfig(format="%(levelname)s %(message)s")
        logging.getLogger("cartlake").setLevel(logging.INFO)
        args.job(build_session(args.master), args)
