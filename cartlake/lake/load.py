"""Load the lake: publish the sources, then stream them through bronze, silver and gold."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.concurrency import run_concurrently
from cartlake.contracts import (
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SOURCE_NAMES,
    SOURCES,
    Contract,
)
from cartlake.functions.numbers import exact_sum
from cartlake.lake import checks
from cartlake.lake.layout import Lake
from cartlake.operators.frames import explode_records, union_by_name
from cartlake.plans import bronze
from cartlake.plans.flows import FLOWS, Flow, RawTables
from cartlake.plans.publish import DEAD_LETTER_TOPIC, to_messages
from cartlake.sources.tables import SourceFolder
from cartlake.sources.topics import MessageSource, MessageTable, Transport
from cartlake.streaming.runner import TRIGGER_AVAILABLE_NOW, await_streams

log = logging.getLogger(__name__)

INITIAL_SEND_ID = "initial"

BRONZE_INTERVAL = "10 seconds"
SILVER_INTERVAL = "15 seconds"
GOLD_INTERVAL = "30 seconds"

# The column summed as each table's control total, used to reconcile silver and gold.
CONTROL_COLUMNS = {
    ORDERS: "delivery_days",
    ITEMS: "item_total_value",
    PAYMENTS: "payment_value",
    REVIEWS: "review_score",
}


def send(
    messages: DataFrame, source_column: str, topics: Transport, send_id: str
) -> dict[str, tuple[int, int]]:
    """Send messages, then log and return the sent and dead-letter counts for each source table.

    ``source_column`` holds each message's source table name. Counts are collected during the send. ``send_id``
    is an idempotency key: reusing one sends and counts nothing, so use a new id for each new batch of data.
    """
    is_dead_letter = F.col("topic") == DEAD_LETTER_TOPIC
    observation = Observation()
    counts = [
        F.array(
            *[
                F.count_if((F.col(source_column) == table) & condition)
                for condition in (~is_dead_letter, is_dead_letter)
            ]
        ).alias(table)
        for table in SOURCE_NAMES
    ]
    if not topics.send(
        messages.observe(observation, F.to_json(F.struct(*counts)).alias("counts")),
        send_id,
    ):
        log.warning(
            "Nothing was sent, because the send %r is already complete.", send_id
        )
        return {}
    counts_by_table = {
        table: tuple(pair)
        for table, pair in json.loads(observation.get["counts"]).items()
    }
    for table, (sent_count, dead_letter_count) in counts_by_table.items():
        log.info("%s: %d sent, %d dead", table, sent_count, dead_letter_count)
    return counts_by_table


def publish(
    sources: SourceFolder, topics: Transport, send_id: str = INITIAL_SEND_ID
) -> dict[str, tuple[int, int]]:
    """Send every row of the seven source tables, with all its columns, to its topic or the dead-letter topic."""
    messages = run_concurrently(
        sources.spark,
        lambda table: to_messages(sources.read_whole(table), table),
        SOURCES,
    )
    return send(union_by_name(messages), "source_topic", topics, send_id)


def start_bronze(
    lake: Lake, topics: MessageSource, trigger_interval: str | None = BRONZE_INTERVAL
) -> list[StreamingQuery]:
    """Start streams that ingest each source topic into its bronze table.

    A ``MessageTable`` interleaves its topics, so an extra stream reads it once and partitions it by topic.
    """
    routing_queries = []
    if isinstance(topics, MessageTable):
        routing_queries, topics = [
            lake.routed.route(topics.subscribe(*SOURCE_NAMES), trigger_interval)
        ], lake.routed
        if trigger_interval is TRIGGER_AVAILABLE_NOW:
            await_streams(*routing_queries)
    return routing_queries + [
        table.append(
            bronze.to_bronze(topics.subscribe(contract.name), contract),
            trigger_interval,
        )
        for contract, table in lake.bronze.items()
    ]


def start_silver(
    lake: Lake,
    sources: RawTables,
    trigger_interval: str | None = SILVER_INTERVAL,
    flows: Iterable[Flow] = FLOWS,
    landed: RawTables | None = None,
) -> list[StreamingQuery]:
    """Start streams that transform the lake's bronze tables, or ``landed`` if given, into silver.

    Dimensions are read as of this call, and category translations come from ``sources``.
    """
    upstream = lake.bronze if landed is None else landed
    silver_streams = {
        flow.source: flow.silver_stream(
            upstream, sources, running=bool(trigger_interval)
        )
        for flow in flows
    }
    return [
        lake.silver[contract].append(rows, trigger_interval)
        for contract, rows in silver_streams.items()
    ]


def start_gold(
    lake: Lake,
    trigger_interval: str | None = GOLD_INTERVAL,
    flows: Iterable[Flow] = FLOWS,
) -> list[StreamingQuery]:
    """Start streams that project the silver tables into gold."""
    return [
        lake.gold[flow.source].append(
            flow.narrow(lake.silver.stream(flow.source)), trigger_interval
        )
        for flow in flows
    ]


def catch_up(lake: Lake, topics: MessageSource, sources: RawTables) -> None:
    """Process all pending messages through the three layers, then stop. Raises if a stream fails.

    Bronze finishes first so that the dimension tables are complete when silver reads them.
    """
    await_streams(*start_bronze(lake, topics, TRIGGER_AVAILABLE_NOW))
    await_streams(*start_silver(lake, sources, TRIGGER_AVAILABLE_NOW))
    await_streams(*start_gold(lake, TRIGGER_AVAILABLE_NOW))


def start_all_streams(
    lake: Lake, topics: MessageSource, sources: RawTables
) -> list[StreamingQuery]:
    """Process the backlog, then start all fifteen streams with their default trigger intervals."""
    catch_up(lake, topics, sources)
    return [
        *start_bronze(lake, topics),
        *start_silver(lake, sources),
        *start_gold(lake),
    ]


def run(
    sources: SourceFolder, topics: Transport, lake: Lake, send_id: str = INITIAL_SEND_ID
) -> DataFrame:
    """Run the load from the sources to gold and return the reconciliation report. Failed checks only log warnings."""
    publish(sources, topics, send_id)
    catch_up(lake, topics, sources)
    checks.log_failed_checks(lake)
    return build_reconciliation_report(lake, topics)


def build_reconciliation_report(
    lake: Lake, topics: MessageSource | None = None
) -> DataFrame:
    """Return each table's row count and control total, plus dead-letter counts if ``topics`` is given."""
    entries = [
        table.read().agg(
            F.lit(layer).alias("layer"),
            F.lit(contract.name).alias("source_table"),
            F.count("*").alias("row_count"),
            _control_total(layer, contract).alias("control_total"),
        )
        for layer, tables in lake.layers.items()
        for contract, table in tables.items()
    ]
    if topics is not None:
        entries.append(_count_dead_letters(topics))
    return union_by_name(entries)


def _control_total(layer: str, contract: Contract) -> Column:
    if layer == "bronze":
        return F.lit(None).cast("double")
    return exact_sum(F.col(CONTROL_COLUMNS[contract]).cast("double"))


def _count_dead_letters(topics: MessageSource) -> DataFrame:
    source_topic = F.get_json_object("payload", "$._source_topic").alias("origin")
    counts = [
        F.count_if(F.col("origin") == table.name).alias(table.name) for table in SOURCES
    ]
    entries = explode_records(
        {
            "layer": DEAD_LETTER_TOPIC,
            "source_table": table.name,
            "row_count": F.col(table.name),
        }
        for table in SOURCES
    )
    return (
        topics.read(DEAD_LETTER_TOPIC).select(source_topic).agg(*counts).select(entries)
    )
