"""Entry points that run each lake job once over a folder of input tables.

If ``output`` is given, the lake is persisted in that folder and later runs resume from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.contracts import (
    CUSTOMERS,
    DIMENSIONS,
    PRODUCTS,
    SOURCE_FIELDS,
    SOURCE_NAMES,
    SOURCES,
    TRANSLATIONS,
    Contract,
)
from cartlake.lake import backfill, checks, erasure, load, replay
from cartlake.lake.compaction import compact
from cartlake.lake.layout import Lake, TemporaryLake
from cartlake.operators.frames import union_by_name
from cartlake.plans import publish, silver
from cartlake.plans.bronze import LINEAGE_FIELDS
from cartlake.plans.flows import ITEM_FLOW, ORDER_FLOW, PAYMENT_FLOW, REVIEW_FLOW, Flow
from cartlake.scratch import create_temp_folder
from cartlake.sources.tables import SourceFolder
from cartlake.sources.topics import FileTopics
from cartlake.streaming.runner import TRIGGER_AVAILABLE_NOW, await_streams

_LINEAGE_COLUMNS = [field.name for field in LINEAGE_FIELDS]


def _open_lake(spark: SparkSession, output: str | None) -> Lake:
    return Lake(spark, output or create_temp_folder(spark))


def _open_topics(spark: SparkSession, output: str | None) -> FileTopics:
    return FileTopics(spark, f"{output or create_temp_folder(spark)}/topics")


def _load_silver(lake: Lake, data_dir: str, flow: Flow) -> DataFrame:
    sources = SourceFolder(lake.spark, data_dir)
    await_streams(
        *load.start_silver(lake, sources, TRIGGER_AVAILABLE_NOW, [flow], landed=sources)
    )
    return lake.silver.read(flow.source).drop(*_LINEAGE_COLUMNS)


def _load_gold(lake: Lake, data_dir: str, flow: Flow) -> DataFrame:
    _load_silver(lake, data_dir, flow)
    await_streams(*load.start_gold(lake, TRIGGER_AVAILABLE_NOW, [flow]))
    return lake.gold.read(flow.source)


def publish_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the source tables and return the messages stored in the topics."""
    topics = _open_topics(spark, output)
    load.publish(SourceFolder(spark, data_dir), topics)
    return topics.sent(load.INITIAL_SEND_ID, publish.SCHEMA)


def routing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each source table that would be published or dead-lettered."""
    return publish.routing_counts(
        {table: SourceFolder(spark, data_dir).read(table) for table in SOURCES}
    )


def bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the message log into bronze and return the union of the seven tables."""
    lake = _open_lake(spark, output)
    await_streams(
        *load.start_bronze(
            lake, SourceFolder(spark, data_dir).messages(), TRIGGER_AVAILABLE_NOW
        )
    )
    bronze_df = union_by_name(table.read() for table in lake.bronze.values())
    return bronze_df.select(*_LINEAGE_COLUMNS, *[field.name for field in SOURCE_FIELDS])


def products_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with English category names, the lookup table for silver items."""
    sources = SourceFolder(spark, data_dir)
    return silver.translate_products(sources.read(PRODUCTS), sources.read(TRANSLATIONS))


def silver_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream delivered orders into silver, adding durations, a late flag and customer attributes."""
    return _load_silver(_open_lake(spark, output), data_dir, ORDER_FLOW)


def silver_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream items into silver, adding total value, category and seller location."""
    return _load_silver(_open_lake(spark, output), data_dir, ITEM_FLOW)


def silver_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream payments into silver, filtering out negative amounts and flagging installments."""
    return _load_silver(_open_lake(spark, output), data_dir, PAYMENT_FLOW)


def silver_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream reviews into silver, adding sentiment, complaint and bad-review flags."""
    return _load_silver(_open_lake(spark, output), data_dir, REVIEW_FLOW)


def gold_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream orders through silver into the gold table for delivery KPIs."""
    return _load_gold(_open_lake(spark, output), data_dir, ORDER_FLOW)


def gold_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream reviews through silver into the gold table for review KPIs."""
    return _load_gold(_open_lake(spark, output), data_dir, REVIEW_FLOW)


def gold_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream payments through silver into the gold table for payment KPIs."""
    return _load_gold(_open_lake(spark, output), data_dir, PAYMENT_FLOW)


def gold_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream items through silver into the gold table for category KPIs."""
    return _load_gold(_open_lake(spark, output), data_dir, ITEM_FLOW)


def lake_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the lake from the source tables and return a reconciliation report for all layers."""
    return load.run(
        SourceFolder(spark, data_dir),
        _open_topics(spark, output),
        _open_lake(spark, output),
    )


def layer_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the lake from the source tables and return the post-load data quality check results."""
    lake = _open_lake(spark, output)
    topics = _open_topics(spark, output)
    sources = SourceFolder(spark, data_dir)
    load.publish(sources, topics)
    load.catch_up(lake, topics, sources)
    return checks.check_layers(lake)


def lake_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test recovery by stopping all layers halfway through the log and restarting them twice.

    The last restart has no new input. The reconciliation report must match that of an uninterrupted run.
    """
    lake = _open_lake(spark, output)
    topics = _open_topics(spark, output)
    sources = SourceFolder(spark, data_dir)
    messages_df = sources.messages().read(*SOURCE_NAMES)
    dimension_topics = [contract.name for contract in DIMENSIONS]
    for batch_id, batch_df in enumerate(
        replay.split_into_batches(messages_df, 2, first=dimension_topics)
    ):
        topics.send(batch_df, str(batch_id))
        load.catch_up(lake, topics, sources)
    load.catch_up(lake, topics, sources)
    return load.build_reconciliation_report(lake)


def lake_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the log into bronze in several batches, compact each table, and report row and file counts."""
    lake = _open_lake(spark, output)
    topics = _open_topics(spark, output)
    messages_df = SourceFolder(spark, data_dir).messages().read(*SOURCE_NAMES)
    for batch_id, batch_df in enumerate(replay.split_into_batches(messages_df, 3)):
        topics.send(batch_df, str(batch_id))
        await_streams(*load.start_bronze(lake, topics, TRIGGER_AVAILABLE_NOW))

    def compact_and_report(contract: Contract) -> DataFrame:
        result = compact(lake.bronze[contract])
        return lake.bronze.read(contract).agg(
            F.lit(contract.name).alias("source_table"),
            F.count("*").alias("row_count"),
            F.count_distinct(contract.columns[0]).alias("distinct_ids"),
            F.lit(result.files_before).cast("long").alias("files_before"),
            F.lit(result.files_after).cast("long").alias("files_after"),
        )

    return union_by_name(run_concurrently(spark, compact_and_report, SOURCES))


def buyer_erasure(
    spark: SparkSession, data_dir: str, buyers: DataFrame | None = None
) -> DataFrame:
    """Load a lake, erase ``buyers`` from all layers, and report deleted and remaining rows.

    Defaults to buyers with no purchases after 2016. Their rows are physically removed from all lake files.
    """
    lake = TemporaryLake(spark)
    topics = _open_topics(spark, None)
    sources = SourceFolder(spark, data_dir)
    load.publish(sources, topics)
    load.catch_up(lake, topics, sources)
    report_df = erasure.erase(
        lake, erasure.find_inactive_buyers(lake) if buyers is None else buyers
    )
    lake.remove_superseded()
    return report_df


def gold_late_row_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the delivery table partitioned by month, then merge in order corrections from the message log."""
    sources = SourceFolder(spark, data_dir)
    delivery_table = backfill.MonthlyDeliveries(
        spark, output or create_temp_folder(spark)
    )
    delivery_table.store(ORDER_FLOW.gold(sources))
    delivery_table.merge(
        backfill.build_corrections(sources.messages(), sources.read(CUSTOMERS))
    )
    return delivery_table.read()
