"""Start checkpointed streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.sources.files import COMPACT_PARQUET_OPTIONS

# Pass instead of a trigger interval to process all available data and then stop.
TRIGGER_AVAILABLE_NOW = None

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_parquet_append(
    df: DataFrame,
    path: str,
    checkpoint_dir: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics across restarts."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .options(path=path, **COMPACT_PARQUET_OPTIONS)
    )
    return _start_query(writer.partitionBy(*partition_by), checkpoint_dir, every)


def start_foreach_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``batch_handler``. A batch may be replayed."""
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(batch_handler),
        checkpoint_dir,
        every,
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured.

    The default provider keeps every key on the executor heap, which is only suitable for bounded state.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
