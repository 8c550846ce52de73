"""Tests for source folders, topics, scratch storage and atomic table updates."""

from __future__ import annotations

import csv
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from cartlake import scratch
from cartlake.contracts import PAYMENTS, SELLERS, SOURCES
from cartlake.sources import topics
from cartlake.sources.files import Location
from cartlake.sources.keyed import (
    MERGE_FAN_IN,
    MAX_PUSHDOWN_RANGES,
    PAGE_ROWS,
    KeyedTable,
)
from cartlake.sources.snapshots import SnapshotTable
from cartlake.sources.tables import SourceFolder
from cartlake.streaming import runner
from tests.awkward_tables import write_batches_incrementally
from tests.support import assert_same_rows, fetch_rows, scanned_rows, settings


def test_csv_is_read_by_header_name_with_declared_types(spark, tmp_path):
    (tmp_path / "shop_sellers.csv").write_text(
        '\ufeffseller_zip_code_prefix,note,seller_id,seller_city\n00420,x,s1,"a ""b"",\nc\\"\n'
    )
    (tmp_path / "order_payments.csv").write_text(
        "order_id,payment_installments,payment_value\no1,5.0,NaN\n,5.5,1.25\n"
    )
    sources = SourceFolder(spark, str(tmp_path))
    assert sources.read(SELLERS).collect() == [("s1", "00420", 'a "b",\nc\\', None)]
    expected_payments = [("o1", None, None, 5, None), (None, None, None, None, 1.25)]
    assert sources.read(PAYMENTS).collect() == expected_payments
    assert [len(df.columns) for df in sources.as_found().values()] == [3, 4]

    output_dir = str(tmp_path / "copy")
    checkpoint_dir = str(tmp_path / "progress")
    runner.await_streams(
        runner.start_parquet_append(
            sources.stream(PAYMENTS), output_dir, checkpoint_dir, every=None
        )
    )
    assert spark.read.parquet(output_dir).collect() == expected_payments


@pytest.mark.parametrize("table", SOURCES, ids=lambda table: table.name)
def test_sample_tables_round_trip_through_csv(spark, sample_dir, tmp_path, table):
    # CSV cannot distinguish empty strings from null, and NaN is treated as null anyway.
    rows = fetch_rows(sample_dir, f"FROM {table.name}")
    expected = [
        [None if value == "" or value != value else value for value in row]
        for row in rows
    ]
    with open(
        tmp_path / f"{table.name}.csv", "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows([table.columns, *rows])
    assert_same_rows(SourceFolder(spark, str(tmp_path)).read(table).collect(), expected)


def test_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "shop_sellers.csv").write_bytes(
        b"seller_id,seller_state\r\n" + b"s1,SP\r\n" * 1000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        sellers_df = SourceFolder(spark, str(tmp_path)).read(SELLERS)
        assert sellers_df.rdd.getNumPartitions() > 1
        assert sellers_df.collect() == [("s1", None, None, "SP")] * 1000


def test_stream_ingests_new_file_with_old_modification_time(spark, tmp_path):
    sources = SourceFolder(spark, str(tmp_path))
    output_dir = str(tmp_path / "copy")
    for batch_index in write_batches_incrementally(tmp_path, SELLERS.name):
        if batch_index:
            os.utime(
                tmp_path / "shop_sellers.parquet" / f"{batch_index}.parquet", (1e9, 1e9)
            )
        runner.await_streams(
            runner.start_parquet_append(
                sources.stream(SELLERS), output_dir, f"{tmp_path}/progress", every=None
            )
        )
    assert_same_rows(
        spark.read.parquet(output_dir).collect(), sources.read(SELLERS).collect()
    )


def test_file_topic_send_is_atomic_and_idempotent(spark, tmp_path):
    log = topics.FileTopics(spark, str(tmp_path))
    messages_df = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("b", "ç")], ["topic", "payload"]
    )
    failing_payload = F.when(F.col("topic") == "b", F.raise_error("lost")).otherwise(
        "1"
    )
    with pytest.raises(Exception, match="lost"):
        log.send(messages_df.withColumn("payload", failing_payload), "first")
    assert log.read().count() == 0

    for send_id in ("first", "first", "second"):
        log.send(messages_df, send_id)
    assert_same_rows(
        log.read().select("topic", "payload").collect(), messages_df.collect() * 2
    )
    assert log.read("a").select("partition_no", "msg_offset").distinct().count() == 4


def test_messages_round_trip_through_kafka_records(spark):
    sent_at = datetime(2018, 1, 1)
    records_df = topics.to_kafka_records(
        spark.createDataFrame([("a", "ç😀")], ["topic", "payload"])
    )
    assert records_df.collect() == [("a", "ç😀".encode())]
    kafka_metadata = {
        "partition": F.lit(2),
        "offset": F.lit(7),
        "timestamp": F.lit(sent_at),
    }
    received_df = topics.from_kafka_records(records_df.withColumns(kafka_metadata))
    assert received_df.collect() == [("a", 2, 7, sent_at, "ç😀")]


def test_kafka_send_uses_acks_all_and_is_idempotent(spark, tmp_path, monkeypatch):
    # Mock Spark's Kafka sink; the broker address is a placeholder.
    mock_records = MagicMock()
    monkeypatch.setattr(topics, "to_kafka_records", lambda messages: mock_records)
    kafka = topics.KafkaTopics(spark, "broker:9092", str(tmp_path))
    assert [kafka.send(spark.range(1), "first") for _ in range(2)] == [True, False]
    mock_records.write.format.assert_called_once_with("kafka")
    options = mock_records.write.format.return_value.options.call_args.kwargs
    assert (options["kafka.acks"], options["kafka.enable.idempotence"]) == (
        "all",
        "true",
    )


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(1).select(F.raise_error("lost").cast("long").alias("id"))
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5
    assert len(table.retired_folders()) == 2


def test_only_specified_partitions_are_replaced(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    schema = "name string, n int"
    initial_df = spark.createDataFrame([("a", 1), ("b/c: d", 1), ("e", 1)], schema)
    table.replace_partitions(initial_df, F.col("name"))
    table.replace_partitions(
        spark.createDataFrame([("b/c: d", 2)], schema), F.col("name"), ["e"]
    )
    assert_same_rows(table.read().collect(), [("a", 1), ("b/c: d", 2)])
    assert table.read(["b/c: d", "e"]).collect() == [("b/c: d", 2)]


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    stale_snapshot = table.latest()
    for version in range(1, 12):
        table.commit(table.latest(), {})
        assert table.latest().version == version
    with pytest.raises(FileExistsError):
        table.commit(stale_snapshot, {})


def test_upserts_and_deletes_survive_retries_and_compaction(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), "id int, v int", ["id"], F.xxhash64("id")),
        {},
    )
    for batch_id in range(2 * MERGE_FAN_IN + 1):
        changes = {batch_id: batch_id, None: batch_id, batch_id - 9: -1}
        changes_df = spark.range(0, 1, 1, 1).select(
            F.stack(
                F.lit(3), *[F.lit(x) for pair in changes.items() for x in pair]
            ).alias("id", "v")
        )
        table.upsert(changes_df, batch_id, delete=F.col("v") < 0)
        table.upsert(changes_df.withColumn("v", F.lit(99)), batch_id)
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value >= 0
        }
    assert_same_rows(table.read().collect(), expected.items())
    assert len(table.latest().parts) == 3
    matched_df = table.matching(
        spark.createDataFrame([(7,), (8,), (16,), (16,), (None,)], "id int")
    )
    assert_same_rows(matched_df.collect(), [(8, 8), (16, 16)])


@pytest.mark.parametrize("keys", [0, 20, MAX_PUSHDOWN_RANGES, MAX_PUSHDOWN_RANGES + 1])
def test_lookup_finds_all_keys_and_scans_at_most_one_page_per_key(
    spark, tmp_path, keys
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], F.xxhash64("id"))
    table.upsert(spark.range(100_000), 0)
    with scanned_rows(spark, tmp_path) as scanned:
        assert sorted(table.matching(spark.range(keys)).collect()) == [
            (key,) for key in range(keys)
        ]
    assert scanned.total() <= keys * PAGE_ROWS


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "other").mkdir()
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with scratch.scope(spark):
            assert scratch.materialize(spark.range(3)).count() == 3
            assert list(tmp_path.rglob("*.parquet"))
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "other")]


def test_cleanup_deletes_intermediates_and_keeps_result_until_released(spark):
    files = []

    def build_result():
        intermediate_df = scratch.materialize(spark.range(3))
        files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    result_df = scratch.materialize_with_cleanup(spark, build_result)
    assert result_df.count() == 2
    files.extend(result_df.inputFiles())
    scratch.release(result_df)
    assert files and not any(Location(spark, file).exists() for file in files)
    with pytest.raises(KeyError):
        scratch.release(spark.range(1))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
