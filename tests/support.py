"""Shared test helpers for comparing query results with DuckDB and inspecting Spark execution."""

from __future__ import annotations

import io
import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> list[str]:
        return [
            f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], context: str = ""
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {tuple(actual_row)}, expected {tuple(expected_row)} {context}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)} {context}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, DUCKDB_TYPES[type_name]) for name, type_name in df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert (
            actual_schema == expected_schema
        ), f"found {actual_schema}, expected {expected_schema}"
        assert_same_rows(df.collect(), expected.fetchall(), f"in {data_dir}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark listener events in a list populated on exit. The event log is written to ``folder``."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    events = []
    try:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / log_name).read_text().splitlines())


def sum_shuffle_writes(events: Iterable[dict], unit: str) -> int:
    """Sum the shuffle ``Records`` or ``Bytes`` written by the tasks captured with ``logged_events``."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for metrics in task_metrics
    )


@contextmanager
def scanned_rows(spark: SparkSession, folder: Path) -> Iterator[Counter[str]]:
    """Yield file scan row counts by location, populated on exit. The event log is written to ``folder``."""
    row_counts, locations = Counter(), {}
    with logged_events(spark, folder) as events:
        yield row_counts

    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        for metric in node["metrics"]:
            if (
                metric["name"] == "number of output rows"
                and "Location" in node["metadata"]
            ):
                locations[metric["accumulatorId"]] = node["metadata"]["Location"]
    for task in (event for event in events if event["Event"] == "SparkListenerTaskEnd"):
        for update in task["Task Info"]["Accumulables"]:
            if update["ID"] in locations:
                row_counts[locations[update["ID"]]] += int(update["Update"])


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
