"""Manage temporary folders and intermediate tables in the cluster's shared checkpoint folder.

An intermediate result that is reused, or that ends a loop iteration, is materialized as a Parquet
table under ``spark.checkpoint.dir``. It then survives executor loss, and Spark can plan downstream
joins using its actual size. Only folders created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartlake.sources.files import Location

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_open_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)
_table_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def _create_folder(spark: SparkSession) -> Location:
    folder = get_shared_folder(spark) / f"cartlake-{uuid.uuid4().hex}"
    folder.make_folder()
    return folder


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = _create_folder(spark)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Streams must do this for each micro-batch."""
    folder = _create_folder(spark)
    token = _open_scope.set(folder)
    try:
        yield
    finally:
        _open_scope.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _new_table_location(spark: SparkSession) -> Location:
    return (
        _open_scope.get() or Location(spark, create_temp_folder(spark))
    ) / uuid.uuid4().hex


def _write_and_reload(
    rows: DataFrame, folder: Location, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, optionally in another session."""
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, _new_table_location(spark), spark)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    folder = _new_table_location(spark)
    with scope(spark):
        return _write_and_reload(build_df(), folder, spark)


def release(materialized_df: DataFrame) -> None:
    """Delete a table returned by ``materialize``. Call this only when nothing will read it again."""
    folder = _table_folders.pop(materialized_df)
    folder.file_system.delete(folder.hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [measure.alias(name) for name, measure in measures.items()]
    materialized_df = materialize(rows.observe(observation, *metric_columns))
    return materialized_df, observation.get
