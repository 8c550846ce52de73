"""A folder of input tables, each in Parquet (``<name>.parquet``) or CSV (``<name>.csv``)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from cartlake.concurrency import run_concurrently
from cartlake.contracts import SOURCES, Contract
from cartlake.sources.csv_files import read_csv
from cartlake.sources.files import Location, create_file_stream_reader
from cartlake.sources.topics import MessageTable

CSV_EXPORTS_SCHEMA = (
    "file_id bigint, source_table string, received_at timestamp, csv_text string"
)
LOG_LINES_SCHEMA = "line_no bigint, line_text string"


@dataclass(frozen=True)
class SourceFolder:
    """Reads tables with their declared schemas. A table may be one file or a folder of files.

    ``stream_options`` are passed to Spark's file stream source, for example ``maxBytesPerTrigger``.
    """

    spark: SparkSession
    path: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, contract: Contract) -> DataFrame:
        """Read the table with its declared schema, filling missing columns with nulls."""
        return self._load(self.spark.read, contract)

    def read_whole(self, contract: Contract) -> DataFrame:
        """Like ``read``, but append the undeclared columns found in any of the table's files."""
        if csv_location := self._csv(contract):
            return read_csv(
                self.spark.read, csv_location, contract, also=contract.columns
            )
        path = self._table(contract.name).path
        merged_schema = self.spark.read.parquet(path, mergeSchema=True).schema
        extra_fields = [
            column
            for column in merged_schema
            if column.name.lower() not in contract.columns
        ]
        return self.spark.read.schema(
            StructType([*contract.schema, *extra_fields])
        ).parquet(path)

    def stream(self, contract: Contract) -> DataFrame:
        """Read the table as a stream of its existing files and any added later."""
        return self._load(
            create_file_stream_reader(self.spark, self.stream_options), contract
        )

    def write(self, contract: Contract, df: DataFrame) -> None:
        """Write a new Parquet table. The table must not already exist."""
        df.select(*contract.columns).write.parquet(self._table(contract.name).path)

    def as_found(
        self, contracts: Iterable[Contract] = SOURCES
    ) -> dict[Contract, DataFrame]:
        """Read the tables that exist, with their actual columns, for the data quality jobs."""

        def read_if_exists(contract: Contract) -> tuple[Contract, DataFrame | None]:
            parquet_location = self._table(contract.name)
            csv_location = self._table(contract.name, "csv")
            if parquet_location.exists():
                return contract, self.spark.read.parquet(parquet_location.path)
            if csv_location.exists():
                return contract, read_csv(self.spark.read, csv_location, contract)
            return contract, None

        results = run_concurrently(self.spark, read_if_exists, contracts)
        tables = {contract: df for contract, df in results if df is not None}
        if not tables:
            raise FileNotFoundError(f"No source table in {self.path}")
        return tables

    def messages(self) -> MessageTable:
        """Return the message broker's stored log."""
        return MessageTable(
            self.spark, self._table("topic_messages").path, self.stream_options
        )

    def csv_exports(self) -> DataFrame:
        """Read the uploaded CSV files, one file per row."""
        return self.spark.read.schema(CSV_EXPORTS_SCHEMA).parquet(
            self._table("csv_exports").path
        )

    def validation_log(self) -> DataFrame:
        """Read the validation log as numbered lines."""
        return self.spark.read.schema(LOG_LINES_SCHEMA).parquet(
            self._table("validation_log").path
        )

    def _table(self, name: str, extension: str = "parquet") -> Location:
        return Location(self.spark, self.path) / f"{name}.{extension}"

    def _csv(self, contract: Contract) -> Location | None:
        csv_location = self._table(contract.name, "csv")
        return (
            None
            if self._table(contract.name).exists() or not csv_location.exists()
            else csv_location
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, contract: Contract
    ) -> DataFrame:
        if csv_location := self._csv(contract):
            return read_csv(
                reader, csv_location, contract, also=contract.columns
            ).select(*contract.columns)
        return reader.schema(contract.schema).parquet(
            self._table(contract.name).path_for(reader)
        )


def read_tables(
    spark: SparkSession, path: str, *contracts: Contract
) -> list[DataFrame]:
    """Read several tables from a source folder, in the order of ``contracts``."""
    return [SourceFolder(spark, path).read(contract) for contract in contracts]
