"""Enforce contracts on load: pass clean rows through and quarantine the rest with rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.contracts import Contract
from cartlake.functions.logic import names_where
from cartlake.operators.joins import lookup
from cartlake.operators.repeats import COPIES_COLUMN, deduplicate_with_counts
from cartlake.quality.rules import KEY_RULE, value_rules
from cartlake.sources.snapshots import SnapshotTable


def with_rejection_reasons(df: DataFrame, contract: Contract) -> DataFrame:
    """Return each distinct row with its ``copies`` count and the sorted names of violated rules.

    Distinct rows that share a key all violate the key rule; exact duplicates only add to ``copies``.
    """
    key_columns = contract.key or df.columns
    distinct_df = deduplicate_with_counts(df)
    # Referencing the copies column in the count lets both uses of distinct_df share one shuffle.
    key_counts_df = distinct_df.groupBy(*key_columns).agg(
        F.count_if(F.col(COPIES_COLUMN) > 0).alias("_variants")
    )
    distinct_df = lookup(
        distinct_df,
        key_counts_df.filter("_variants > 1"),
        key_columns,
        match_nulls=True,
    )
    violations = {rule.name: rule.broken for rule in value_rules(contract, df.columns)}
    reasons = names_where({**violations, KEY_RULE: F.col("_variants") > 1})
    return distinct_df.select(
        *df.columns, F.col(COPIES_COLUMN).alias("copies"), reasons.alias("reasons")
    )


class Quarantine:
    """Storage for each table's clean and rejected rows. Both are replaced in the same commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def gate(self, df: DataFrame, contract: Contract) -> None:
        """Validate a table against its contract and write the clean and rejected partitions."""
        status = F.when(F.size("reasons") == 0, "clean").otherwise("rejected")
        validated_df = with_rejection_reasons(df, contract)
        self._table(contract).replace_partitions(
            validated_df, status, emptied=["clean", "rejected"]
        )

    def clean(self, contract: Contract) -> DataFrame:
        """Read the deduplicated rows that passed all rules."""
        return self._table(contract).read(["clean"]).drop("copies", "reasons")

    def rejected(self, contract: Contract) -> DataFrame:
        """Read the rejected rows with all source columns, ``copies`` and ``reasons``."""
        return self._table(contract).read(["rejected"])

    def _table(self, contract: Contract) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/{contract.name}")
