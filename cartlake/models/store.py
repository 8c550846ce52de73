"""Persist fitted models and report their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame

from cartlake.sources.snapshots import VersionedFolder

log = logging.getLogger(__name__)

Fitted = TypeVar("Fitted", bound=Model)


@dataclass(frozen=True)
class ModelResult:
    """A model's output and evaluation metrics; a metric is None if it could not be computed."""

    rows: DataFrame
    measures: Mapping[str, float | None]

    def report(self, name: str) -> DataFrame:
        """Log the metrics and return the output rows."""
        for metric, value in self.measures.items():
            log.info("%s: %s = %s", name, metric, value)
        return self.rows


class ModelStore(VersionedFolder):
    """Versioned store for a training run's named models and tables. A new run replaces all of them atomically."""

    def save(self, **artifacts: Model | DataFrame) -> None:
        base_version = self.latest()
        part = self.new_part()
        for name, artifact in artifacts.items():
            if isinstance(artifact, DataFrame):
                artifact.write.parquet(self.path_of(f"{part}/{name}"))
            else:
                artifact.save(self.path_of(f"{part}/{name}"))
        self.commit(
            base_version, {name: f"{part}/{name}" for name in artifacts}, measures={}
        )

    def model(self, name: str, model_class: type[Fitted]) -> Fitted:
        return model_class.load(self._path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def record(self, result: ModelResult) -> ModelResult:
        """Save the result's metrics with the current training run."""
        base_version = self.latest()
        self.commit(base_version, base_version.parts, measures=dict(result.measures))
        return result

    def measures(self) -> dict[str, float | None]:
        return self.latest().notes.get("measures", {})

    def _path(self, name: str) -> str:
        return self.path_of(self.latest().parts[name])
