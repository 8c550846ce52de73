"""Threshold scales that map a KPI value to a status or colour."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import ge, gt, lt

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ThresholdScale:
    """Ordered (operator, threshold, band) rules. The first match wins; nulls get ``otherwise``."""

    steps: tuple[tuple[Callable[[Column, float], Column], float, str], ...]
    otherwise: str

    def band(self, column: str) -> Column:
        matches = [
            F.when(compare(F.col(column), threshold), band)
            for compare, threshold, band in self.steps
        ]
        return F.coalesce(*matches, F.lit(self.otherwise))


# Business thresholds. The two freight scales differ at the boundary values 20 and 30.
LATE_RATE = ThresholdScale(((gt, 40, "danger"), (gt, 20, "warning")), "success")
TREND = ThresholdScale(((gt, 0, "up"), (lt, 0, "down")), "no_change")
COMPLAINT_SHARE = ThresholdScale(((ge, 60, "danger"), (ge, 40, "warning")), "info")
MEAN_SCORE = ThresholdScale(((ge, 4, "green"), (ge, 3, "orange")), "red")
INSTALLMENT_SHARE = ThresholdScale(((ge, 45, "success"),), "warning")
INSTALLMENT_TARGET = ThresholdScale(((gt, 60, "orange"), (ge, 40, "green")), "orange")
OVERALL_FREIGHT = ThresholdScale(((gt, 30, "red"), (gt, 20, "orange")), "green")
CATEGORY_FREIGHT = ThresholdScale(((lt, 20, "green"), (lt, 30, "orange")), "red")
QUALITY_SCORE = ThresholdScale(((ge, 90, "green"), (ge, 70, "orange")), "red")
