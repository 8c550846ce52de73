"""Stateless feature transforms that handle missing, unseen and out-of-range values."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.contracts import STATES
from cartlake.functions.numbers import is_finite


def log_scale(number: Column | str) -> Column:
    """Return ``log(1 + number)`` to dampen outliers, or 0 if the input is null, negative or not finite."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(is_finite(number) & (number > 0), F.log1p(number)).otherwise(0.0)


def from_log_scale(prediction_col: str) -> Column:
    """Invert ``log_scale``, clamping the result to a finite, non-negative value."""
    max_exponent = math.floor(math.log(sys.float_info.max))
    return F.expm1(F.least(F.greatest(prediction_col, F.lit(0.0)), F.lit(max_exponent)))


def one_hot(value: Column, categories: Sequence) -> Column:
    """One-hot encode ``value`` as an array, reserving the first position for unknown values."""
    position = (
        F.coalesce(F.array_position(F.lit(list(categories)), value), F.lit(0)).cast(
            "int"
        )
        + 1
    )
    return F.array_insert(F.array_repeat(F.lit(0.0), len(categories)), position, 1.0)


def normalize_state(column: str) -> Column:
    """Trim and uppercase a state code."""
    return F.upper(F.trim(column))


def one_hot_state(column: str) -> Column:
    return one_hot(normalize_state(column), STATES)


def assemble_vector(numeric_cols: Sequence[Column], *one_hot_cols: Column) -> Column:
    """Assemble a vector from numeric or boolean columns (nulls filled with 0), followed by one-hot arrays."""
    filled_cols = [
        F.coalesce(column.cast("double"), F.lit(0.0)) for column in numeric_cols
    ]
    return array_to_vector(F.concat(F.array(*filled_cols), *one_hot_cols))
