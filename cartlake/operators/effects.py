"""Ridge regression of an outcome on two crossed factors, such as sellers and states.

The model is outcome = mean + first-factor effect + second-factor effect, with an L2 penalty on
all effects. Given the second factor's effects, each level of the first has a closed-form solution,
so the first factor is eliminated and can have arbitrarily high cardinality. This leaves one linear
equation per level of the second factor.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import or_zero
from cartlake.operators.joins import lookup
from cartlake.scratch import materialize_with_metrics, release

MAX_DIRECT_LEVELS = 256
TOLERANCE = 1e-12
MAX_ITERATIONS = 500


def _solve_first_effects(
    cells: DataFrame, second_effects_df: DataFrame, penalty: float
) -> DataFrame:
    """Solve for the first factor's effects, given those of the second factor."""
    residual_sum = F.sum(F.col("excess") - F.col("n") * F.col("effect"))
    return (
        lookup(cells, second_effects_df.select("second", "effect"), "second")
        .groupBy("first")
        .agg(
            F.sum("n").alias("n"),
            F.sum("excess").alias("excess"),
            (residual_sum / (F.sum("n") + penalty)).alias("effect"),
        )
    )


def _build_equations(cells: DataFrame, penalty: float) -> DataFrame:
    """Compute each second-factor level's ``target``: its residual sum after fitting only the first factor."""
    marginal_effects_df = cells.groupBy("first").agg(
        (F.sum("excess") / (F.sum("n") + penalty)).alias("alone")
    )
    return (
        lookup(cells, marginal_effects_df, "first")
        .groupBy("second")
        .agg(
            F.sum("n").alias("n"),
            F.sum("excess").alias("excess"),
            F.sum(F.col("excess") - F.col("n") * F.col("alone")).alias("target"),
        )
    )


def _solve_directly(
    cells: DataFrame, equations: DataFrame, penalty: float
) -> DataFrame:
    """Solve a small system exactly on the driver, aggregating its coefficient matrix in one pass."""
    levels = equations.collect()
    level_names = [level.second for level in levels]
    counts = F.map_from_entries(F.collect_list(F.struct("second", "n")))
    dense_counts = F.transform(
        F.lit(level_names), lambda name: or_zero(F.col("counts")[name])
    )
    weight = F.col("value") / F.col("shrunk")
    coupling = dict(
        cells.groupBy("first")
        .agg(counts.alias("counts"), (F.sum("n") + penalty).alias("shrunk"))
        .withColumn("profile", array_to_vector(dense_counts))
        .select("profile", "shrunk", F.explode("counts"))
        .groupBy("key")
        .agg(Summarizer.sum(F.col("profile"), weight))
        .collect()
    )
    matrix = np.diag([level.n + penalty for level in levels])
    matrix = matrix - np.array([coupling[name].toArray() for name in level_names])
    solution = np.linalg.solve(matrix, [level.target for level in levels])
    effects = F.map_from_arrays(F.lit(level_names), F.lit(solution.tolist()))
    return equations.withColumn("effect", effects[F.col("second")])


def _solve_iteratively(
    cells: DataFrame, equations: DataFrame, penalty: float
) -> DataFrame:
    """Solve a large system by preconditioned conjugate gradient, keeping all vectors in DataFrames."""
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("n") + penalty
    error_expr = or_zero(F.sum(residual * residual / diagonal))
    initial_cols = {
        "effect": F.lit(0.0),
        "residual": F.col("target"),
        "direction": F.col("target") / diagonal,
    }
    state_df, metrics = materialize_with_metrics(
        equations.withColumns(initial_cols), error=error_expr
    )
    materialized_df = state_df
    error = metrics["error"]
    threshold = error * TOLERANCE**2
    for _ in range(MAX_ITERATIONS):
        if error <= threshold:
            return state_df
        # Compute the matrix-vector product by rebuilding the target with the search direction as the outcome.
        direction_df = lookup(cells, state_df.select("second", "direction"), "second")
        response_df = _build_equations(
            direction_df.withColumn("excess", F.col("n") * direction), penalty
        )
        matvec = F.col("response") + penalty * direction
        state_df, metrics = materialize_with_metrics(
            state_df.join(
                response_df.select("second", F.col("target").alias("response")),
                "second",
            ),
            curvature=F.sum(direction * matvec),
        )
        release(materialized_df)
        materialized_df = state_df
        step_size = error / metrics["curvature"]
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("response")
        previous_error = error
        error = state_df.agg(error_expr).first()[0]
        state_df = state_df.withColumn(
            "direction", residual / diagonal + error / previous_error * direction
        )
    raise RuntimeError(f"The effects did not converge in {MAX_ITERATIONS} iterations.")


def fit_crossed_effects(
    observations_df: DataFrame,
    first_col: str,
    second_col: str,
    outcome_col: str,
    penalty: float,
    max_direct_levels: int = MAX_DIRECT_LEVELS,
) -> DataFrame:
    """Fit the model and return ``observations``, ``raw_mean`` and ``adjusted_mean`` per ``factor`` and ``level``.

    Pass the higher-cardinality factor as ``first_col``. Levels and outcomes must not be null, and the
    penalty must be positive.
    """
    totals_df, global_metrics = materialize_with_metrics(
        observations_df.groupBy(
            F.col(first_col).alias("first"), F.col(second_col).alias("second")
        ).agg(F.count("*").alias("n"), F.sum(outcome_col).alias("total")),
        mean=or_zero(F.sum("total") / F.sum("n")),
    )
    mean = global_metrics["mean"]
    cells = totals_df.withColumn("excess", F.col("total") - F.col("n") * mean).drop(
        "total"
    )
    equations, metrics = materialize_with_metrics(
        _build_equations(cells, penalty), levels=F.count("*")
    )
    solve = (
        _solve_directly
        if 0 < metrics["levels"] <= max_direct_levels
        else _solve_iteratively
    )
    second_effects_df = solve(cells, equations, penalty)

    def summarize(effects_df: DataFrame, factor: str, level_col: str) -> DataFrame:
        return effects_df.select(
            F.lit(factor).alias("factor"),
            F.col(level_col).alias("level"),
            F.col("n").alias("observations"),
            (mean + F.col("excess") / F.col("n")).alias("raw_mean"),
            (mean + F.col("effect")).alias("adjusted_mean"),
        )

    first_effects_df = _solve_first_effects(cells, second_effects_df, penalty)
    return summarize(first_effects_df, first_col, "first").unionByName(
        summarize(second_effects_df, second_col, "second")
    )
