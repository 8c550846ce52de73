"""Forecast each category's weekly unit sales from its recent trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import or_zero
from cartlake.functions.times import utc_day
from cartlake.models.store import ModelResult
from cartlake.scratch import materialize, materialize_with_metrics

FIRST_FORECAST_DAY = date(2018, 9, 3)
HALF_LIFE_WEEKS = 26

# Regularisation term added to the variance of the week numbers, so that a short history gives a flat forecast.
SLOPE_DAMPING = 25


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares line per category over every week since its first sale."""
    week, units = F.col("week"), or_zero("units")
    weight = F.pow(2.0, week / HALF_LIFE_WEEKS)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    week_variance = weighted_mean(week * week) - weighted_mean(week) * weighted_mean(
        week
    )
    slope = (
        weighted_mean(week * units) - weighted_mean(week) * weighted_mean(units)
    ) / (week_variance + SLOPE_DAMPING)
    return (
        history.groupBy("category")
        .agg(F.min(week).alias("first_week"))
        .select(
            "category", F.explode(F.sequence("first_week", F.lit(-1))).alias("week")
        )
        .join(history, ["category", "week"], "left")
        .groupBy("category")
        .agg(
            slope.alias("slope"),
            (weighted_mean(units) - slope * weighted_mean(week)).alias("level"),
            F.sum(units).alias("units_sold"),
        )
        .withColumn(
            "plain_mean", F.col("units_sold") / -history.agg(F.min(week)).scalar()
        )
    )


def forecast(
    sales: DataFrame, start_date: date = FIRST_FORECAST_DAY, horizon_weeks: int = 8
) -> ModelResult:
    """Forecast weekly units from ``start_date`` using the earlier rows of ``get_sales_with_purchase_time``.

    Later sales only populate ``actual_units``. The metrics compare the total absolute error with a
    baseline that predicts each category's unweighted mean over all training weeks.
    """
    week = F.floor(F.datediff(utc_day("purchased_at"), F.lit(start_date)) / 7)
    weekly_sales = materialize(
        sales.groupBy("category", week.alias("week")).agg(F.count("*").alias("units"))
    )
    trend = F.col("level") + F.col("slope") * F.col("week")
    forecasts = (
        _fit_trends(weekly_sales.filter("week < 0"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks - 1))))
        .join(weekly_sales, ["category", "week"], "left")
        .select(
            "category",
            F.date_add(F.lit(start_date), F.col("week") * 7).alias("week_start"),
            or_zero("units").alias("actual_units"),
            F.greatest(trend, F.lit(0.0)).alias("forecast_units"),
            "plain_mean",
        )
    )
    materialized, metrics = materialize_with_metrics(
        forecasts,
        total_absolute_error=F.sum(
            F.abs(F.col("forecast_units") - F.col("actual_units"))
        ),
        baseline_error=F.sum(F.abs(F.col("plain_mean") - F.col("actual_units"))),
    )
    return ModelResult(materialized.drop("plain_mean"), metrics)
