"""Top-down forecast of monthly revenue per provider.

Provider-level revenue is too noisy to fit individual trends. Total clinic revenue is forecast with
a damped linear trend instead, then allocated to providers by their recency-weighted revenue share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import months_between
from tallyward.functions.numbers import to_money
from tallyward.reports import measures
from tallyward.sources.workspace import materialize
from tallyward.staging.layer import StagingLayer

HISTORY_MONTHS = 12

# Monthly exponential decay applied to past revenue when computing a provider's share.
DECAY_FACTOR = 0.7

# Each forecast month adds this fraction of the previous month's trend increment.
DAMPING = 0.95


def revenue_forecast(
    staging: StagingLayer,
    start: date,
    months: int = 6,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Return forecast and actual monthly revenue per provider from ``start`` onwards.

    Covers providers active in the preceding ``history_months`` months. This lookback defaults to a
    year because older trends are misleading. ``baseline_revenue``, the mean monthly revenue over
    the lookback, is the benchmark for the forecast.
    """
    if history_months < 2:
        raise ValueError("A trend needs at least two months of history")
    if start.day != 1 or months < 1:
        raise ValueError(
            "A forecast starts on the first of a month and covers at least that month"
        )
    month = F.col("month")
    revenue = F.col("total_revenue").cast("double")
    monthly_revenue = materialize(
        staging.billed_visits.filter(
            (F.col("visit_date") >= F.add_months(F.lit(start), -history_months))
            & (F.col("visit_date") < F.add_months(F.lit(start), months))
        )
        .groupBy(
            "provider_id", months_between(F.lit(start), "visit_date").alias("month")
        )
        .agg(measures.total_revenue())
    )
    history = monthly_revenue.filter(month < 0)
    weighted_revenue = F.sum(revenue * F.pow(F.lit(DECAY_FACTOR), -month)).alias(
        "recent"
    )
    mean_revenue = (F.sum("total_revenue").cast("double") / history_months).alias(
        "mean"
    )

    # Fit the trend with closed-form least squares so that missing months count as zero.
    midpoint = -(history_months + 1) / 2
    slope = F.sum(revenue * (month - midpoint)) / (
        history_months * (history_months**2 - 1) / 12
    )
    clinic_stats = history.agg(
        F.struct(weighted_revenue, mean_revenue, slope.alias("slope"))
    ).scalar()

    trend_months = (-1 - midpoint) + DAMPING * (
        1 - F.pow(F.lit(DAMPING), month + 1)
    ) / (1 - DAMPING)
    clinic_forecast = F.col("clinic.mean") + F.col("clinic.slope") * trend_months
    provider_share = F.try_divide("recent", "clinic.recent")
    forecast = F.greatest(provider_share, F.lit(0.0)) * F.greatest(
        clinic_forecast, F.lit(0.0)
    )
    return (
        history.groupBy("provider_id")
        .agg(weighted_revenue, mean_revenue)
        .withColumn("clinic", clinic_stats)
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .join(monthly_revenue, ["provider_id", "month"], "left")
        .select(
            "provider_id",
            F.add_months(F.lit(start), month).alias("month_start"),
            to_money("total_revenue").alias("actual_revenue"),
            F.round(forecast, 2).alias("forecast_revenue"),
            F.col("mean").alias("baseline_revenue"),
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Compute the sum of squared errors for the forecast and the baseline."""

    def sum_squared_errors(column: str) -> Column:
        return F.sum(F.pow(F.col(column) - F.col("actual_revenue"), 2))

    return forecasts.agg(
        F.count("*").alias("cases"),
        sum_squared_errors("forecast_revenue").alias("squared_error"),
        sum_squared_errors("baseline_revenue").alias("baseline_squared_error"),
    )
