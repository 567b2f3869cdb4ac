"""Aggregate expressions shared across reports, aliased to their standard column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import money_sum, ratio, share


def total_encounters() -> Column:
    return F.count("*").alias("total_encounters")


def total_billed() -> Column:
    return money_sum("amount_billed").alias("total_billed")


def total_revenue() -> Column:
    return money_sum("amount_paid").alias("total_revenue")


def no_shows() -> Column:
    return F.count_if("no_show").alias("no_shows")


def aggregate_billed_visits(billed_visits: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate visits, revenue and no-shows by ``keys``. Spark prunes unused aggregates."""
    return billed_visits.groupBy(*keys).agg(
        total_encounters(), total_revenue(), no_shows()
    )


def sum_measures(*measures: str) -> list[Column]:
    """Return sum expressions that roll the named measures up to a coarser grain."""
    money_cols = ("total_billed", "total_revenue")
    return [
        (money_sum if name in money_cols else F.sum)(name).alias(name)
        for name in measures
    ]


def no_show_rate() -> Column:
    """Compute the no-show percentage from the ``no_shows`` and ``total_encounters`` columns."""
    return share("no_shows", "total_encounters")


def revenue_per_encounter(scale: int) -> Column:
    """Compute the mean payment from the ``total_revenue`` and ``total_encounters`` columns."""
    return ratio("total_revenue", "total_encounters", scale)
