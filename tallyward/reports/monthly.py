"""The table of monthly revenue per billed payer, maintained by incremental and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallyward.functions.dates import month_start
from tallyward.functions.numbers import money_sum
from tallyward.operators.relational import union_all
from tallyward.reports import measures

MONTHLY_KEY = ["month_start", "insurance_type"]
MONTHLY_SCHEMA = (
    StructType()
    .add("month_start", "date")
    .add("insurance_type", "string")
    .add("total_encounters", "long")
    .add("total_revenue", DecimalType(20, 2))
)


def monthly_revenue_by_payer(billed_visits: DataFrame) -> DataFrame:
    """Aggregate billed visits and revenue per calendar month and billed payer."""
    return (
        billed_visits.withColumn("month_start", month_start("visit_date"))
        .groupBy(MONTHLY_KEY)
        .agg(measures.total_encounters(), measures.total_revenue())
    )


def sum_weighted_monthly_totals(*terms: tuple[DataFrame, Column | int]) -> DataFrame:
    """Sum monthly totals across ``(df, weight)`` pairs. A weight of -1 subtracts the totals."""
    weighted = union_all(
        df.select(*MONTHLY_SCHEMA.names, F.lit(weight).alias("weight"))
        for df, weight in terms
    )
    return weighted.groupBy(MONTHLY_KEY).agg(
        F.sum(F.col("weight") * F.col("total_encounters")).alias("total_encounters"),
        money_sum(F.col("weight") * F.col("total_revenue")).alias("total_revenue"),
    )
