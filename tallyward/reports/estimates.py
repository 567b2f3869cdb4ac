"""Approximate metrics from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_start
from tallyward.reports import measures
from tallyward.staging.layer import StagingLayer

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14

# A percentile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 90, 99)


def monthly_patient_sketches(staging: StagingLayer) -> DataFrame:
    """Return the exact visit count and an HLL sketch of patients per month and patient's payer."""
    month = month_start("visit_date").alias("month_start")
    return staging.visits_with_payer.groupBy(month, "insurance_type").agg(
        measures.total_encounters(),
        F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
    )


def active_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per month and trailing twelve months, using only the sketches."""

    def get_current_month_value(value: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, value))

    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(
            F.add_months("month_start", "age").alias("month_start"), "insurance_type"
        )
        .agg(
            get_current_month_value(F.col("total_encounters")).alias(
                "total_encounters"
            ),
            get_current_month_value(F.hll_sketch_estimate("patients")).alias(
                "month_patients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "trailing_year_patients"
            ),
        )
        .filter(F.isnotnull("total_encounters"))
    )


def payment_quantiles(staging: StagingLayer) -> DataFrame:
    """Return approximate payment percentiles per billed payer and visit type."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        staging.billed_visits.groupBy("insurance_type", "visit_type")
        .agg(
            measures.total_encounters(),
            F.percentile_approx("amount_paid", fractions, QUANTILE_ACCURACY).alias(
                "paid"
            ),
        )
        .withColumns(
            {f"paid_p{p}": F.col("paid")[i] for i, p in enumerate(PERCENTILES)}
        )
        .drop("paid")
    )
