"""Reports on length of stay and discharge reasons."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.defaults import SNAPSHOT_END, SNAPSHOT_START
from tallyward.functions.numbers import ratio, share
from tallyward.operators.ordered import before_current_row, through_current_row
from tallyward.operators.relational import grand_total
from tallyward.staging.layer import StagingLayer

STILL_ACTIVE = "Still Active"


def _count_patients_by_reason(patients: DataFrame) -> DataFrame:
    return patients.groupBy("discharge_reason").agg(F.count("*").alias("patient_count"))


def _has_valid_stay_dates() -> Column:
    """Check that the intake date is not null and the discharge date, if any, is not before it."""
    return F.coalesce("discharge_date", "intake_date") >= F.col("intake_date")


def discharge_breakdown(staging: StagingLayer) -> DataFrame:
    """Count all patients by discharge reason, most frequent first.

    Null reasons are labelled after grouping, so they are not merged with a recorded reason that
    happens to match the label.
    """
    reasons = _count_patients_by_reason(staging.patients)
    return reasons.select(
        F.coalesce("discharge_reason", F.lit(STILL_ACTIVE)).alias("discharge_status"),
        "patient_count",
        share("patient_count", grand_total(reasons, "patient_count")).alias(
            "pct_of_total"
        ),
    ).orderBy(F.desc("patient_count"), "discharge_status")


def discharge_share(staging: StagingLayer) -> DataFrame:
    """Return each reason's share of the patients with a non-null discharge reason."""
    reasons = _count_patients_by_reason(
        staging.patients.filter(F.isnotnull("discharge_reason"))
    )
    total_discharged = grand_total(reasons, "patient_count")
    return reasons.withColumn(
        "pct_of_discharged", share("patient_count", total_discharged)
    )


def discharge_trends_by_payer(staging: StagingLayer) -> DataFrame:
    """Count discharge reasons per year and payer, with mean length of stay for valid dates."""
    stay_days = F.datediff("discharge_date", "intake_date")
    valid_stay_days = F.when(stay_days >= 0, stay_days)
    group_cols = ["discharge_year", "insurance_type"]
    group_total = F.sum("patient_count").over(Window.partitionBy(group_cols))
    return (
        staging.patients.filter(F.isnotnull("discharge_reason"))
        .withColumn("discharge_year", F.year("discharge_date"))
        .groupBy(*group_cols, "discharge_reason")
        .agg(
            F.count("*").alias("patient_count"),
            ratio(F.sum(valid_stay_days), F.count(valid_stay_days), 1).alias(
                "avg_days_in_care"
            ),
        )
        .withColumn("pct_of_discharged", share("patient_count", group_total))
        .select(
            *group_cols,
            "discharge_reason",
            "patient_count",
            "pct_of_discharged",
            "avg_days_in_care",
        )
    )


def daily_census(
    staging: StagingLayer,
    start_date: date = SNAPSHOT_START,
    end_date: date = SNAPSHOT_END,
) -> DataFrame:
    """Count active patients, intakes and discharges for every day and payer.

    A patient is still active on the day of discharge. The census is a running sum of intakes
    minus discharges, so its cost does not grow with length of stay.
    """
    if end_date < start_date:
        raise ValueError("The last day must not precede the first")
    day = F.col("census_date")
    # Clamp events outside the date range to the day just before or after it.
    lower = F.lit(start_date - timedelta(days=1))
    upper = F.lit(end_date + timedelta(days=1))
    daily_events = (
        staging.patients.filter(_has_valid_stay_dates())
        .unpivot("insurance_type", ["intake_date", "discharge_date"], "move", "date")
        .filter(F.isnotnull("date"))
        .groupBy(
            F.least(F.greatest("date", lower), upper).alias("census_date"),
            "insurance_type",
        )
        .agg(
            F.count_if(F.col("move") == "intake_date").alias("intakes"),
            F.count_if(F.col("move") == "discharge_date").alias("discharges"),
        )
    )
    date_spine = (
        daily_events.select("insurance_type")
        .distinct()
        .withColumn(
            "census_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
    )
    payer_window = Window.partitionBy("insurance_type").orderBy(day)
    cumulative_intakes = F.sum("intakes").over(through_current_row(payer_window))
    prior_discharges = F.zeroifnull(
        F.sum("discharges").over(before_current_row(payer_window))
    )
    return (
        daily_events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(day, "insurance_type")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("intakes", "discharges")
            )
        )
        .withColumn("active_patients", cumulative_intakes - prior_discharges)
        .filter(day.between(start_date, end_date))
        .select(day, "insurance_type", "active_patients", "intakes", "discharges")
    )


def treatment_survival(
    staging: StagingLayer, end_date: date = SNAPSHOT_END
) -> DataFrame:
    """Compute the Kaplan-Meier curve of time in care per payer.

    Patients not discharged by ``end_date`` are right-censored: they count as at risk for as long
    as they were observed. Each window partition has one row per length of stay.
    """
    observed_days = F.datediff(
        F.least("discharge_date", F.lit(end_date)), "intake_date"
    )
    window = Window.partitionBy("insurance_type")
    at_risk_window = through_current_row(window.orderBy(F.desc("days_in_care")))
    step_survival = 1 - F.col("discharged") / F.col("at_risk")
    return (
        staging.patients.filter(
            _has_valid_stay_dates() & (F.col("intake_date") <= end_date)
        )
        .groupBy("insurance_type", observed_days.alias("days_in_care"))
        .agg(
            F.count("*").alias("patients"),
            F.count_if(F.col("discharge_date") <= end_date).alias("discharged"),
        )
        .withColumn("at_risk", F.sum("patients").over(at_risk_window))
        .filter(F.col("discharged") > 0)
        .withColumn(
            "survival",
            F.product(step_survival).over(
                through_current_row(window.orderBy("days_in_care"))
            ),
        )
        .select("insurance_type", "days_in_care", "at_risk", "discharged", "survival")
    )
