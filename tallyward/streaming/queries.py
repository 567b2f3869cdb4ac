"""Entry points that run each streaming job to completion on a replay of the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import AS_OF
from tallyward.schema import BILLING, BILLING_CHANGES, ENCOUNTERS, PATIENTS
from tallyward.sources.tables import read_table
from tallyward.sources.workspace import new_workspace_path
from tallyward.streaming.billing import BillingAlerts, BillingMirror
from tallyward.streaming.feeds import replay_as_stream
from tallyward.streaming.totals import MonthlyRevenue, PatientRisk
from tallyward.streaming.visits import VisitMonitor, VisitStaging


def stream_stage_encounters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally stage raw visits, handling late and duplicate records."""
    target = target or new_workspace_path(spark, "visit-staging")
    job = VisitStaging(spark, target, read_table(spark, source, PATIENTS))
    return job.catch_up(replay_as_stream(spark, source, ENCOUNTERS, target))


def stream_visit_monitor(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Monitor no-shows and unassigned visits per department over four-week sliding windows."""
    target = target or new_workspace_path(spark, "visit-monitor")
    return VisitMonitor(spark, target).catch_up(
        replay_as_stream(spark, source, ENCOUNTERS, target)
    )


def stream_patient_risk(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Update each patient's outreach tier as visits arrive."""
    target = target or new_workspace_path(spark, "patient-risk")
    job = PatientRisk(spark, target, read_table(spark, source, PATIENTS), as_of)
    return job.catch_up(replay_as_stream(spark, source, ENCOUNTERS, target))


def stream_monthly_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update monthly revenue per payer from visits and bills, which can arrive in either order."""
    target = target or new_workspace_path(spark, "monthly-revenue")
    job = MonthlyRevenue(spark, target, read_table(spark, source, PATIENTS))
    return job.catch_up(
        replay_as_stream(spark, source, ENCOUNTERS, target),
        replay_as_stream(spark, source, BILLING, target),
    )


def stream_billing_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate incoming bills, stage the valid ones and return alerts for the rest."""
    target = target or new_workspace_path(spark, "billing-alerts")
    job = BillingAlerts(spark, target, read_table(spark, source, ENCOUNTERS))
    return job.catch_up(replay_as_stream(spark, source, BILLING, target))


def stream_billing_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge CDC events into a replica of the billing table, handling late and duplicate events."""
    target = target or new_workspace_path(spark, "billing-mirror")
    job = BillingMirror(spark, target, read_table(spark, source, BILLING))
    return job.catch_up(replay_as_stream(spark, source, BILLING_CHANGES, target))
