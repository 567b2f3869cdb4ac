"""Publish the standard business reports and compute their control totals."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.defaults import AS_OF, REPORT_YEAR
from tallyward.functions.numbers import MONEY
from tallyward.operators.relational import union_all
from tallyward.reports import (
    attendance,
    diagnoses,
    discharges,
    providers,
    retention,
    revenue,
    utilization,
)
from tallyward.sources.tables import write_tables
from tallyward.staging.layer import StagingLayer

# Billed visit columns used by the standard reports.
BILLED_VISIT_COLUMNS = (
    "patient_id",
    "provider_id",
    "visit_date",
    "no_show",
    "insurance_type",
    "amount_paid",
)


def get_standard_reports(
    year: int, as_of: date
) -> dict[str, Callable[[StagingLayer], DataFrame]]:
    """Return the builders of the fourteen clinic leadership reports, keyed by name."""
    return {
        "yearly_performance": revenue.yearly_performance,
        "revenue_by_payer_year": revenue.revenue_by_payer_year,
        "provider_scorecard": partial(providers.provider_scorecard, year=year),
        "patient_retention": retention.patient_retention,
        "top_patients": utilization.top_patients,
        "no_show_by_referral": attendance.no_show_by_referral,
        "provider_visit_gaps": partial(providers.provider_visit_gaps, year=year),
        "discharge_breakdown": discharges.discharge_breakdown,
        "monthly_running_revenue": partial(revenue.monthly_running_revenue, year=year),
        "revenue_by_city": revenue.revenue_by_city,
        "revenue_by_diagnosis": diagnoses.revenue_by_diagnosis,
        "monthly_revenue_change": partial(revenue.monthly_revenue_change, year=year),
        "patient_risk": partial(attendance.patient_risk, as_of=as_of),
        "high_utilizers": utilization.high_utilizers,
    }


def get_standard_report(
    name: str, year: int, as_of: date
) -> Callable[[StagingLayer], DataFrame]:
    reports = get_standard_reports(year, as_of)
    if name not in reports:
        raise ValueError(f"Unknown report {name!r}; expected one of {list(reports)}")
    return reports[name]


def publish_reports(
    staging: StagingLayer, target: str, year: int = REPORT_YEAR, as_of: date = AS_OF
) -> DataFrame:
    """Write the standard reports, and return the row count and total revenue of each as written.

    Eight of the reports use billed visits, so that join is computed once and shared.
    """
    shared_layer = staging.sharing_billed_visits(*BILLED_VISIT_COLUMNS)
    reports = {
        name: build_report(shared_layer)
        for name, build_report in get_standard_reports(year, as_of).items()
    }
    written_reports = write_tables(reports, target)
    return union_all(
        _compute_control_total(name, df) for name, df in written_reports.items()
    )


def _compute_control_total(name: str, report_df: DataFrame) -> DataFrame:
    revenue_total = (
        F.sum("total_revenue") if "total_revenue" in report_df.columns else F.lit(None)
    )
    return report_df.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        revenue_total.cast(MONEY).alias("revenue_total"),
    )
