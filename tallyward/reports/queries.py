"""Entry points that run each report against a directory of raw tables.

The tables are staged on the fly, unless ``staging`` points to a directory written by
``materialize_staging``. See the other report modules for the exact definitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import AS_OF, REPORT_YEAR, SNAPSHOT_END, SNAPSHOT_START
from tallyward.reports import (
    attendance,
    diagnoses,
    discharges,
    estimates,
    network,
    providers,
    retention,
    revenue,
    utilization,
)
from tallyward.reports.utilization import HIGH_USE_DEVIATIONS
from tallyward.schema import DIAGNOSES
from tallyward.sources.tables import write_table
from tallyward.sources.workspace import new_workspace_path
from tallyward.staging.layer import stage, verify_and_stage


def yearly_performance(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return billed visits, revenue and mean payment per year."""
    return revenue.yearly_performance(stage(spark, source, staging))


def yearly_change(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return the year-over-year percent change in revenue and visit volume."""
    return revenue.yearly_change(stage(spark, source, staging))


def revenue_by_payer_year(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return revenue per year and billed payer."""
    return revenue.revenue_by_payer_year(stage(spark, source, staging))


def payer_yearly_change(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return each payer's mean payment and year-over-year revenue change."""
    return revenue.payer_yearly_change(stage(spark, source, staging))


def monthly_running_revenue(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    staging: str | None = None,
) -> DataFrame:
    """Return year-to-date revenue by month."""
    return revenue.monthly_running_revenue(stage(spark, source, staging), year)


def monthly_revenue_change(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    staging: str | None = None,
) -> DataFrame:
    """Return the month-over-month revenue change for a year."""
    return revenue.monthly_revenue_change(stage(spark, source, staging), year)


def revenue_moving_average(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    months: int = 3,
    staging: str | None = None,
) -> DataFrame:
    """Return the trailing moving average of a year's monthly revenue."""
    return revenue.revenue_moving_average(stage(spark, source, staging), year, months)


def period_revenue_split(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    cut_month: int = 6,
    staging: str | None = None,
) -> DataFrame:
    """Compare revenue between the two periods of a year split at ``cut_month``."""
    return revenue.period_revenue_split(stage(spark, source, staging), year, cut_month)


def revenue_by_city(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return revenue by patients' city of residence."""
    return revenue.revenue_by_city(stage(spark, source, staging))


def city_payer_mix_effect(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Measure the effect of payer mix on differences in mean payment between cities."""
    return revenue.city_payer_mix_effect(stage(spark, source, staging))


def claim_outcomes_by_payer(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return settled, denied, pending and reversed claims per payer and year."""
    return revenue.claim_outcomes_by_payer(stage(spark, source, staging))


def revenue_change_drivers(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    base_year: int | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Decompose the revenue change between two years into volume and yield effects."""
    return revenue.revenue_change_drivers(
        stage(spark, source, staging), year, base_year
    )


def provider_scorecard(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    staging: str | None = None,
) -> DataFrame:
    """Compare providers on caseload, revenue and no-show rate."""
    return providers.provider_scorecard(stage(spark, source, staging), year)


def provider_concentration(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    staging: str | None = None,
) -> DataFrame:
    """Measure the concentration of a year's revenue among the top providers."""
    return providers.provider_concentration(stage(spark, source, staging), year)


def provider_ranking(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    staging: str | None = None,
) -> DataFrame:
    """Rank providers by visit volume."""
    return providers.provider_ranking(stage(spark, source, staging), year)


def provider_visit_gaps(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    staging: str | None = None,
) -> DataFrame:
    """Return the mean days between visits for each provider."""
    return providers.provider_visit_gaps(stage(spark, source, staging), year)


def provider_case_mix(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    staging: str | None = None,
) -> DataFrame:
    """Compare each provider's revenue and no-shows with the values expected for their case mix."""
    return providers.provider_case_mix(stage(spark, source, staging), year)


def provider_watchlist(
    spark: SparkSession,
    source: str,
    year: int = REPORT_YEAR,
    min_score: float = 2,
    staging: str | None = None,
) -> DataFrame:
    """Return providers whose no-shows and low revenue are not explained by their case mix."""
    return providers.provider_watchlist(stage(spark, source, staging), year, min_score)


def provider_rolling_caseload(
    spark: SparkSession, source: str, days: int = 90, staging: str | None = None
) -> DataFrame:
    """Return each provider's caseload as a rolling count of distinct patients."""
    return providers.provider_rolling_caseload(stage(spark, source, staging), days)


def provider_care_teams(
    spark: SparkSession,
    source: str,
    min_shared: int = 3,
    min_fraction: float = 0.1,
    staging: str | None = None,
) -> DataFrame:
    """Group providers into teams by shared patients, including single-provider teams."""
    return network.provider_care_teams(
        stage(spark, source, staging), min_shared, min_fraction
    )


def provider_handoff_rank(
    spark: SparkSession, source: str, iterations: int = 20, staging: str | None = None
) -> DataFrame:
    """Score provider centrality in the patient handoff graph, as a measure of key-person risk."""
    return network.provider_handoff_rank(stage(spark, source, staging), iterations)


def patient_risk(
    spark: SparkSession, source: str, as_of: date = AS_OF, staging: str | None = None
) -> DataFrame:
    """Assign patients to outreach risk tiers by no-shows and time since the last visit."""
    return attendance.patient_risk(stage(spark, source, staging), as_of)


def no_show_by_referral(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Compare no-show rates across referral sources."""
    return attendance.no_show_by_referral(stage(spark, source, staging))


def no_show_lost_revenue(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return revenue lost to no-shows per department and year."""
    return attendance.no_show_lost_revenue(stage(spark, source, staging))


def no_show_streaks(
    spark: SparkSession, source: str, min_length: int = 3, staging: str | None = None
) -> DataFrame:
    """Return streaks of consecutive no-shows and whether the patient was rebooked afterwards."""
    return attendance.no_show_streaks(stage(spark, source, staging), min_length)


def top_patients(
    spark: SparkSession, source: str, n: int = 10, staging: str | None = None
) -> DataFrame:
    """Return the patients with the most billed visits across all years."""
    return utilization.top_patients(stage(spark, source, staging), n)


def high_utilizers(
    spark: SparkSession,
    source: str,
    deviations: float = HIGH_USE_DEVIATIONS,
    staging: str | None = None,
) -> DataFrame:
    """Return patients whose visit count is far above the clinic mean."""
    return utilization.high_utilizers(stage(spark, source, staging), deviations)


def high_utilizer_payer_mix(
    spark: SparkSession,
    source: str,
    deviations: float = HIGH_USE_DEVIATIONS,
    staging: str | None = None,
) -> DataFrame:
    """Return the payer mix of high utilizers."""
    return utilization.high_utilizer_payer_mix(
        stage(spark, source, staging), deviations
    )


def robust_utilizer_threshold(
    spark: SparkSession,
    source: str,
    deviations: float = HIGH_USE_DEVIATIONS,
    staging: str | None = None,
) -> DataFrame:
    """Compute a high-utilization threshold per payer that is robust to outliers."""
    return utilization.robust_utilizer_threshold(
        stage(spark, source, staging), deviations
    )


def utilization_tiles(
    spark: SparkSession, source: str, n: int = 4, staging: str | None = None
) -> DataFrame:
    """Split each payer's patients into ``n`` equal-sized buckets (ntiles) by visit count."""
    return utilization.utilization_tiles(stage(spark, source, staging), n)


def patients_above_payer_average(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return patients with more visits than the average for their payer."""
    return utilization.patients_above_payer_average(stage(spark, source, staging))


def patient_retention(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Count new and returning patients per year."""
    return retention.patient_retention(stage(spark, source, staging))


def patient_turnover(
    spark: SparkSession,
    source: str,
    end_date: date = SNAPSHOT_END,
    staging: str | None = None,
) -> DataFrame:
    """Count new, retained, reactivated and churned patients per year."""
    return retention.patient_turnover(stage(spark, source, staging), end_date)


def cohort_retention(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return monthly patient retention for cohorts defined by month of first visit."""
    return retention.cohort_retention(stage(spark, source, staging))


def care_episodes(
    spark: SparkSession, source: str, max_gap_days: int = 90, staging: str | None = None
) -> DataFrame:
    """Sessionize each patient's visits into episodes of care, with revenue per episode."""
    return retention.care_episodes(stage(spark, source, staging), max_gap_days)


def intake_wait_times(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return the number of new patients seen and their first-visit wait per referral source."""
    return retention.intake_wait_times(stage(spark, source, staging))


def discharge_breakdown(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return each discharge reason's share of all patients."""
    return discharges.discharge_breakdown(stage(spark, source, staging))


def discharge_share(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return each discharge reason's share of discharged patients."""
    return discharges.discharge_share(stage(spark, source, staging))


def discharge_trends_by_payer(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Count discharge reasons, such as coverage denials, per payer and year."""
    return discharges.discharge_trends_by_payer(stage(spark, source, staging))


def daily_census(
    spark: SparkSession,
    source: str,
    start_date: date = SNAPSHOT_START,
    end_date: date = SNAPSHOT_END,
    staging: str | None = None,
) -> DataFrame:
    """Count active patients, intakes and discharges for every day and payer."""
    return discharges.daily_census(stage(spark, source, staging), start_date, end_date)


def treatment_survival(
    spark: SparkSession,
    source: str,
    end_date: date = SNAPSHOT_END,
    staging: str | None = None,
) -> DataFrame:
    """Compute time-in-care survival curves per payer, censoring patients not yet discharged."""
    return discharges.treatment_survival(stage(spark, source, staging), end_date)


def revenue_by_diagnosis(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return patient count and revenue per diagnosis code."""
    return diagnoses.revenue_by_diagnosis(stage(spark, source, staging))


def revenue_by_diagnosis_family(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return revenue per diagnosis family without double-counting visits."""
    return diagnoses.revenue_by_diagnosis_family(stage(spark, source, staging))


def diagnosis_pairs(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return co-occurring diagnosis pairs and their lift."""
    return diagnoses.diagnosis_pairs(stage(spark, source, staging))


def approx_payment_quantiles(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Return approximate payment percentiles per payer and visit type."""
    return estimates.payment_quantiles(stage(spark, source, staging))


def approx_active_patients(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Write monthly patient sketches and estimate active patients per month and trailing year."""
    sketches = estimates.monthly_patient_sketches(
        verify_and_stage(spark, source, staging)
    )
    target = target or new_workspace_path(spark, "sketches")
    return estimates.active_patients(
        write_table(sketches, target, "monthly_patient_sketches")
    )


def kpi_cube(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Write the dashboard table: KPIs by year, payer and department, with all subtotals."""
    cube = revenue.kpi_cube(verify_and_stage(spark, source, staging))
    return write_table(
        cube, target or new_workspace_path(spark, "dashboard"), "kpi_cube"
    )


def patient_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Write a wide table with one row per patient for analysts to reuse."""
    summary = utilization.patient_summary(
        verify_and_stage(spark, source, staging, DIAGNOSES)
    )
    return write_table(
        summary, target or new_workspace_path(spark, "summary"), "patient_summary"
    )
