"""Reports on patient intake and retention. No-shows count as activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.defaults import SNAPSHOT_END
from tallyward.functions.dates import month_start, months_between
from tallyward.functions.numbers import share
from tallyward.operators.ordered import entire_partition, through_current_row
from tallyward.operators.relational import first_matching_label
from tallyward.reports import measures
from tallyward.staging.layer import StagingLayer


def _get_active_periods(visits: DataFrame, period: Column) -> DataFrame:
    """Return one row per patient and ``period`` with a visit, plus their ``first_period``."""
    return (
        visits.select("patient_id", period.alias("period"))
        .distinct()
        .withColumn(
            "first_period", F.min("period").over(Window.partitionBy("patient_id"))
        )
    )


def patient_retention(staging: StagingLayer) -> DataFrame:
    """Count new and returning patients per year. Returning means seen in any earlier year."""
    is_returning = F.col("period") > F.col("first_period")
    return (
        _get_active_periods(staging.visits, F.year("visit_date"))
        .groupBy(F.col("period").alias("year"))
        .agg(
            F.count_if(~is_returning).alias("new_patients"),
            F.count_if(is_returning).alias("returning_patients"),
            share(F.count_if(is_returning), F.count("*")).alias("retention_rate"),
        )
        .orderBy("year")
    )


def patient_turnover(staging: StagingLayer, end_date: date = SNAPSHOT_END) -> DataFrame:
    """Count new, retained, reactivated and churned (``lost``) patients per year.

    ``pct_kept`` is the percentage of the previous year's patients who were retained. Unlike the
    rate in ``patient_retention``, it does not rise just because there are fewer new patients.

    Visits after ``end_date`` are excluded. If that truncates a year, it is flagged
    ``is_partial_year``: its active counts are incomplete, and its churned patients may yet return.
    """
    year = F.col("period")
    patient_window = Window.partitionBy("patient_id").orderBy("period")
    gap = year - F.lag(year).over(patient_window)
    active_status = first_matching_label(
        {"new": gap.isNull(), "retained": gap == 1}, otherwise="reactivated"
    )
    churn_status = F.when(
        ~F.lead(year).over(patient_window).eqNullSafe(year + 1), "lost"
    )
    counts = {
        status: F.count_if(F.col("move") == status)
        for status in ("new", "retained", "reactivated", "lost")
    }
    visits_to_date = staging.visits.filter(F.col("visit_date") <= end_date)
    return (
        _get_active_periods(visits_to_date, F.year("visit_date"))
        .withColumn("moves", F.array(active_status, churn_status))
        .select(year, F.posexplode("moves").alias("years_later", "move"))
        .groupBy((year + F.col("years_later")).alias("year"))
        .agg(
            *(count.alias(f"{status}_patients") for status, count in counts.items()),
            share(counts["retained"], counts["retained"] + counts["lost"]).alias(
                "pct_kept"
            ),
        )
        # Do not report churn for years beyond the end of the data.
        .filter(F.col("year") <= end_date.year)
        .withColumn(
            "is_partial_year", F.make_date("year", F.lit(12), F.lit(31)) > end_date
        )
        .orderBy("year")
    )


def cohort_retention(staging: StagingLayer) -> DataFrame:
    """Return monthly patient retention for cohorts defined by month of first visit."""
    # Every patient is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return (
        _get_active_periods(staging.visits, month_start("visit_date"))
        .groupBy(
            F.col("first_period").alias("cohort_month"),
            months_between("first_period", "period").alias("months_since"),
        )
        .agg(F.count("*").alias("active_patients"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_rate", share("active_patients", "cohort_size"))
    )


def care_episodes(staging: StagingLayer, max_gap_days: int = 90) -> DataFrame:
    """Sessionize each patient's visits into episodes, splitting on gaps over ``max_gap_days``.

    Visits are pre-aggregated by day, so each window partition has at most one row per date.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("visit_date")
    gap = F.datediff("visit_date", F.lag("visit_date").over(patient_window))
    episode_no = F.count_if("after_break").over(through_current_row(patient_window)) + 1
    return (
        staging.visits_with_payments.groupBy("patient_id", "visit_date")
        .agg(measures.total_encounters(), measures.no_shows(), measures.total_revenue())
        .withColumn("after_break", gap > max_gap_days)
        .withColumn("episode_no", episode_no.cast("int"))
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("visit_date").alias("start_date"),
            F.max("visit_date").alias("end_date"),
            *measures.sum_measures("total_encounters", "no_shows", "total_revenue"),
        )
    )


def intake_wait_times(staging: StagingLayer) -> DataFrame:
    """Return patients seen and days to first visit per referral source and intake year.

    Percentiles are exact, computed from a histogram with one row per distinct wait time.
    """
    group_cols = ["referral_source", "intake_year"]
    wait_window = Window.partitionBy(group_cols).orderBy("wait")
    first_visits = staging.visits.groupBy("patient_id").agg(
        F.min("visit_date").alias("first_visit")
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = (
            F.col("seen_so_far") * 100 >= F.col("seen_in_all") * percent
        )
        return F.min(F.when(reaches_percentile, F.col("wait")))

    return (
        staging.patients.filter(F.isnotnull("intake_date"))
        .join(first_visits, "patient_id", "left")
        .withColumn("intake_year", F.year("intake_date"))
        .groupBy(*group_cols, F.datediff("first_visit", "intake_date").alias("wait"))
        .agg(F.count("*").alias("patients"), F.count("first_visit").alias("seen"))
        .withColumn("seen_so_far", F.sum("seen").over(through_current_row(wait_window)))
        .withColumn("seen_in_all", F.sum("seen").over(entire_partition(wait_window)))
        .groupBy(group_cols)
        .agg(
            F.sum("patients").alias("patient_count"),
            F.sum("seen").alias("seen_patients"),
            compute_percentile(50).alias("median_wait_days"),
            compute_percentile(90).alias("p90_wait_days"),
        )
    )
