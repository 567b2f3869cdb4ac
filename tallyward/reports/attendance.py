"""No-show reports: rates, streaks, lost revenue and patient risk tiers for outreach."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.numbers import money_sum
from tallyward.functions.text import build_full_name
from tallyward.operators.ordered import entire_partition, through_current_row
from tallyward.operators.relational import first_matching_label
from tallyward.reports import measures
from tallyward.staging.layer import StagingLayer

RISK_TIERS = ("High Risk", "Medium Risk", "Low Risk")


@dataclass(frozen=True)
class RiskThreshold:
    """Thresholds for a risk tier. A patient qualifies by strictly exceeding either one."""

    no_show_rate: float
    days_since_last_visit: int


HIGH_RISK = RiskThreshold(no_show_rate=30, days_since_last_visit=500)
MEDIUM_RISK = RiskThreshold(no_show_rate=15, days_since_last_visit=300)


def attendance_by_patient(visits: DataFrame) -> DataFrame:
    """Compute ``total_encounters``, ``no_shows`` and ``last_visit`` per patient with visits."""
    return visits.groupBy("patient_id").agg(
        measures.total_encounters(),
        measures.no_shows(),
        F.max("visit_date").alias("last_visit"),
    )


def with_risk_tier(
    attendance: DataFrame,
    as_of: date | None = None,
    high: RiskThreshold = HIGH_RISK,
    medium: RiskThreshold = MEDIUM_RISK,
) -> DataFrame:
    """Add the risk tier, no-show rate and days since last visit. ``as_of`` defaults to today.

    The rate is compared as displayed, rounded to one decimal place, so 30.04% does not exceed 30.
    """

    def exceeds(threshold: RiskThreshold) -> Column:
        exceeds_rate = F.col("no_show_rate") > threshold.no_show_rate
        return exceeds_rate | (
            F.col("days_since_last_visit") > threshold.days_since_last_visit
        )

    high_label, medium_label, low_label = RISK_TIERS
    as_of_date = F.lit(as_of) if as_of else F.current_date()
    tier = first_matching_label(
        {high_label: exceeds(high), medium_label: exceeds(medium)}, otherwise=low_label
    )
    return (
        attendance.withColumn(
            "days_since_last_visit", F.datediff(as_of_date, "last_visit")
        )
        .withColumn("no_show_rate", measures.no_show_rate())
        .withColumn("risk_classification", tier)
    )


def patient_risk(
    staging: StagingLayer,
    as_of: date | None = None,
    high: RiskThreshold = HIGH_RISK,
    medium: RiskThreshold = MEDIUM_RISK,
) -> DataFrame:
    """List all patients with visits for outreach, sorted by risk tier, then oldest last visit."""
    tier_order = F.array_position(F.lit(list(RISK_TIERS)), F.col("risk_classification"))
    return (
        with_risk_tier(attendance_by_patient(staging.visits), as_of, high, medium)
        .join(staging.patients, "patient_id")
        # A global sort samples its input first. Shuffle here to avoid recomputing staged visits.
        .hint("rebalance")
        .orderBy(tier_order, F.desc("days_since_last_visit"), "patient_id")
        .select(
            build_full_name().alias("patient_name"),
            "insurance_type",
            "total_encounters",
            "days_since_last_visit",
            "no_show_rate",
            "risk_classification",
        )
    )


def no_show_by_referral(staging: StagingLayer) -> DataFrame:
    """Return the no-show percentage per referral source, highest first, regardless of billing."""
    return (
        attendance_by_patient(staging.visits)
        .join(staging.patients, "patient_id")
        .groupBy("referral_source")
        .agg(
            *measures.sum_measures("no_shows", "total_encounters"),
            F.count("*").alias("total_patients"),
        )
        .select(
            "referral_source",
            measures.no_show_rate().alias("no_show_rate"),
            "total_patients",
        )
        .orderBy(F.desc("no_show_rate"), "referral_source")
    )


def no_show_lost_revenue(staging: StagingLayer) -> DataFrame:
    """Estimate revenue lost to no-shows (expected minus actual payments) by year and department.

    The expected payment is the mean for attended visits with the same year, payer and visit type.
    """
    is_no_show = F.col("no_show")
    is_attended = ~F.col("no_show")
    peer_keys = ["year", "insurance_type", "visit_type"]
    peer_window = Window.partitionBy(peer_keys)
    mean_payment = F.try_divide(
        F.sum("kept_paid").over(peer_window).cast("double"),
        F.sum("kept").over(peer_window),
    )
    return (
        staging.billed_visits.withColumn("year", F.year("visit_date"))
        .groupBy(*peer_keys, "department")
        .agg(
            F.count_if(is_attended).alias("kept"),
            F.sum(F.when(is_attended, F.col("amount_paid"))).alias("kept_paid"),
            F.count_if(is_no_show).alias("missed"),
            F.sum(F.when(is_no_show, F.col("amount_billed"))).alias("missed_billed"),
            F.sum(F.when(is_no_show, F.col("amount_paid"))).alias("missed_paid"),
        )
        .withColumn("forgone", F.col("missed") * F.zeroifnull(mean_payment))
        .filter(F.col("missed") > 0)
        .groupBy("year", "department")
        .agg(
            F.sum("missed").alias("no_shows"),
            money_sum("missed_billed").alias("total_billed"),
            money_sum("missed_paid").alias("total_paid"),
            (F.sum("forgone") - F.sum("missed_paid")).alias("lost_revenue"),
        )
    )


def no_show_streaks(staging: StagingLayer, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive no-shows, by date and then encounter id.

    A streak ``is_open`` if the patient has no later visit. Uses gaps-and-islands: each attended
    visit starts a new group in the patient's history, and the no-shows in a group form a streak.
    """
    if min_length < 1:
        raise ValueError("A streak has at least one visit")
    streaks = staging.per_patient(staging.visits, _find_no_show_streaks)
    return streaks.filter(F.col("streak_length") >= min_length)


def _find_no_show_streaks(visits: DataFrame) -> DataFrame:
    history_window = Window.partitionBy("patient_id", "enclosing_day").orderBy(
        "visit_date", "piece"
    )
    attended_count = F.count_if(F.col("piece") > 0)
    is_latest = F.isnull("enclosing_day") & (F.col("stretch") == F.col("last_stretch"))
    return (
        _split_daily_segments(visits)
        .withColumns(
            {
                "stretch": attended_count.over(through_current_row(history_window)),
                "last_stretch": attended_count.over(entire_partition(history_window)),
            }
        )
        .filter(F.col("missed") > 0)
        .groupBy("patient_id", "enclosing_day", "stretch")
        .agg(
            F.min_by("first_missed_id", "visit_date").alias("first_encounter_id"),
            F.min("visit_date").alias("start_date"),
            F.max("visit_date").alias("end_date"),
            F.sum("missed").alias("streak_length"),
            F.bool_or(is_latest).alias("is_open"),
        )
        .drop("enclosing_day", "stretch")
    )


def _split_daily_segments(visits: DataFrame) -> DataFrame:
    """Split each patient-day into segments at attended visits; ``piece`` 0 precedes the first one.

    Only a day's first and last segments can belong to a multi-day streak. Interior segments are
    partitioned separately by ``enclosing_day``, leaving at most two rows per day in a patient's
    main window partition.
    """
    day_window = Window.partitionBy("patient_id", "visit_date").orderBy("encounter_id")
    attended_count = F.count_if(~F.col("no_show"))
    is_interior = (F.col("piece") > 0) & (F.col("piece") < F.col("last_piece"))
    return (
        visits.withColumns(
            {
                "piece": attended_count.over(through_current_row(day_window)),
                "last_piece": attended_count.over(entire_partition(day_window)),
            }
        )
        .withColumn("enclosing_day", F.when(is_interior, F.col("visit_date")))
        .groupBy("patient_id", "visit_date", "piece", "enclosing_day")
        .agg(
            F.count_if("no_show").alias("missed"),
            F.min(F.when(F.col("no_show"), F.col("encounter_id"))).alias(
                "first_missed_id"
            ),
        )
    )
