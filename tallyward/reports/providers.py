"""Reports on provider workload and performance.

Reports keyed by name merge providers with the same name and exclude those missing from the
providers table. Reports keyed by id cover every provider with visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.defaults import REPORT_YEAR
from tallyward.functions.numbers import percent, ratio
from tallyward.functions.text import build_full_name
from tallyward.operators.ordered import range_blocks, rank_by_value, through_current_row
from tallyward.operators.relational import join_groups
from tallyward.reports import measures
from tallyward.staging.layer import StagingLayer

TOTAL_COLUMNS = ("total_encounters", "total_revenue", "no_shows")
PRIOR_NO_SHOWS = 3


def _aggregate_totals(staging: StagingLayer, year: int, *keys: str) -> DataFrame:
    return measures.aggregate_billed_visits(staging.billed_visits_in(year), *keys)


def _aggregate_by_provider_name(staging: StagingLayer, year: int) -> DataFrame:
    """Aggregate billed visits by name and role, pre-aggregating by id to avoid join skew."""
    return (
        _aggregate_totals(staging, year, "provider_id")
        .join(staging.providers, "provider_id")
        .groupBy(build_full_name().alias("provider_name"), "role")
        .agg(*measures.sum_measures(*TOTAL_COLUMNS))
    )


def provider_scorecard(staging: StagingLayer, year: int = REPORT_YEAR) -> DataFrame:
    """Return billed visits, revenue, mean payment and no-show rate per provider.

    Rows are ordered by revenue, descending.
    """
    return (
        _aggregate_by_provider_name(staging, year)
        .withColumn("revenue_per_encounter", measures.revenue_per_encounter(2))
        .withColumn("no_show_rate", measures.no_show_rate())
        .drop("no_shows")
        .orderBy(F.desc("total_revenue"), "provider_name", "role")
    )


def provider_concentration(staging: StagingLayer, year: int = REPORT_YEAR) -> DataFrame:
    """Return each provider's share of annual revenue and the cumulative share, highest first."""
    totals, window = range_blocks(
        _aggregate_by_provider_name(staging, year).select(
            "provider_name", "role", "total_revenue"
        ),
        group=[],
        order=[F.desc("total_revenue"), "provider_name", "role"],
    )
    return window.running_sum(
        totals, F.col("total_revenue"), "so_far", "overall"
    ).select(
        "provider_name",
        "role",
        "total_revenue",
        percent("total_revenue", "overall").alias("revenue_pct"),
        percent("so_far", "overall").alias("cumulative_pct"),
    )


def provider_ranking(staging: StagingLayer, year: int = REPORT_YEAR) -> DataFrame:
    """Return each provider's rank and dense rank by billed visit count.

    Only distinct counts are ranked. ``n`` visits produce at most ``sqrt(2n)`` distinct counts,
    regardless of the number of providers.
    """
    volumes = _aggregate_by_provider_name(staging, year).select(
        "provider_name", "role", "total_encounters"
    )
    ranked = rank_by_value(
        volumes, "total_encounters", "volume_rank", "volume_dense_rank"
    )
    return ranked.withColumn("volume_rank", F.col("volume_rank").cast("int"))


def provider_visit_gaps(staging: StagingLayer, year: int = REPORT_YEAR) -> DataFrame:
    """Return the mean days between each provider's consecutive visits in a year, shortest first.

    Gaps between consecutive dates sum to the maximum date minus the minimum, so the visits do
    not need to be sorted.
    """
    return (
        staging.visits_in(year)
        .groupBy("provider_id")
        .agg(
            F.datediff(F.max("visit_date"), F.min("visit_date")).alias("days"),
            (F.count("*") - 1).alias("gaps"),
        )
        .filter(F.col("gaps") > 0)
        .join(staging.providers, "provider_id")
        .groupBy(build_full_name().alias("provider_name"))
        .agg(ratio(F.sum("days"), F.sum("gaps"), 1).alias("avg_days_between_visits"))
        .orderBy("avg_days_between_visits", "provider_name")
    )


def provider_case_mix(staging: StagingLayer, year: int = REPORT_YEAR) -> DataFrame:
    """Compare each provider's revenue and no-shows with the values expected for their case mix.

    Expected values use the clinic-wide mean for each visit's billed payer and visit type.
    """
    segment_cols = ["insurance_type", "visit_type"]
    case_mix = _aggregate_totals(staging, year, "provider_id", *segment_cols)
    visit_count = F.sum("total_encounters")
    baselines = case_mix.groupBy(segment_cols).agg(
        (F.sum("total_revenue").cast("double") / visit_count).alias("usual_payment"),
        (F.sum("no_shows") / visit_count).alias("usual_no_shows"),
    )
    return (
        join_groups(case_mix, baselines, segment_cols)
        .groupBy("provider_id")
        .agg(
            *measures.sum_measures("total_encounters", "total_revenue"),
            F.sum(F.col("total_encounters") * F.col("usual_payment")).alias(
                "expected_revenue"
            ),
            *measures.sum_measures("no_shows"),
            F.sum(F.col("total_encounters") * F.col("usual_no_shows")).alias(
                "expected_no_shows"
            ),
        )
    )


def provider_watchlist(
    staging: StagingLayer, year: int = REPORT_YEAR, min_score: float = 2
) -> DataFrame:
    """Return providers with both more no-shows and less revenue than their case mix predicts.

    The ratio of observed to expected no-shows is shrunk towards 1 by adding ``PRIOR_NO_SHOWS`` to
    both. ``no_show_score`` is the number of standard deviations by which the smoothed ratio
    exceeds 1. A score above 2 requires at least seven no-shows, however few were expected.
    """
    no_shows = F.col("no_shows")
    score = (no_shows - F.col("expected_no_shows")) / F.sqrt(no_shows + PRIOR_NO_SHOWS)
    shortfall = F.col("expected_revenue") - F.col("total_revenue")
    return (
        provider_case_mix(staging, year)
        .filter((score > min_score) & (F.round(shortfall, 2) > 0))
        .join(staging.providers, "provider_id", "left")
        .select(
            "provider_id",
            build_full_name().alias("provider_name"),
            "total_encounters",
            measures.no_show_rate().alias("no_show_rate"),
            score.alias("no_show_score"),
            shortfall.alias("revenue_shortfall"),
        )
        .orderBy(F.desc("revenue_shortfall"), "provider_id")
    )


def provider_rolling_caseload(staging: StagingLayer, days: int = 90) -> DataFrame:
    """Count distinct patients in the trailing ``days`` days per provider and visit date.

    A patient enters the caseload on a first visit or after a gap of at least ``days``, and exits
    ``days`` after the last visit before the next such gap. The caseload is the running sum of these
    events. Both windows have at most one row per calendar day, regardless of provider volume.
    """
    if days < 1:
        raise ValueError("The caseload must cover at least one day")
    day = F.unix_date("visit_date")
    patient_window = Window.partitionBy("provider_id", "patient_id").orderBy(
        "visit_date"
    )
    has_recent_visit = day - F.lag(day).over(patient_window) < days
    has_follow_up = F.lead(day).over(patient_window) - day < days

    def make_event(event_day: Column, visits: int, delta: Column) -> Column:
        return F.struct(
            event_day.alias("day"), F.lit(visits).alias("visits"), delta.alias("change")
        )

    events = (
        staging.visits.select(
            "provider_id",
            "visit_date",
            F.when(has_recent_visit, 0).otherwise(1).alias("joins"),
            F.when(has_follow_up, 0).otherwise(-1).alias("leaves"),
        )
        .select(
            "provider_id",
            F.inline(
                F.array(
                    make_event(day, 1, F.col("joins")),
                    make_event(day + days, 0, F.col("leaves")),
                )
            ),
        )
        .filter((F.col("visits") > 0) | (F.col("change") != 0))
    )
    running_window = through_current_row(
        Window.partitionBy("provider_id").orderBy("day")
    )
    return (
        events.groupBy("provider_id", "day")
        .agg(F.sum("visits").alias("day_encounters"), F.sum("change").alias("change"))
        .withColumn("caseload", F.sum("change").over(running_window))
        .filter(F.col("day_encounters") > 0)
        .withColumn("visit_date", F.date_from_unix_date("day"))
        .select("provider_id", "visit_date", "day_encounters", "caseload")
    )
