"""Patient utilization reports and high-utilizer detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.numbers import Moments, to_money, ratio, share, square
from tallyward.functions.text import build_full_name
from tallyward.operators.ordered import range_blocks, through_current_row
from tallyward.operators.relational import join_groups
from tallyward.reports import measures
from tallyward.sources.workspace import materialize
from tallyward.staging.layer import StagingLayer

# High utilizers have a visit count more than this many standard deviations above the mean.
HIGH_USE_DEVIATIONS = 1.5


def _count_visits_by_patient(staging: StagingLayer) -> DataFrame:
    return staging.visits.groupBy("patient_id").agg(measures.total_encounters())


def _count_visits_with_payer(staging: StagingLayer) -> DataFrame:
    visit_counts = _count_visits_by_patient(staging).join(
        staging.patients, "patient_id"
    )
    return visit_counts.select("patient_id", "insurance_type", "total_encounters")


def top_patients(staging: StagingLayer, n: int = 10) -> DataFrame:
    """Return the top ``n`` patients by billed visits, merging those who share a name and payer."""
    return (
        measures.aggregate_billed_visits(staging.billed_visits, "patient_id")
        .join(staging.patients, "patient_id")
        .groupBy(build_full_name().alias("patient_name"), "insurance_type")
        .agg(*measures.sum_measures("total_encounters", "total_revenue", "no_shows"))
        .withColumn("no_show_rate", measures.no_show_rate())
        .drop("no_shows")
        .orderBy(F.desc("total_encounters"), "patient_name", "insurance_type")
        .limit(n)
    )


def high_utilizers(
    staging: StagingLayer, deviations: float = HIGH_USE_DEVIATIONS
) -> DataFrame:
    """Return diagnosed patients whose visit count exceeds ``mean + deviations * stddev``.

    The statistics cover all patients with visits, diagnosed or not. Patients with the same name,
    payer and visit count are merged into one row. Diagnoses are unranked, so the first ICD code in
    sort order is reported as the primary diagnosis.
    """
    visit_counts = materialize(_count_visits_by_patient(staging))
    visits = F.col("total_encounters")
    moments = Moments(F.count("*"), F.sum(visits), F.sum(square(visits)))
    moments_subquery = visit_counts.agg(moments.to_struct()).scalar()
    clinic_moments = Moments.from_struct(F.col("clinic"))
    outliers = (
        visit_counts.withColumn("clinic", moments_subquery)
        .filter(clinic_moments.exceeded_by(visits, deviations))
        .join(staging.patients, "patient_id")
    )
    return (
        join_groups(staging.diagnoses, outliers, ["patient_id"])
        .groupBy(
            build_full_name().alias("patient_name"), "insurance_type", visits, "clinic"
        )
        .agg(F.min("icd_code").alias("primary_diagnosis"))
        .withColumn("clinic_avg", ratio(clinic_moments.total, clinic_moments.size, 1))
        .withColumn(
            "high_utilizer_threshold",
            clinic_moments.threshold(deviations).cast("decimal(20,1)"),
        )
        .drop("clinic")
        .orderBy(visits.desc(), "patient_name", "insurance_type")
    )


def high_utilizer_payer_mix(
    staging: StagingLayer, deviations: float = HIGH_USE_DEVIATIONS
) -> DataFrame:
    """Return each payer's share of the rows in ``high_utilizers``."""
    total_patients = F.sum("patient_count").over(Window.partitionBy())
    return (
        high_utilizers(staging, deviations)
        .groupBy("insurance_type")
        .agg(F.count("*").alias("patient_count"))
        .withColumn("pct_of_high_utilizers", share("patient_count", total_patients))
    )


def patients_above_payer_average(staging: StagingLayer) -> DataFrame:
    """Return patients whose visit count exceeds their payer's mean among patients with visits."""
    visit_counts = _count_visits_with_payer(staging).filter(
        F.isnotnull("insurance_type")
    )
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    mean_floor = F.call_function(
        "div", F.sum("total_encounters"), F.count("patient_id")
    )
    payer_averages = visit_counts.groupBy("insurance_type").agg(
        mean_floor.alias("mean_floor")
    )
    return (
        join_groups(visit_counts, payer_averages, ["insurance_type"])
        .filter(F.col("total_encounters") > F.col("mean_floor"))
        .drop("mean_floor")
    )


def utilization_tiles(staging: StagingLayer, n: int = 4) -> DataFrame:
    """Split each payer's patients into ``n`` tiles by descending visit count, then patient ID.

    Equivalent to SQL's ``NTILE``, but avoids sorting all of a payer's patients in a single task.
    """
    if n < 1:
        raise ValueError("There must be at least one tile")
    visit_counts, block_window = range_blocks(
        _count_visits_with_payer(staging),
        group=["insurance_type"],
        order=[F.desc("total_encounters"), "patient_id"],
    )
    tile = _ntile_for_position(F.col("position"), F.col("patients"), n)
    return block_window.running_sum(
        visit_counts, F.lit(1), "position", "patients"
    ).select("patient_id", "insurance_type", "total_encounters", tile.alias("tile"))


def _ntile_for_position(position: Column, num_rows: Column, num_tiles: int) -> Column:
    """Return the tile number for a 1-based position.

    The first ``num_rows % num_tiles`` tiles each contain one extra row.
    """
    index = position - 1
    num_large_tiles = num_rows % num_tiles
    base_size = F.call_function("div", num_rows, F.lit(num_tiles))
    large_tile_index = F.call_function("div", index, base_size + 1)
    small_tile_index = F.call_function(
        "div", index - num_large_tiles, F.nullifzero(base_size)
    )
    return (F.greatest(large_tile_index, small_tile_index) + 1).cast("int")


def robust_utilizer_threshold(
    staging: StagingLayer,
    deviations: float = HIGH_USE_DEVIATIONS,
    clip_deviations: float = 3,
) -> DataFrame:
    """Compute an outlier-resistant high-utilization threshold per payer using sigma clipping.

    Patients more than ``clip_deviations`` standard deviations above the mean are iteratively
    removed from the baseline until no outliers remain. Iteration runs on a histogram of visit
    counts, which has at most ``sqrt(2n)`` bins for ``n`` visits regardless of the patient count.
    """
    visits = F.col("total_encounters")
    frequency = F.col("count")
    cumulative_window = through_current_row(
        Window.partitionBy("insurance_type").orderBy(visits)
    )
    cumulative_moments = Moments(
        F.sum(frequency).over(cumulative_window),
        F.sum(frequency * visits).over(cumulative_window),
        F.sum(frequency * square(visits)).over(cumulative_window),
    )
    hist_bin = F.struct(
        visits.alias("visits"), frequency.alias("patients"), F.col("moments")
    )
    baseline = Moments.from_struct(F.col("clipped.moments"))
    outlier_bins = F.filter(
        "levels", lambda x: baseline.exceeded_by(x["visits"], deviations)
    )
    outlier_count = F.aggregate(
        outlier_bins["patients"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        _count_visits_with_payer(staging)
        .groupBy("insurance_type", visits)
        .count()
        .withColumn("moments", cumulative_moments.to_struct())
        .groupBy("insurance_type")
        .agg(
            F.sum(frequency).alias("patient_count"),
            F.sort_array(F.collect_list(hist_bin), asc=False).alias("levels"),
        )
        .withColumn("clipped", _sigma_clip(F.col("levels"), clip_deviations))
        .select(
            "insurance_type",
            "patient_count",
            F.col("clipped.passes").alias("rounds"),
            baseline.size.cast("long").alias("baseline_patients"),
            baseline.mean().alias("baseline_avg"),
            baseline.threshold(deviations).alias("threshold"),
            outlier_count.alias("high_utilizers"),
        )
    )


def _sigma_clip(histogram: Column, deviations: float) -> Column:
    """Return the clipped baseline's ``moments`` and the number of ``passes`` that removed outliers.

    Each pass clips the highest remaining bins, so one descending scan of the histogram covers all
    passes. The first bin a pass retains starts the next pass, using the cumulative moments of that
    bin and all lower bins. If it is retained again, the baseline has converged.
    """

    def build_state(moments: Column, passes: Column, converged: Column) -> Column:
        return F.struct(
            moments.alias("moments"), passes.alias("passes"), converged.alias("settled")
        )

    def is_outlier(hist_bin: Column, moments: Column) -> Column:
        return Moments.from_struct(moments).exceeded_by(hist_bin["visits"], deviations)

    def start_pass(hist_bin: Column, passes: Column) -> Column:
        is_clipped = is_outlier(hist_bin, hist_bin["moments"])
        return build_state(
            hist_bin["moments"], passes + is_clipped.cast("int"), ~is_clipped
        )

    def update_state(state: Column, hist_bin: Column) -> Column:
        unchanged = state["settled"] | is_outlier(hist_bin, state["moments"])
        return F.when(unchanged, state).otherwise(start_pass(hist_bin, state["passes"]))

    return F.aggregate(histogram, start_pass(histogram[0], F.lit(0)), update_state)


def patient_summary(staging: StagingLayer) -> DataFrame:
    """Return one row per patient with visits, attendance, main provider, revenue and diagnoses.

    The main provider is the one seen most often, with ties broken by lowest provider ID.
    """
    provider_sort_key = F.struct(-F.col("total_encounters"), "provider_id")
    visit_summary = (
        staging.visits_with_payments.groupBy("patient_id", "provider_id")
        .agg(
            measures.total_encounters(),
            measures.no_shows(),
            measures.total_revenue(),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
        )
        .groupBy("patient_id")
        .agg(
            F.min_by("provider_id", provider_sort_key).alias("main_provider_id"),
            *measures.sum_measures("total_encounters", "no_shows", "total_revenue"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
        )
    )
    diagnosis_counts = staging.diagnoses.groupBy("patient_id").agg(
        F.count_distinct("icd_code").alias("diagnosis_count")
    )
    return (
        staging.patients.join(visit_summary, "patient_id", "left")
        .join(diagnosis_counts, "patient_id", "left")
        .fillna(0, ["total_encounters", "no_shows", "diagnosis_count"])
        .select(
            "patient_id",
            "insurance_type",
            "total_encounters",
            "no_shows",
            "first_visit",
            "last_visit",
            "main_provider_id",
            to_money("total_revenue").alias("total_revenue"),
            "diagnosis_count",
        )
    )
