"""Features and labels for predicting visit no-shows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.models.classifier import traits
from tallyward.models.features import age_band, with_diagnosis_features
from tallyward.operators.ordered import before_current_row
from tallyward.operators.relational import join_groups
from tallyward.reports import measures
from tallyward.sources.workspace import materialize
from tallyward.staging.layer import StagingLayer

# Smooth each patient's no-show rate with a prior of one in five visits, then bucket it in 5% steps.
PRIOR_NO_SHOWS, PRIOR_VISITS = 1, 5
NO_SHOW_RATE_BANDS = 20


def build_no_show_examples(staging: StagingLayer, cutoff: date) -> DataFrame:
    """Build one example per staged visit, using features known before the visit.

    Visits on or after ``cutoff`` are held out.
    """
    patients = with_diagnosis_features(staging.patients, staging.diagnoses)
    visits = materialize(
        staging.visits.select(
            "encounter_id", "patient_id", "visit_date", "visit_type", "no_show"
        )
    )
    patient_days = _prior_no_show_bands(visits).join(patients, "patient_id")
    features = traits(
        visit_type="visit_type",
        weekday=F.weekday("visit_date"),
        payer="insurance_type",
        referral="referral_source",
        age=age_band("visit_date"),
        record="record",
    )
    return join_groups(visits, patient_days, ["patient_id", "visit_date"]).select(
        "encounter_id",
        "no_show",
        F.concat(features, "diagnosis_traits").alias("traits"),
        (F.col("visit_date") >= cutoff).alias("held_out"),
    )


def _prior_no_show_bands(visits: DataFrame) -> DataFrame:
    """Bucket the smoothed no-show rate per patient and date, using strictly earlier dates."""
    history_window = before_current_row(
        Window.partitionBy("patient_id").orderBy("visit_date")
    )
    smoothed_no_shows = F.sum("no_shows").over(history_window) + PRIOR_NO_SHOWS
    smoothed_visits = F.sum("total_encounters").over(history_window) + PRIOR_VISITS
    return (
        visits.groupBy("patient_id", "visit_date")
        .agg(measures.total_encounters(), measures.no_shows())
        .select(
            "patient_id",
            "visit_date",
            F.floor(NO_SHOW_RATE_BANDS * smoothed_no_shows / smoothed_visits).alias(
                "record"
            ),
        )
    )
