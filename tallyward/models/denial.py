"""Features and labels for predicting which patients' care will end in a coverage denial."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.models.classifier import traits
from tallyward.models.features import with_diagnosis_features
from tallyward.staging.layer import StagingLayer

DENIAL_REASON = "Coverage Denied"

# Discharges are rarer than visits, so the holdout period covers a full year.
DENIAL_CUTOFF = date(2023, 7, 1)


def build_patient_features(staging: StagingLayer) -> DataFrame:
    """Return all patients with ``traits`` ready for scoring. Features exclude discharge data."""
    features = F.concat(
        traits(payer="insurance_type", referral="referral_source"), "diagnosis_traits"
    )
    patients = with_diagnosis_features(staging.patients, staging.diagnoses)
    return patients.withColumn("traits", features).drop("diagnosis_traits")


def build_denial_examples(
    staging: StagingLayer, cutoff: date, reason: str = DENIAL_REASON
) -> DataFrame:
    """Label patients with a discharge date and reason. Hold out discharges from ``cutoff`` on."""
    return (
        build_patient_features(staging)
        .dropna(subset=["discharge_date", "discharge_reason"])
        .select(
            "patient_id",
            (F.col("discharge_reason") == reason).alias("denied"),
            "traits",
            (F.col("discharge_date") >= cutoff).alias("held_out"),
        )
    )
