"""Features and labels for predicting which recently seen patients will return."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.models.classifier import traits
from tallyward.models.features import log2_band
from tallyward.staging.layer import StagingLayer

HORIZON_DAYS = 180
RECENT_DAYS = 45


def build_return_examples(
    staging: StagingLayer,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    past_horizons: int = 1,
) -> DataFrame:
    """Build one example per snapshot date and patient seen in the preceding ``horizon`` days.

    The label is whether the patient returned within the next ``horizon`` days. The ``cutoff``
    snapshot is held out. Training snapshots are taken 1 to ``past_horizons`` horizons earlier, so
    their label windows end before the cutoff. More snapshots give more examples, but from older,
    less representative periods.
    """
    snapshot_dates = [
        cutoff - timedelta(days=lag * horizon) for lag in range(past_horizons + 1)
    ]
    day_offset = F.datediff("visit_date", "asked_on")
    is_past = day_offset < 0
    activity = (
        staging.visits.filter(
            F.col("visit_date").between(
                snapshot_dates[-1] - timedelta(days=horizon),
                cutoff + timedelta(days=horizon - 1),
            )
        )
        .withColumn("asked_on", F.explode(F.lit(snapshot_dates)))
        .filter(day_offset.between(-horizon, horizon - 1))
        .groupBy("patient_id", "asked_on")
        .agg(
            F.count_if(is_past).alias("visits"),
            F.count_if(is_past & (day_offset >= -RECENT_DAYS)).alias("visits_lately"),
            F.count_if(is_past & F.col("no_show")).alias("no_shows"),
            F.min(F.when(is_past, -day_offset)).alias("days_unseen"),
            F.bool_or(~is_past).alias("returned"),
        )
        .filter(F.col("visits") > 0)
    )
    features = traits(
        discharged=(F.col("discharge_date") < F.col("asked_on")).eqNullSafe(True),
        unseen=log2_band(F.col("days_unseen") / 7),
        visits=log2_band("visits"),
        visits_lately=log2_band("visits_lately"),
        missed=F.floor(3 * F.col("no_shows") / F.col("visits")),
        in_care=log2_band(F.datediff("asked_on", "intake_date") / 90),
        payer="insurance_type",
    )
    return activity.join(staging.patients, "patient_id").select(
        "patient_id",
        "returned",
        features.alias("traits"),
        (F.col("asked_on") == cutoff).alias("held_out"),
    )
