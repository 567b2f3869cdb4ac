"""Entry points that train and evaluate each model on a directory of raw tables.

Results are written under ``target``, which defaults to a new path in the shared workspace.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import AS_OF, MODEL_CUTOFF
from tallyward.models import classifier, forecast, payment, segments
from tallyward.models.denial import DENIAL_CUTOFF, DENIAL_REASON, build_denial_examples
from tallyward.models.no_show import build_no_show_examples
from tallyward.models.patient_return import build_return_examples
from tallyward.sources.tables import write_table
from tallyward.sources.workspace import new_workspace_path
from tallyward.staging.layer import verify_and_stage


def no_show_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = MODEL_CUTOFF,
    staging: str | None = None,
) -> DataFrame:
    """Predict each visit's no-show probability so that staff can target reminders."""
    examples = build_no_show_examples(verify_and_stage(spark, source, staging), cutoff)
    return classifier.train_and_test(
        examples, "no_show", target or new_workspace_path(spark, "no-show")
    )


def patient_return_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = MODEL_CUTOFF,
    past_horizons: int = 1,
    staging: str | None = None,
) -> DataFrame:
    """Predict the probability that each recently seen patient returns within 180 days."""
    layer = verify_and_stage(spark, source, staging)
    examples = build_return_examples(layer, cutoff, past_horizons=past_horizons)
    return classifier.train_and_test(
        examples, "returned", target or new_workspace_path(spark, "return")
    )


def denial_risk_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = DENIAL_CUTOFF,
    reason: str = DENIAL_REASON,
    staging: str | None = None,
) -> DataFrame:
    """Predict each patient's risk of discharge for denied coverage, to prioritise chart review."""
    examples = build_denial_examples(
        verify_and_stage(spark, source, staging), cutoff, reason
    )
    return classifier.train_and_test(
        examples, "denied", target or new_workspace_path(spark, "denial")
    )


def expected_payment_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = MODEL_CUTOFF,
    staging: str | None = None,
) -> DataFrame:
    """Predict the expected payment for each bill to help detect underpayments."""
    target = target or new_workspace_path(spark, "payment")
    return payment.train_and_test(
        verify_and_stage(spark, source, staging), cutoff, target
    )


def revenue_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = MODEL_CUTOFF,
    months: int = 6,
    history_months: int = forecast.HISTORY_MONTHS,
    staging: str | None = None,
) -> DataFrame:
    """Forecast each provider's monthly revenue and return it alongside actual revenue."""
    layer = verify_and_stage(spark, source, staging)
    forecasts = forecast.revenue_forecast(layer, cutoff, months, history_months)
    target = target or new_workspace_path(spark, "forecast")
    saved_forecasts = write_table(forecasts, target, "predictions")
    write_table(forecast.quality(saved_forecasts), target, "quality")
    return saved_forecasts.drop("baseline_revenue")


def patient_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    staging: str | None = None,
) -> DataFrame:
    """Cluster patients into five segments as an alternative to the fixed risk tiers."""
    target = target or new_workspace_path(spark, "segments")
    assignments = segments.patient_segments(
        verify_and_stage(spark, source, staging), as_of
    )
    saved_assignments = write_table(assignments, target, "patient_segments")
    write_table(
        segments.segment_profiles(saved_assignments), target, "segment_profiles"
    )
    return saved_assignments
