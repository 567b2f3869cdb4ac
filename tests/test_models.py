"""Models are accurate on held-out data and free of target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.defaults import MODEL_CUTOFF
from tallyward.models import classifier, forecast, payment, queries
from tallyward.models.denial import build_patient_features
from tallyward.models.no_show import build_no_show_examples
from tallyward.models.patient_return import build_return_examples
from tallyward.sources.raw import RawLayer
from tallyward.staging.layer import StagingLayer, stage
from tests.support import (
    assert_same_rows,
    bill,
    patient,
    collect_rows,
    run_reference_sql,
    visit,
)

AFTER_CUTOFF_FILTER = f"visit_date >= '{MODEL_CUTOFF}'"


def area_under_roc(predictions: list) -> float:
    positives = np.array([prob for _, label, prob in predictions if label])[:, None]
    negatives = np.array([prob for _, label, prob in predictions if not label])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def stage_with_transforms(spark, source: str, **transforms) -> StagingLayer:
    """Build a staging layer after applying each transform to the raw table of the same name."""
    tables = RawLayer.read(spark, source).tables()
    tables.update(
        {name: transform(tables[name]) for name, transform in transforms.items()}
    )
    return StagingLayer(RawLayer.of(**tables))


@pytest.mark.parametrize(
    "job, cases, least_area, calibration",
    [
        (
            queries.no_show_model,
            "SELECT encounter_id, missed FROM {v} WHERE year >= 2024",
            0.6,
            0.05,
        ),
        (
            queries.patient_return_model,
            """SELECT patient_id, bool_or(visit_date - DATE '2024-01-01' BETWEEN 0 AND 179) FROM {v}
            GROUP BY ALL HAVING bool_or(DATE '2024-01-01' - visit_date BETWEEN 1 AND 180)""",
            0.75,
            0.1,
        ),
        (
            queries.denial_risk_model,
            """SELECT patient_id, discharge_reason = 'Coverage Denied' FROM patients
            WHERE discharge_date >= '2023-07-01' AND discharge_reason IS NOT NULL""",
            0.62,
            0.1,
        ),
    ],
    ids=["no-show", "return", "denial"],
)
def test_classifiers_meet_auc_and_calibration_thresholds_on_held_out_data(
    spark, clinic, messy_clinic, target, job, cases, least_area, calibration
):
    for source in (messy_clinic, clinic):
        predictions = job(spark, source, target).collect()
        expected = run_reference_sql(source, cases, v="staged_visits")
        assert_same_rows([row[:2] for row in predictions], expected)
        assert all(0 <= row.probability <= 1 for row in predictions)

    assert area_under_roc(predictions) >= least_area
    assert abs(np.mean([label - prob for _, label, prob in predictions])) <= calibration
    metrics = spark.read.parquet(f"{target}/quality.parquet").first()
    assert metrics.cases == len(predictions)
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(predictions), abs=0.001
    )


def test_saved_model_scores_active_patients(spark, small_clinic, target):
    held_out_scores = collect_rows(
        queries.denial_risk_model(spark, small_clinic, target).drop("denied")
    )
    patients = build_patient_features(stage(spark, small_clinic)).select(
        "patient_id", "traits"
    )
    all_scores = classifier.score(classifier.load(spark, target), patients).collect()
    assert len(all_scores) == patients.count() and set(held_out_scores) < set(
        map(tuple, all_scores)
    )


def test_no_show_features_ignore_same_day_and_future_statuses(spark, messy_clinic):
    def collect_features(staging: StagingLayer) -> list:
        past_visits = staging.visits.filter("visit_date <= '2023-01-01'")
        examples = build_no_show_examples(staging, MODEL_CUTOFF).join(
            past_visits, "encounter_id", "left_semi"
        )
        return collect_rows(examples, "encounter_id", "traits")

    status = F.expr("if(visit_date >= '2023-01-01', 'Attended', show_status)")
    modified_staging = stage_with_transforms(
        spark,
        messy_clinic,
        encounters=lambda df: df.withColumn("show_status", status),
        patients=lambda df: df.withColumn("discharge_date", F.lit(date(2020, 1, 1))),
    )
    assert not modified_staging.visits.filter("visit_date = '2023-01-01'").isEmpty()
    assert_same_rows(
        collect_features(modified_staging), collect_features(stage(spark, messy_clinic))
    )


def test_return_examples_do_not_leak_data_on_or_after_cutoff(spark, clinic):
    def collect_masked_examples(staging: StagingLayer) -> list:
        examples = build_return_examples(staging, MODEL_CUTOFF)
        return examples.withColumn(
            "returned", F.col("returned") & ~F.col("held_out")
        ).collect()

    past_discharge = F.when(
        F.col("discharge_date") < MODEL_CUTOFF, F.col("discharge_date")
    )
    cutoff_snapshot = stage_with_transforms(
        spark,
        clinic,
        encounters=lambda df: df.filter(f"NOT {AFTER_CUTOFF_FILTER}"),
        patients=lambda df: df.withColumns(
            {"discharge_date": past_discharge, "discharge_reason": F.lit("")}
        ),
    )
    assert_same_rows(
        collect_masked_examples(cutoff_snapshot),
        collect_masked_examples(stage(spark, clinic)),
    )


def test_predictions_and_forecasts_do_not_depend_on_future_payments(
    spark, small_clinic, tmp_path
):
    def collect_predictions(staging: StagingLayer) -> tuple[list, list]:
        payments = payment.train_and_test(staging, MODEL_CUTOFF, str(tmp_path)).drop(
            "amount_paid"
        )
        forecasts = forecast.revenue_forecast(staging, MODEL_CUTOFF).drop(
            "actual_revenue"
        )
        return payments.collect(), forecasts.collect()

    def reduce_future_payments(bills):
        reduction = F.when(
            F.expr(f"{AFTER_CUTOFF_FILTER} AND amount_paid <= amount_billed"), 50
        ).otherwise(0)
        joined = bills.join(
            RawLayer.read(spark, small_clinic).encounters, "encounter_id", "left"
        )
        return joined.withColumn("amount_paid", F.col("amount_paid") - reduction)

    modified = collect_predictions(
        stage_with_transforms(spark, small_clinic, billing=reduce_future_payments)
    )
    for actual, expected in zip(
        modified, collect_predictions(stage(spark, small_clinic))
    ):
        assert_same_rows(actual, expected)


def test_payment_model_beats_mean_baseline(spark, clinic, messy_clinic, target):
    for source in (messy_clinic, clinic):
        predictions = queries.expected_payment_model(spark, source, target).collect()
        held_out_sql = "SELECT billing_id, amount_paid FROM {billed} WHERE NOT missed AND year >= 2024"
        held_out = run_reference_sql(source, held_out_sql, billed="billed_visits")
        assert_same_rows([row[:2] for row in predictions], held_out)
        assert np.isfinite([row.expected_paid for row in predictions]).all()

    training_mean_sql = (
        "SELECT avg(amount_paid) FROM {billed} WHERE NOT missed AND year < 2024"
    )
    ((mean,),) = run_reference_sql(clinic, training_mean_sql, billed="billed_visits")
    _, actual, predicted = np.array(predictions, dtype=float).T
    metrics = (len(actual), abs(actual - predicted).mean(), abs(actual - mean).mean())
    assert metrics[1] <= 0.7 * metrics[2]
    assert spark.read.parquet(f"{target}/quality.parquet").first() == pytest.approx(
        metrics
    )


def test_forecast_beats_prior_year_monthly_mean(spark, clinic, messy_clinic):
    baseline_sql = """
        SELECT provider_id, make_date(2024, m, 1),
            coalesce(sum(amount_paid) FILTER (year = 2024 AND month(visit_date) = m), 0),
            sum(amount_paid) FILTER (year = 2023) / 12
        FROM (SELECT *, unnest(range(1, 7)) AS m FROM {billed})
        GROUP BY provider_id, m HAVING bool_or(year = 2023) ORDER BY ALL"""
    for source in (messy_clinic, clinic):
        forecasts = sorted(queries.revenue_forecast(spark, source).collect())
        baseline = run_reference_sql(source, baseline_sql, billed="billed_visits")
        assert [row[:3] for row in forecasts] == [row[:3] for row in baseline]
        assert all(0 <= row.forecast_revenue < float("inf") for row in forecasts)

    def sum_squared_errors(rows: list) -> float:
        return sum((float(actual) - predicted) ** 2 for *_, actual, predicted in rows)

    assert sum_squared_errors(forecasts) < sum_squared_errors(baseline)


def test_constant_revenue_gives_constant_forecast(spark, make_clinic):
    source = make_clinic(
        patients=[patient(1)],
        encounters=[visit(month, 1, date(2023, month, 15)) for month in range(1, 13)],
        billing=[bill(month, month, 80) for month in range(1, 13)],
    )
    assert (
        collect_rows(queries.revenue_forecast(spark, source), "forecast_revenue")
        == [(80.0,)] * 6
    )


def test_segments_are_compact_and_match_profile_counts(spark, clinic, target):
    patients = queries.patient_segments(spark, clinic, target).collect()
    features_sql = """SELECT patient_id, count(*), avg(missed::INT), DATE '2024-07-01' - max(visit_date)
        FROM {visits} GROUP BY ALL"""
    expected = run_reference_sql(clinic, features_sql, visits="staged_visits")
    assert_same_rows([row[:4] for row in patients], expected)

    points = np.array([row[1:4] for row in patients], dtype=float)
    points /= points.std(axis=0)
    labels = np.array([row.segment for row in patients])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * total_sum_of_squares
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9

    profiles = spark.read.parquet(f"{target}/segment_profiles.parquet")
    segment_sizes = dict(enumerate(np.bincount(labels)))
    assert dict(collect_rows(profiles, "segment", "patient_count")) == segment_sizes


@pytest.mark.parametrize("days, segments", [("111", [0, 0, 0]), ("1212", [1, 0, 1, 0])])
def test_identical_patients_share_segment_with_few_distinct_points(
    spark, make_clinic, days, segments
):
    source = make_clinic(
        patients=[patient(key) for key in range(len(days))],
        encounters=[visit(key, key, f"2024-01-0{day}") for key, day in enumerate(days)],
    )
    result = queries.patient_segments(spark, source).orderBy("patient_id")
    assert [row.segment for row in result.collect()] == segments
