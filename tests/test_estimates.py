"""Approximate aggregates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from tallyward.reports import estimates, queries
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture(params=["clinic", "messy_clinic"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_patients_are_estimated_from_stored_sketches(spark, source, target):
    patient_ids = defaultdict(list)
    for payer, visit_date, patient_id in run_reference_sql(
        source,
        "SELECT insurance_type, visit_date, patient_id FROM {v} JOIN patients USING (patient_id)",
        v="staged_visits",
    ):
        patient_ids[payer, visit_date.year * 12 + visit_date.month].append(patient_id)

    estimated = queries.approx_active_patients(spark, source, target).collect()
    assert len(estimated) == len(patient_ids)
    for month_start, payer, visit_count, monthly_active, yearly_active in estimated:
        month = month_start.year * 12 + month_start.month
        trailing_year_ids = {
            pid
            for lag in range(12)
            for pid in patient_ids.get((payer, month - lag), [])
        }
        assert visit_count == len(patient_ids[payer, month])
        assert monthly_active == pytest.approx(
            len(set(patient_ids[payer, month])), rel=0.05, abs=2
        )
        assert yearly_active == pytest.approx(len(trailing_year_ids), rel=0.05, abs=2)

    sketches = spark.read.parquet(f"{target}/monthly_patient_sketches.parquet")
    assert_same_rows(estimates.active_patients(sketches).collect(), estimated)


def test_payment_quantiles_are_observed_values_within_rank_error(spark, source):
    groups = run_reference_sql(
        source,
        "SELECT insurance_type, visit_type, list(amount_paid) FROM {billed} GROUP BY ALL",
        billed="billed_visits",
    )
    payments = {(payer, visit_type): amounts for payer, visit_type, amounts in groups}

    estimated = queries.approx_payment_quantiles(spark, source).collect()
    assert len(estimated) == len(payments)
    for payer, visit_type, n, *quantiles in estimated:
        amounts = payments[payer, visit_type]
        assert n == len(amounts) and quantiles == sorted(quantiles)
        for q, value in zip((0.25, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in amounts
            assert sum(amount < value for amount in amounts) <= (q + 0.005) * n + 1
            assert sum(amount <= value for amount in amounts) >= (q - 0.005) * n - 1
