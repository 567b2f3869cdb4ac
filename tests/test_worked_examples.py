"""Tests against hand-calculated results, independent of both the jobs and their reference SQL."""

from datetime import date, timedelta

import pytest

from tallyward import catalog
from tests.support import (
    assert_same_rows,
    bill,
    patient,
    provider,
    collect_rows,
    visit,
    write_clinic_tables,
)

JOBS = catalog.get_all_jobs()
A, B = "Plan A", "Plan B"


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    """Write the example clinic dataset and return its path.

    Visits 1 to 5 and 10 pass staging. Bills 1, 2, 3, 4 and 6 have paid amounts of
    80, 10, 60, 30 and 25, respectively.
    """

    def make_patient(
        patient_id, city, intake, discharge=None, reason=None, **overrides
    ):
        stay = {
            "intake_date": intake,
            "discharge_date": discharge,
            "discharge_reason": reason,
        }
        return patient(
            patient_id,
            **{"city": city, "referral_source": "Court", **stay, **overrides}
        )

    def make_east_visit(*args, **overrides):
        return visit(*args, department="East", **overrides)

    def make_bill(*args, payment_status="Settled", **overrides):
        return bill(
            *args, amount_billed=100, payment_status=payment_status, **overrides
        )

    null_fields = {"insurance_type": None, "referral_source": None}
    icd_codes = [(1, "F10.1"), (1, "F10.1"), (1, "F32.0"), (2, "F10.9"), (2, None)]
    return write_clinic_tables(
        tmp_path_factory.mktemp("example"),
        patients=[
            make_patient(1, " avon", "2022-12-01", "2023-01-31", "Goals Met"),
            make_patient(2, "AVON ", "2023-01-01"),
            make_patient(
                3, None, "2023-01-01", "2023-01-01", "Coverage Denied", **null_fields
            ),
            make_patient(4, "Bree", "2023-01-31", "2023-01-30", "Goals Met"),
        ],
        providers=[
            provider(1, hire_date="2022-12-31"),
            provider(2, hire_date="2023-01-02"),
        ],
        diagnoses=[
            {"patient_id": patient_id, "icd_code": code}
            for patient_id, code in icd_codes
        ],
        encounters=[
            make_east_visit(1, 1, "2022-12-31"),
            make_east_visit(2, 1, "2023-01-31", show_status="No Show"),
            visit(3, 1, "2023-02-01", provider_id=2),
            make_east_visit(4, 2, "2023-01-01", provider_id=2, show_status=None),
            make_east_visit(5, 3, "2023-01-11", provider_id=9, show_status="No Show "),
            make_east_visit(6, 1, "2023-01-31"),
            make_east_visit(7, 2, "2023-01-05", provider_id=None),
            make_east_visit(8, 4, "2023-01-30"),
            visit(9, 404, None),
            make_east_visit(10, 2, "2023-03-01"),
        ],
        billing=[
            make_bill(1, 1, 80),
            make_bill(2, 2, 10),
            make_bill(3, 3, 60),
            make_bill(4, 4, 30),
            make_bill(5, 4, "100.01", insurance_type=B),
            make_bill(6, 5, 25, insurance_type=None, payment_status=None),
            make_bill(7, 6, 5),
            make_bill(8, 404, 7),
            make_bill(9, 1, None, payment_status="Pending"),
        ],
    )


EXPECTED = {
    "visit_validity_exceptions": [
        (3, "after_discharge", 1, 2, "2023-02-01", 1),
        (4, "before_hire", 2, 2, "2023-01-01", 1),
        (5, "after_discharge", 3, 9, "2023-01-11", 10),
        (5, "unknown_provider", 3, 9, "2023-01-11", None),
    ],
    "billing_exceptions": [
        (1, "multiple_bills", 2, "80.00"),
        (2, "paid_no_show", 1, "10.00"),
        (4, "multiple_bills", 2, "130.01"),
        (4, "payer_mismatch", 2, "130.01"),
        (10, "unbilled", 0, "0.00"),
    ],
    "quality_trend_by_month": [
        ("2022-12-01", "East", 1, 0, 0, 0, 0, 0),
        ("2023-01-01", "East", 6, 1, 1, 1, 1, 4),
        ("2023-02-01", None, 1, 0, 0, 0, 0, 0),
        ("2023-03-01", "East", 1, 0, 0, 0, 0, 0),
        (None, None, 1, 0, 0, 0, 0, 0),
    ],
    "staging_reconciliation": [
        ("encounters", "staged", 6, None),
        ("encounters", "duplicate_encounter", 1, None),
        ("encounters", "missing_provider", 1, None),
        ("encounters", "visit_before_intake", 1, None),
        ("encounters", "unknown_patient", 1, None),
        ("billing", "reported", 5, "205.00"),
        ("billing", "overpaid_bill", 1, "100.01"),
        ("billing", "visit_not_staged", 1, "5.00"),
        ("billing", "orphaned_bill", 1, "7.00"),
        ("billing", "missing_amount", 1, None),
    ],
    "payer_yearly_change": [
        (2022, A, "80.00", "80.00", None, None),
        (2023, A, "100.00", "33.33", "20.00", "25.0"),
        (2023, None, "25.00", "25.00", None, None),
    ],
    "provider_case_mix": [
        (1, 1, "10.00", 100 / 3, 1, 1 / 3),
        (2, 2, "90.00", 200 / 3, 0, 2 / 3),
        (9, 1, "25.00", 25.0, 0, 0.0),
    ],
    "no_show_lost_revenue": [(2023, "East", 1, "100.00", "10.00", (60 + 30) / 2 - 10)],
    "no_show_by_referral": [("Court", "20.0", 2), (None, "0.0", 1)],
    "revenue_by_city": [("AVON", 2, "180.00", "45.0"), (None, 1, "25.00", "25.0")],
    "patients_above_payer_average": [(1, A, 3)],
    "cohort_retention": [
        *(("2022-12-01", months, 1, 1, "100.0") for months in (0, 1, 2)),
        ("2023-01-01", 0, 2, 2, "100.0"),
        ("2023-01-01", 2, 1, 2, "50.0"),
    ],
    "intake_wait_times": [
        ("Court", 2022, 1, 1, 30, 30),
        ("Court", 2023, 2, 1, 0, 0),
        (None, 2023, 1, 1, 10, 10),
    ],
    "discharge_trends_by_payer": [
        (2023, A, "Goals Met", 2, "100.0", "61.0"),
        (2023, None, "Coverage Denied", 1, "100.0", "0.0"),
    ],
    "treatment_survival": [(A, 61, 2, 1, 0.5), (None, 0, 1, 1, 0.0)],
    "patient_summary": [
        (1, A, 3, 1, "2022-12-31", "2023-02-01", 1, "150.00", 2),
        (2, A, 2, 0, "2023-01-01", "2023-03-01", 1, "30.00", 1),
        (3, None, 1, 0, "2023-01-11", "2023-01-11", 9, "25.00", 0),
        (4, A, 0, 0, None, None, None, "0.00", 0),
    ],
    "revenue_by_diagnosis_family": [
        ("F1", 2, 2.5, 105.0, 42.0),
        ("F3", 1, 1.5, 75.0, 50.0),
        (None, 1, 1.0, 25.0, 25.0),
    ],
    "claim_outcomes_by_payer": [
        (2022, A, "Settled", 1, "100.00", "80.00", "50.0"),
        (2022, A, "Pending", 1, "100.00", "0.00", "50.0"),
        (2023, A, "Settled", 3, "300.00", "100.00", "100.0"),
        (2023, B, "Settled", 1, "100.00", "100.01", "100.0"),
        (2023, None, None, 1, "100.00", "25.00", "100.0"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_expected_rows(spark, example, name):
    assert_same_rows(collect_rows(JOBS[name](spark, example)), EXPECTED[name])


def test_census_counts_patient_on_discharge_date_but_not_after(spark, example):
    census_df = JOBS["daily_census"](
        spark, example, date(2023, 1, 31), date(2023, 2, 1)
    )
    null_payer_rows = [(day, None, 0, 0, 0) for day in ("2023-01-31", "2023-02-01")]
    expected = [
        ("2023-01-31", A, 2, 0, 1),
        ("2023-02-01", A, 1, 0, 0),
        *null_payer_rows,
    ]
    assert_same_rows(collect_rows(census_df), expected)


def test_cube_distinguishes_null_department_from_subtotal(spark, example):
    assert_same_rows(
        collect_rows(JOBS["kpi_cube"](spark, example).filter("rollup_level >= 6")),
        [
            (6, None, None, "East", 4, 3, "400.00", "145.00", "36.3", "25.0"),
            (6, None, None, None, 1, 1, "100.00", "60.00", "60.0", "0.0"),
            (7, None, None, None, 5, 3, "500.00", "205.00", "41.0", "20.0"),
        ],
    )


def day(offset: int) -> date:
    return date(2023, 1, 1) + timedelta(days=offset)


def test_tied_providers_share_rank_and_accumulate_in_name_order(spark, make_clinic):
    provider_ids = [1, 1, 2, 2, 3, 404]
    source = make_clinic(
        patients=[patient(1)],
        providers=[provider(1), provider(2, first_name=None), provider(3)],
        encounters=[
            visit(i, 1, day(i), provider_id=provider_id)
            for i, provider_id in enumerate(provider_ids)
        ],
        billing=[bill(i, i, 10) for i in range(len(provider_ids))],
    )
    assert_same_rows(
        collect_rows(JOBS["provider_ranking"](spark, source).drop("role")),
        [(None, 2, 1, 1), ("Doc No001", 2, 1, 1), ("Doc No003", 1, 3, 2)],
    )
    assert_same_rows(
        collect_rows(
            JOBS["provider_concentration"](spark, source).drop("role", "total_revenue")
        ),
        [
            (None, "40.0", "40.0"),
            ("Doc No001", "40.0", "80.0"),
            ("Doc No003", "20.0", "100.0"),
        ],
    )


def test_watchlist_flags_high_no_show_rate_but_ignores_small_samples(
    spark, make_clinic
):
    # Provider ID -> (total visits, no-shows). The overall no-show rate is 200 / 1,000.
    caseloads = {1: (100, 40), 2: (1, 1), 3: (5, 5), 4: (894, 154)}
    visits = [
        (provider_id, n < no_shows)
        for provider_id, (total, no_shows) in caseloads.items()
        for n in range(total)
    ]
    source = make_clinic(
        patients=[patient(i) for i in range(len(visits))],
        providers=[provider(1)],
        encounters=[
            visit(
                i,
                i,
                day(0),
                provider_id=provider_id,
                show_status="No Show" if is_no_show else "Attended",
            )
            for i, (provider_id, is_no_show) in enumerate(visits)
        ],
        billing=[
            bill(i, i, 0 if is_no_show else 50)
            for i, (_, is_no_show) in enumerate(visits)
        ],
    )
    expected = (1, "Doc No001", 100, "40.0", (40 - 20) / 43**0.5, 100 * 40.0 - 60 * 50)
    assert_same_rows(
        collect_rows(JOBS["provider_watchlist"](spark, source)), [expected]
    )


def test_turnover_ignores_future_date_outlier_and_flags_partial_year(
    spark, make_clinic
):
    dates_by_patient = {
        1: ["2022-12-31", "2023-01-01", "2024-06-30"],
        2: ["2022-05-05", "2024-01-01"],
        3: ["2023-12-31", "2024-07-01", "2042-01-01"],
    }
    visits = [
        (patient_id, visit_date)
        for patient_id, dates in dates_by_patient.items()
        for visit_date in dates
    ]
    source = make_clinic(
        patients=[patient(patient_id) for patient_id in dates_by_patient],
        encounters=[
            visit(i, patient_id, visit_date)
            for i, (patient_id, visit_date) in enumerate(visits)
        ],
    )
    full_years = [(2022, 2, 0, 0, 0, None, False), (2023, 1, 1, 0, 1, "50.0", False)]
    run_turnover = JOBS["patient_turnover"]
    assert collect_rows(run_turnover(spark, source)) == [
        *full_years,
        (2024, 0, 1, 1, 1, "50.0", True),
    ]
    assert collect_rows(run_turnover(spark, source, date(2023, 12, 31))) == full_years


def test_high_utilizer_payer_mix_groups_by_name_and_requires_diagnosis(
    spark, make_clinic
):
    # Five patients with ten visits and twenty with one: the threshold is 2.8 + 1.5 * 3.6.
    high_utilizers = [
        patient(0),
        patient(1, last_name="No000"),
        patient(2),
        patient(3, insurance_type=None),
    ]
    visits = [
        (patient_id, n)
        for patient_id in range(25)
        for n in range(10 if patient_id < 5 else 1)
    ]
    source = make_clinic(
        patients=[*high_utilizers, *map(patient, range(4, 25))],
        encounters=[
            visit(i, patient_id, day(n)) for i, (patient_id, n) in enumerate(visits)
        ],
        diagnoses=[
            {"patient_id": patient_id} for patient_id in range(25) if patient_id != 4
        ],
    )
    payer_mix_df = JOBS["high_utilizer_payer_mix"](spark, source)
    assert_same_rows(collect_rows(payer_mix_df), [(A, 2, "66.7"), (None, 1, "33.3")])


def test_city_mean_payment_decomposes_into_payer_mix_and_residual(spark, make_clinic):
    payments = [(1, A, 100), (1, None, 40), (2, A, 80), (2, None, 10), (2, None, 10)]
    source = make_clinic(
        patients=[patient(1, city="Avon"), patient(2)],
        encounters=[
            visit(i, patient_id, day(i))
            for i, (patient_id, _, _) in enumerate(payments)
        ],
        billing=[
            bill(i, i, paid, insurance_type=payer)
            for i, (_, payer, paid) in enumerate(payments)
        ],
    )
    assert_same_rows(
        collect_rows(JOBS["city_payer_mix_effect"](spark, source)),
        [
            ("AVON", 2, 70.0, (90 + 20) / 2, 15.0),
            (None, 3, 100 / 3, (90 + 20 + 20) / 3, -10.0),
        ],
    )
