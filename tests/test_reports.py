"""Tests for reports, using datasets small enough to verify by hand."""

from datetime import date, timedelta
from itertools import count

import pytest

from tallyward.plans.queries import run_business_reports
from tallyward.reports import attendance, queries
from tallyward.staging.layer import stage
from tests.support import (
    assert_matches_sql,
    bill,
    sort_rows,
    patient,
    provider,
    collect_rows,
    visit,
)

NO_SHOW_FIELDS = {"show_status": "No Show"}


def days_before(days: int) -> date:
    return date(2024, 7, 1) - timedelta(days=days)


@pytest.fixture
def with_visit_counts(make_clinic):
    """Clinic factory: patient ``i`` gets ``counts[i]`` visits, and diagnoses unless excluded."""

    def build_clinic(counts: list[int], undiagnosed: tuple[int, ...] = ()) -> str:
        encounter_ids = count()
        patient_ids = range(len(counts))
        return make_clinic(
            patients=[patient(key) for key in patient_ids],
            encounters=[
                visit(next(encounter_ids), key, days_before(n))
                for key in patient_ids
                for n in range(counts[key])
            ],
            diagnoses=[
                {"patient_id": key, "icd_code": code}
                for key in patient_ids
                for code in ("F41", None, "F10")
                if key not in undiagnosed
            ],
        )

    return build_clinic


@pytest.fixture
def with_payments(make_clinic):
    """Clinic factory: create one billed visit for each date and amount in ``payments``."""
    return lambda payments, **tables: make_clinic(
        patients=[patient(1)],
        encounters=[visit(i, 1, visit_date) for i, visit_date in enumerate(payments)],
        billing=[bill(i, i, paid) for i, paid in enumerate(payments.values())],
        **tables,
    )


def test_revenue_counts_visits_once_per_bill_including_no_shows(spark, make_clinic):
    source = make_clinic(
        patients=[patient(1)],
        encounters=[
            visit(i, 1, f"2023-01-0{i}", **NO_SHOW_FIELDS if i == 2 else {})
            for i in (1, 2, 3)
        ],
        billing=[
            bill(1, 1, 60, insurance_type="Plan B"),
            bill(2, 1, 40),
            bill(3, 2, 0),
        ],
    )
    assert collect_rows(queries.yearly_performance(spark, source)) == [
        (2023, 3, "100.00", "33.3")
    ]
    assert collect_rows(queries.revenue_by_payer_year(spark, source)) == [
        (2023, "Plan B", "60.00"),
        (2023, "Plan A", "40.00"),
    ]
    expected_top_patients = [("Pat No001", "Plan A", 3, "100.00", "33.3")]
    assert collect_rows(queries.top_patients(spark, source)) == expected_top_patients


def test_monthly_reports_skip_empty_months_and_other_years(spark, with_payments):
    payments = {"2021-12-31": 7, "2022-01-01": 100, "2022-03-09": 100, "2022-12-31": 40}
    source = with_payments(payments)
    running_total_df = queries.monthly_running_revenue(spark, source, year=2022)
    assert collect_rows(running_total_df, "running_total") == [
        ("100.00",),
        ("200.00",),
        ("240.00",),
    ]
    assert collect_rows(queries.monthly_revenue_change(spark, source, year=2022)) == [
        (1, "100.00", None, "No Change"),
        (3, "100.00", "0.00", "No Change"),
        (12, "40.00", "-60.00", "Decrease"),
    ]
    moving_avg_df = queries.revenue_moving_average(spark, source, year=2022, months=2)
    assert dict(collect_rows(moving_avg_df, "month", "moving_avg")) == {
        1: "100.00",
        3: "100.00",
        12: "70.00",
    }
    split_df = queries.period_revenue_split(spark, source, year=2022, cut_month=3)
    assert dict(collect_rows(split_df, "period", "pct_of_year")) == {
        "first": "83.3",
        "second": "16.7",
    }


def test_percent_change_from_zero_is_null(spark, with_payments):
    source = with_payments({"2020-06-01": 80, "2022-06-01": 0, "2023-06-01": 50})
    changes = collect_rows(
        queries.yearly_change(spark, source), "year", "revenue_change_pct"
    )
    assert dict(changes) == {2020: None, 2022: "-100.0", 2023: None}


def test_revenue_change_decomposes_into_volume_and_yield_effects(spark, with_payments):
    source = with_payments({"2021-01-01": 100, "2021-01-02": 50, "2023-01-01": 60})
    effects_df = queries.revenue_change_drivers(spark, source, base_year=2021)
    assert collect_rows(effects_df, "volume_effect", "yield_effect") == [
        ("-75.00", "-15.00")
    ]


def test_duplicate_diagnosis_doubles_revenue_but_not_patient_count(
    spark, with_payments
):
    diagnoses = [{"patient_id": 1, "icd_code": code} for code in "XYY"]
    source = with_payments({"2023-01-01": 100}, diagnoses=diagnoses)
    assert collect_rows(queries.revenue_by_diagnosis(spark, source)) == [
        ("Y", 1, "200.00", "100.0"),
        ("X", 1, "100.00", "100.0"),
    ]
    assert collect_rows(queries.diagnosis_pairs(spark, source)) == [
        ("X", "Y", 1, 1, 1, 1.0)
    ]


def test_identical_names_are_grouped_in_rankings_but_not_in_patient_risk(
    spark, make_clinic
):
    source = make_clinic(
        patients=[patient(key, last_name="Doe") for key in (1, 2, 3)],
        providers=[provider(key, last_name="Roe") for key in (1, 2)],
        encounters=[
            visit(key, key, "2023-01-01", provider_id=key) for key in (1, 2, 3)
        ],
        billing=[bill(key, key, 10) for key in (1, 2, 3)],
    )
    expected_scorecard = [("Doc Roe", "Counselor", 2, "20.00", "10.00", "0.0")]
    assert collect_rows(queries.provider_scorecard(spark, source)) == expected_scorecard
    assert collect_rows(queries.top_patients(spark, source), "total_encounters") == [
        (3,)
    ]
    assert (
        collect_rows(queries.patient_risk(spark, source), "total_encounters")
        == [(1,)] * 3
    )


def test_top_patients_breaks_ties_by_name_nulls_first(spark, make_clinic):
    source = make_clinic(
        patients=[patient(key) for key in range(10)] + [patient(10, first_name=None)],
        encounters=[visit(key, key, "2023-01-01") for key in range(11)],
        billing=[bill(key, key, 10) for key in range(11)],
    )
    names = [
        name
        for (name,) in collect_rows(queries.top_patients(spark, source), "patient_name")
    ]
    assert names == [None] + [f"Pat No{key:03}" for key in range(9)]


def test_visit_gaps_exclude_other_years_and_include_same_day_visits(spark, make_clinic):
    visit_dates = ["2022-12-31", "2023-01-01", "2023-01-01", "2023-01-06"]
    source = make_clinic(
        patients=[patient(key) for key in range(4)],
        providers=[provider(1), provider(2)],
        encounters=[
            visit(key, key, visit_date) for key, visit_date in enumerate(visit_dates)
        ]
        + [visit(9, 1, "2023-05-01", provider_id=2)],
    )
    assert collect_rows(queries.provider_visit_gaps(spark, source)) == [
        ("Doc No001", "2.5")
    ]


def test_caseloads_and_episodes_use_ninety_day_cutoff(spark, make_clinic):
    visit_offsets = [(1, 200), (2, 111), (2, 110), (2, 20), (1, 109)]
    source = make_clinic(
        patients=[patient(1), patient(2)],
        encounters=[
            visit(i, key, days_before(days))
            for i, (key, days) in enumerate(visit_offsets)
        ],
    )
    caseloads_df = queries.provider_rolling_caseload(spark, source).orderBy(
        "visit_date"
    )
    assert [row.caseload for row in caseloads_df.collect()] == [1, 2, 1, 2, 2]
    episodes = collect_rows(
        queries.care_episodes(spark, source), "patient_id", "total_encounters"
    )
    assert sorted(episodes) == [(1, 1), (1, 1), (2, 3)]


def test_patient_counts_as_returning_after_skipping_a_year(spark, make_clinic):
    source = make_clinic(
        patients=[patient(1), patient(2)],
        encounters=[
            visit(0, 1, "2021-05-01"),
            *(visit(key, key, "2023-05-01") for key in (1, 2)),
        ],
    )
    expected = [(2021, 1, 0, "0.0"), (2023, 1, 1, "50.0")]
    assert collect_rows(queries.patient_retention(spark, source)) == expected


def test_null_discharge_reason_is_grouped_separately_from_literal_still_active(
    spark, make_clinic
):
    reasons = [None] * 5 + ["Moved"] * 2 + ["Still Active"]
    source = make_clinic(
        patients=[patient(i, discharge_reason=r) for i, r in enumerate(reasons)]
    )
    assert collect_rows(queries.discharge_breakdown(spark, source)) == [
        ("Still Active", 5, "62.5"),
        ("Moved", 2, "25.0"),
        ("Still Active", 1, "12.5"),
    ]
    assert ("Moved", 2, "66.7") in collect_rows(queries.discharge_share(spark, source))


def test_risk_thresholds_are_exclusive_and_use_rounded_rate(spark, make_clinic):
    inactive_days = (300, 301, 500, 501)
    source = make_clinic(
        patients=[patient(key) for key in (1, *inactive_days)],
        encounters=[visit(days, days, days_before(days)) for days in inactive_days]
        + [
            visit(n, 1, days_before(n), **NO_SHOW_FIELDS if n < 76 else {})
            for n in range(253)
        ],
    )
    columns = ("days_since_last_visit", "no_show_rate", "risk_classification")
    assert collect_rows(queries.patient_risk(spark, source), *columns) == [
        (501, "0.0", "High Risk"),
        (500, "0.0", "Medium Risk"),
        (301, "0.0", "Medium Risk"),
        (0, "30.0", "Medium Risk"),
        (300, "0.0", "Low Risk"),
    ]
    risk_as_of_today = attendance.patient_risk(stage(spark, source)).collect()
    min_days_since_visit = min(row.days_since_last_visit for row in risk_as_of_today)
    assert min_days_since_visit == pytest.approx(
        (date.today() - days_before(0)).days, abs=1
    )


def test_no_show_streaks_are_detected_across_and_within_days(spark, make_clinic):
    daily_patterns = ["xx", "x.xxx.x", "x", "x.xx", ".xx", "x"]
    statuses = [
        (day, status)
        for day, pattern in enumerate(daily_patterns, 1)
        for status in pattern
    ]
    source = make_clinic(
        patients=[patient(1)],
        encounters=[
            visit(
                i,
                1,
                f"2023-01-0{day}",
                provider_id=i,
                **NO_SHOW_FIELDS if status == "x" else {},
            )
            for i, (day, status) in enumerate(statuses)
        ],
    )
    assert sort_rows(collect_rows(queries.no_show_streaks(spark, source))) == [
        (1, 0, "2023-01-01", "2023-01-02", 3, False),
        (1, 4, "2023-01-02", "2023-01-02", 3, False),
        (1, 8, "2023-01-02", "2023-01-04", 3, False),
        (1, 15, "2023-01-05", "2023-01-06", 3, True),
    ]


def test_high_utilizer_threshold_uses_population_stddev(spark, with_visit_counts):
    flagged_df = queries.high_utilizers(spark, with_visit_counts([1, 1, 2, 5]))
    assert collect_rows(flagged_df) == [("Pat No003", "Plan A", 5, "F10", "2.3", "4.7")]


def test_high_utilizer_threshold_is_exclusive(spark, with_visit_counts):
    source = with_visit_counts([1] * 9 + [14] * 4)
    assert queries.high_utilizers(spark, source).count() == 0
    assert queries.high_utilizers(spark, source, deviations=1.49).count() == 4


def test_undiagnosed_outlier_affects_statistics_but_is_not_flagged(
    spark, with_visit_counts
):
    source = with_visit_counts([1] * 8 + [20, 20], undiagnosed=(9,))
    flagged_df = queries.high_utilizers(spark, source)
    assert collect_rows(flagged_df, "patient_name", "clinic_avg") == [
        ("Pat No008", "4.8")
    ]


def test_outliers_are_iteratively_clipped_from_baseline(spark, with_visit_counts):
    source = with_visit_counts([1] * 15 + [3] * 15 + [12, 60, 400])
    result_df = queries.robust_utilizer_threshold(spark, source)
    assert collect_rows(result_df) == [("Plan A", 33, 3, 30, 2.0, 3.5, 3)]


@pytest.mark.parametrize("n, tiles", [(4, [4, 1, 1, 2, 2, 3]), (9, [6, 1, 2, 3, 4, 5])])
def test_remainder_rows_are_assigned_to_first_tiles(spark, with_visit_counts, n, tiles):
    result_df = queries.utilization_tiles(
        spark, with_visit_counts([1, 2, 2, 2, 2, 2]), n
    )
    assert [row.tile for row in result_df.orderBy("patient_id").collect()] == tiles


@pytest.mark.parametrize(
    "report, order",
    [
        (queries.yearly_performance, lambda row: row.year),
        (queries.revenue_by_payer_year, lambda row: (row.year, -row.total_revenue)),
        (queries.provider_scorecard, lambda row: -row.total_revenue),
        (queries.top_patients, lambda row: -row.total_encounters),
        (queries.no_show_by_referral, lambda row: -row.no_show_rate),
        (queries.provider_visit_gaps, lambda row: row.avg_days_between_visits),
        (queries.revenue_by_city, lambda row: -row.avg_revenue_per_encounter),
        (queries.revenue_by_diagnosis, lambda row: -row.total_revenue),
        (queries.high_utilizers, lambda row: -row.total_encounters),
    ],
)
def test_report_rows_are_sorted(spark, clinic, report, order):
    sort_keys = [order(row) for row in report(spark, clinic).collect()]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_stored_reports_match_reference_sql_after_rerun(
    spark, small_clinic, messy_clinic, target
):
    run_business_reports(spark, small_clinic, target, year=2022, as_of=date(2025, 1, 1))
    for name, *_ in run_business_reports(spark, messy_clinic, target).collect():
        stored_df = spark.read.parquet(f"{target}/reports/{name}.parquet")
        assert_matches_sql(stored_df, messy_clinic, name)
