from datetime import date, timedelta

from tallyward.accounts import queries
from tests.support import assert_same_rows, bill, collect_rows

AS_OF = date(2024, 6, 30)


def days_ago(days: int | None) -> date | None:
    return None if days is None else AS_OF - timedelta(days=days)


def make_submissions(*submissions: tuple) -> list[dict]:
    return [
        {
            "submission_id": index,
            "billing_id": billing_id,
            "submitted_date": days_ago(days),
        }
        for index, (billing_id, days) in enumerate(submissions)
    ]


def make_posting(posting_id, billing_id, received, written_off=None, days=0) -> dict:
    amounts = {"amount_received": received, "amount_written_off": written_off}
    return {
        "posting_id": posting_id,
        "billing_id": billing_id,
        "posted_date": days_ago(days),
        **amounts,
    }


def test_receivables_age_from_first_submission(spark, make_clinic):
    ages = [0, 30, 31, 60, 61, 90, 91, 120, 121, -1, None]
    source = make_clinic(
        billing=[
            *(bill(i, None, None) for i in range(11)),
            bill(11, 1, 0, amount_billed=None),
        ],
        bill_submissions=make_submissions(
            *enumerate(ages), (8, 1), (11, 5), (404, 5), (None, 5)
        ),
        payment_postings=[
            *[make_posting(1, 0, 300, 100)] * 2,
            make_posting(2, 1, 999, days=-1),
            make_posting(3, 1, 999, days=None),
            make_posting(4, 2, 900, 100),
            make_posting(5, 4, "1000.01"),
            make_posting(6, 6, -50),
            make_posting(7, 404, 10),
        ],
    )
    assert_same_rows(
        collect_rows(queries.receivables_aging(spark, source).drop("insurance_type")),
        [
            ("0-30", 2, "1600.00", 0, "0.00"),
            ("31-60", 1, "1000.00", 0, "0.00"),
            ("61-90", 1, "1000.00", 1, "-0.01"),
            ("91-120", 2, "2050.00", 0, "0.00"),
            ("over 120", 1, "1000.00", 0, "0.00"),
            ("unsent", 2, "2000.00", 0, "0.00"),
        ],
    )


def test_reconcile_payments_reports_all_mismatches(spark, make_clinic):
    source = make_clinic(
        billing=[
            bill(key, 1, paid) for key, paid in enumerate([50, 50, 50, 50, None, None])
        ],
        payment_postings=[
            *[make_posting(1, 0, 50)] * 2,
            make_posting(2, 1, 50),
            make_posting(3, 1, 50),
            make_posting(4, 3, None, 950),
            make_posting(5, 4, 20),
            make_posting(6, 404, None, 5),
            make_posting(7, None, 3),
            make_posting(8, None, 4),
        ],
    )
    assert_same_rows(
        collect_rows(queries.reconcile_payments(spark, source)),
        [
            (1, "amount_differs", "Plan A", "50.00", 2, "100.00", "50.00"),
            (2, "not_posted", "Plan A", "50.00", 0, "0.00", "-50.00"),
            (3, "amount_differs", "Plan A", "50.00", 1, "0.00", "-50.00"),
            (4, "amount_differs", "Plan A", None, 1, "20.00", "20.00"),
            (404, "unknown_bill", None, None, 1, "0.00", "0.00"),
            (None, "unknown_bill", None, None, 2, "7.00", "7.00"),
        ],
    )


def test_payment_speed_counts_bill_only_after_deadline_passes(spark, make_clinic):
    source = make_clinic(
        billing=[
            *(bill(i, 1, 50) for i in range(4)),
            bill(4, 1, 0, payment_status="Missed Visit"),
        ],
        bill_submissions=make_submissions(
            (0, 80), (1, 80), (1, 70), (2, 30), (3, 29), (4, 80)
        ),
        payment_postings=[
            make_posting(i, i, 50, days=days) for i, days in ((0, 50), (1, 49), (3, 0))
        ],
    )
    actual = collect_rows(queries.payer_payment_speed(spark, source))
    assert actual == [("Plan A", "2024-04-01", 4, 1, "33.3", "100.0", None)]
