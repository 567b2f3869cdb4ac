"""Stored tables converge to the same state regardless of how their changes are delivered."""

import pytest
from pyspark.sql import functions as F

from tallyward.changes import queries
from tallyward.changes.history import BillingHistory
from tallyward.changes.mirror import ReplicaTable
from tallyward.changes.refresh import RefreshedVisits
from tallyward.changes.restatement import RestatedRevenue
from tallyward.schema import BILLING_CHANGES, ENCOUNTER_CHANGES, ENCOUNTERS
from tallyward.sources.raw import RawLayer
from tallyward.sources.stored import KeyedTable
from tallyward.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    bill,
    change,
    sort_rows,
    patient,
    collect_rows,
    visit,
)


@pytest.fixture
def raw(spark, messy_clinic) -> RawLayer:
    return RawLayer.read(spark, messy_clinic)


@pytest.fixture
def deliver(spark, messy_clinic, monkeypatch):
    """Apply change feeds in two out-of-order batches, with an interruption and a replay."""

    def interrupt(*_, **__):
        raise InterruptedError

    def run_batches(apply_changes, *feeds) -> None:
        def read_batch(batch_id: int):
            in_batch = F.pmod(F.hash("change_id"), F.lit(2)) == batch_id
            return [
                read_table(spark, messy_clinic, feed).filter(in_batch) for feed in feeds
            ]

        apply_changes(*read_batch(0))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(KeyedTable, "upsert", interrupt)
            apply_changes(*read_batch(1))
        apply_changes(*read_batch(1))
        apply_changes(*read_batch(0))

    return run_batches


def test_replica_is_independent_of_delivery_order(
    spark, raw, deliver, messy_clinic, target
):
    replica = ReplicaTable(spark, target, ENCOUNTERS)
    replica.start_from(raw.encounters)
    deliver(replica.merge, ENCOUNTER_CHANGES)
    assert_matches_sql(replica.read(), messy_clinic, "merge_encounter_changes")


def test_history_is_independent_of_delivery_order(
    spark, raw, deliver, messy_clinic, target
):
    history = BillingHistory(spark, target)
    history.start_from(raw.billing)
    deliver(history.apply, BILLING_CHANGES)
    assert_matches_sql(history.read(), messy_clinic, "billing_history")


def test_refreshed_visits_match_full_rebuild(spark, raw, deliver, messy_clinic, target):
    visits = RefreshedVisits(spark, target, raw)
    deliver(visits.apply, ENCOUNTER_CHANGES)
    assert_matches_sql(visits.read(), messy_clinic, "restaged_encounters")
    assert queries.refresh_staged_encounters(spark, messy_clinic, target).isEmpty()


def test_restated_revenue_matches_full_rebuild(
    spark, raw, deliver, messy_clinic, target
):
    revenue = RestatedRevenue(spark, target, raw)
    deliver(revenue.apply, ENCOUNTER_CHANGES, BILLING_CHANGES)
    assert_matches_sql(revenue.comparison(), messy_clinic, "restate_monthly_revenue")


def test_next_run_completes_batch_interrupted_between_table_writes(
    spark, raw, messy_clinic, target, monkeypatch
):
    def interrupt_index_upsert(table, *args, upsert=KeyedTable.upsert, **kwargs):
        if table.folder.endswith("_index"):
            raise InterruptedError
        upsert(table, *args, **kwargs)

    changes = read_table(spark, messy_clinic, ENCOUNTER_CHANGES)
    is_even = F.col("change_id") % 2 == 0
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", interrupt_index_upsert)
        RefreshedVisits(spark, target, raw).apply(changes.filter(is_even))
    visits = RefreshedVisits(spark, target, RawLayer.of(patients=raw.patients))
    visits.apply(changes.filter(~is_even))
    assert_matches_sql(visits.read(), messy_clinic, "restaged_encounters")


def test_delete_closes_version_and_later_upsert_opens_new_version(spark, make_clinic):
    first, second, third = (f"2024-07-0{day} 09:00:00" for day in (1, 2, 3))
    source = make_clinic(
        billing=[bill(1, 1, 10)],
        billing_changes=[
            change(1, third, bill(1, 1, 40)),
            change(3, first, bill(1, 1, 30)),
            change(2, first, bill(1, 1, 20)),
            change(2, first, bill(1, 1, 20)),
            change(4, second, {"billing_id": 1}, "delete"),
        ],
    )
    history = queries.billing_history(spark, source).orderBy("version_no")
    assert collect_rows(
        history, "amount_paid", "valid_from", "valid_to", "is_current"
    ) == [
        ("10.00", None, first, False),
        ("20.00", first, first, False),
        ("30.00", first, second, False),
        ("40.00", third, None, True),
    ]


def test_moving_visit_promotes_its_duplicate_and_can_empty_a_month(
    spark, make_clinic, target
):
    source = make_clinic(
        patients=[patient(1)],
        encounters=[visit(1, 1, "2023-01-05"), visit(2, 1, "2023-01-05")],
        billing=[bill(1, 1, 100), bill(2, 2, 30, insurance_type=None)],
        encounter_changes=[change(1, "2024-07-01 09:00:00", visit(1, 1, "2023-02-05"))],
    )
    differences = queries.refresh_staged_encounters(spark, source)
    assert sorted(collect_rows(differences, "action", "encounter_id")) == [
        ("added", 2),
        ("changed", 1),
    ]

    queries.restate_monthly_revenue(spark, source, target)
    stored = RestatedRevenue(spark, target, RawLayer.read(spark, source)).read()
    assert sort_rows(collect_rows(stored)) == [
        ("2023-01-01", None, 1, "30.00"),
        ("2023-02-01", "Plan A", 1, "100.00"),
    ]
