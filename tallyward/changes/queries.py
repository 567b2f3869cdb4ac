"""Incremental jobs that read a snapshot and a batch of changes from a source directory.

The first run initializes ``target`` from the snapshot. Subsequent runs with the same target apply
only the changes in the source directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.changes.history import BillingHistory
from tallyward.changes.mirror import ReplicaTable
from tallyward.changes.refresh import RefreshedVisits
from tallyward.changes.restatement import RestatedRevenue
from tallyward.schema import (
    BILLING,
    BILLING_CHANGES,
    ENCOUNTER_CHANGES,
    ENCOUNTERS,
    PATIENTS,
)
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import read_table, verify_tables
from tallyward.sources.workspace import new_workspace_path


def merge_encounter_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into a replica of the encounters table."""
    verify_tables(spark, source, [ENCOUNTERS, ENCOUNTER_CHANGES])
    replica = ReplicaTable(
        spark, target or new_workspace_path(spark, "mirror"), ENCOUNTERS
    )
    replica.start_from(read_table(spark, source, ENCOUNTERS))
    replica.merge(read_table(spark, source, ENCOUNTER_CHANGES))
    return replica.read()


def billing_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each bill for auditing corrections."""
    verify_tables(spark, source, [BILLING, BILLING_CHANGES])
    history = BillingHistory(spark, target or new_workspace_path(spark, "history"))
    history.start_from(read_table(spark, source, BILLING))
    history.apply(read_table(spark, source, BILLING_CHANGES))
    return history.read()


def refresh_staged_encounters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the staged visits and return those added, removed or changed."""
    verify_tables(spark, source, [PATIENTS, ENCOUNTERS, ENCOUNTER_CHANGES])
    target = target or new_workspace_path(spark, "refresh")
    visits = RefreshedVisits(spark, target, RawLayer.read(spark, source))
    return visits.apply(read_table(spark, source, ENCOUNTER_CHANGES))


def restate_monthly_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restate the stored monthly revenue per payer and return the original and restated totals."""
    feeds = [ENCOUNTER_CHANGES, BILLING_CHANGES]
    verify_tables(spark, source, [PATIENTS, ENCOUNTERS, BILLING, *feeds])
    target = target or new_workspace_path(spark, "restatement")
    revenue = RestatedRevenue(spark, target, RawLayer.read(spark, source))
    revenue.apply(*(read_table(spark, source, feed) for feed in feeds))
    return revenue.comparison()
