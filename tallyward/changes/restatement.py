"""Incremental monthly revenue restatement for late-arriving visits, payments and corrections."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.changes.feed import WriteAheadLog
from tallyward.changes.mirror import IndexedReplicaTable
from tallyward.functions.numbers import to_money, money_sum
from tallyward.operators.relational import union_all
from tallyward.reports.monthly import (
    MONTHLY_KEY,
    MONTHLY_SCHEMA,
    sum_weighted_monthly_totals,
    monthly_revenue_by_payer,
)
from tallyward.schema import BILLING, BILLING_CHANGES, ENCOUNTER_CHANGES, ENCOUNTERS
from tallyward.sources.files import join_path
from tallyward.sources.raw import RawLayer
from tallyward.sources.stored import (
    KeyedTable,
    partition_by_id_range,
    partition_by_month,
)
from tallyward.sources.tables import run_concurrently
from tallyward.sources.workspace import materialize
from tallyward.staging.rules import (
    VISIT_KEY,
    join_visits_to_bills,
    filter_eligible_visits,
    first_imports,
    per_patient,
)

# Keep only the columns needed to compute revenue.
VISITS = ENCOUNTERS.narrowed_to("encounter_id", *VISIT_KEY)
BILLS = BILLING.narrowed_to(
    "billing_id", "encounter_id", "insurance_type", "amount_billed", "amount_paid"
)


class RestatedRevenue:
    """Monthly revenue per billed payer from a raw snapshot and all subsequently applied changes."""

    def __init__(self, spark: SparkSession, base_dir: str, snapshot: RawLayer):
        self.snapshot = snapshot
        self._inbox = WriteAheadLog(spark, base_dir, ENCOUNTER_CHANGES, BILLING_CHANGES)
        self._visits = IndexedReplicaTable(
            spark, base_dir, VISITS, VISIT_KEY, partition_by_month("visit_date")
        )
        self._bills = IndexedReplicaTable(
            spark,
            base_dir,
            BILLS,
            ["encounter_id"],
            partition_by_id_range("encounter_id"),
        )
        self._original, self._months = (
            KeyedTable(spark, join_path(base_dir, name), MONTHLY_SCHEMA, MONTHLY_KEY)
            for name in ("original_monthly_revenue", "monthly_revenue")
        )

    def apply(self, encounter_changes: DataFrame, billing_changes: DataFrame) -> None:
        """Restate monthly totals for a batch of changes, initializing from the snapshot if needed.

        Only the affected visits are recomputed: their previous contribution is subtracted from the
        totals and their current contribution is added. This is idempotent, since reapplying a
        batch changes no visits or bills.
        """
        if not self._months.exists():
            encounters = self.snapshot.encounters
            billing = self.snapshot.billing
            self._in_both_mirrors(IndexedReplicaTable.start_from, encounters, billing)
            self._original.create(self._revenue(encounters, billing))
            self._months.create(self._original.read())
        changes = [encounter_changes, billing_changes]
        for batch in self._inbox.batches(changes, self._months.next_version()):
            self._restate(*batch)

    def read(self) -> DataFrame:
        return self._months.read()

    def comparison(self) -> DataFrame:
        """Compare the snapshot totals with the restated totals, filling a missing side with 0."""
        totals_by_side = {"before": self._original.read(), "after": self.read()}
        combined_df = union_all(
            df.withColumn("side", F.lit(side)) for side, df in totals_by_side.items()
        )

        def get_side_value(side: str, column: str) -> Column:
            return F.when(F.col("side") == side, F.col(column)).otherwise(0)

        encounter_aggs = (
            F.sum(get_side_value(side, "total_encounters")).alias(f"encounters_{side}")
            for side in totals_by_side
        )
        revenue_aggs = (
            money_sum(get_side_value(side, "total_revenue")).alias(f"revenue_{side}")
            for side in totals_by_side
        )
        return (
            combined_df.groupBy(MONTHLY_KEY)
            .agg(*encounter_aggs, *revenue_aggs)
            .withColumn(
                "revenue_change",
                to_money(F.col("revenue_after") - F.col("revenue_before")),
            )
        )

    def _restate(
        self, version: int, visit_changes: DataFrame, bill_changes: DataFrame
    ) -> None:
        merge = partial(IndexedReplicaTable.merge, version=version)
        self._in_both_mirrors(merge, visit_changes, bill_changes)
        rebilled_visit_keys = self._visits.read(
            keys_of=self._bills.touched(version)
        ).select(VISIT_KEY)
        affected_keys = materialize(
            self._visits.touched(version).union(rebilled_visit_keys).distinct()
        )

        # Derive the new rows from the old rows and the batch to avoid a second lookup per table.
        old_visits = materialize(self._visits.find(affected_keys, version))
        new_visits = materialize(self._visits.updated(old_visits, version))
        old_bills = materialize(
            self._bills.find(old_visits.unionByName(new_visits), version)
        )
        old_revenue = self._revenue(old_visits, old_bills)
        new_revenue = self._revenue(
            new_visits, materialize(self._bills.updated(old_bills, version))
        )
        restated_totals = sum_weighted_monthly_totals(
            (self.read(), 1), (old_revenue, -1), (new_revenue, 1)
        )
        self._months.upsert(
            restated_totals.subtract(self.read()),
            F.col("total_encounters") == 0,
            version,
        )

    def _in_both_mirrors(
        self, operation: Callable, visits: DataFrame, bills: DataFrame
    ) -> None:
        replica_inputs = [(self._visits, visits), (self._bills, bills)]
        run_concurrently(
            visits.sparkSession, lambda args: operation(*args), replica_inputs
        )

    def _revenue(self, encounters: DataFrame, billing: DataFrame) -> DataFrame:
        eligible_visits = filter_eligible_visits(encounters, self.snapshot.patients)
        visits = per_patient(
            eligible_visits, first_imports, encounters, self.snapshot.patients
        )
        return monthly_revenue_by_payer(join_visits_to_bills(visits, billing))
