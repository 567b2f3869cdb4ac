"""Streaming jobs that incrementally aggregate staged visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallyward.defaults import AS_OF
from tallyward.functions.dates import month_start
from tallyward.reports import measures
from tallyward.reports.attendance import with_risk_tier
from tallyward.reports.monthly import (
    MONTHLY_KEY,
    MONTHLY_SCHEMA,
    sum_weighted_monthly_totals,
)
from tallyward.sources.files import join_path
from tallyward.sources.stored import AppendTable, KeyedTable, partition_by_id_range
from tallyward.staging.rules import has_valid_amounts
from tallyward.streaming.job import StreamJob
from tallyward.streaming.ledger import VisitLedger

RISK_SCHEMA = (
    StructType()
    .add("patient_id", "long")
    .add("total_encounters", "long")
    .add("no_shows", "long")
    .add("no_show_rate", DecimalType(4, 1))
    .add("last_visit", "date")
    .add("risk_classification", "string")
)

# Each row is either a visit ledger entry or one batch's billing totals for an encounter and payer.
ENCOUNTER_EVENT_SCHEMA = (
    StructType()
    .add("encounter_id", "long")
    .add("visit_date", "date")
    .add("weight", "integer")
    .add("insurance_type", "string")
    .add("total_encounters", "long")
    .add("total_revenue", DecimalType(20, 2))
)


class PatientRisk(StreamJob):
    """Maintains each patient's outreach tier. Each batch upserts only the affected patients."""

    def __init__(
        self, spark: SparkSession, target: str, patients: DataFrame, as_of: date = AS_OF
    ):
        super().__init__(spark, target)
        self.as_of = as_of
        self._ledger = VisitLedger(spark, target, patients)
        path = join_path(target, "patient_risk")
        partitioning = partition_by_id_range("patient_id")
        self._risk = KeyedTable(spark, path, RISK_SCHEMA, ["patient_id"], partitioning)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = (
            self._ledger.post(batch_df, batch_id)
            .groupBy("patient_id")
            .agg(
                F.sum("weight").alias("total_encounters"),
                F.sum(F.col("weight") * F.col("no_show").cast("int")).alias("no_shows"),
                F.max("visit_date").alias("last_visit"),
            )
        )
        prior_totals = self._risk.read(before=batch_id, keys_of=deltas)
        attendance = (
            deltas.unionByName(prior_totals.select(deltas.columns))
            .groupBy("patient_id")
            .agg(
                *measures.sum_measures("total_encounters", "no_shows"),
                F.max("last_visit").alias("last_visit"),
            )
        )
        self._risk.upsert(with_risk_tier(attendance, self.as_of), version=batch_id)

    def read(self) -> DataFrame:
        """Return stored patients with tiers recomputed for ``as_of``, which can differ between runs."""
        return with_risk_tier(self._risk.read(), self.as_of).drop(
            "no_shows", "days_since_last_visit"
        )


class MonthlyRevenue(StreamJob):
    """Maintains monthly revenue per billed payer from the visit and billing streams.

    Visits and bills can arrive in either order. Each batch's delta is its visit entries joined to
    all prior bills, plus its bills joined to all visit entries up to and including that batch.
    """

    def __init__(self, spark: SparkSession, target: str, patients: DataFrame):
        super().__init__(spark, target)
        self._ledger = VisitLedger(spark, target, patients)
        self._events = AppendTable(
            spark,
            join_path(target, "events"),
            ENCOUNTER_EVENT_SCHEMA,
            partition_by_id_range("encounter_id"),
        )
        self._months = KeyedTable(
            spark, join_path(target, "monthly_revenue"), MONTHLY_SCHEMA, MONTHLY_KEY
        )

    def prepare(self, encounters: DataFrame, billing: DataFrame) -> DataFrame:
        valid_bills = billing.filter(has_valid_amounts())
        return encounters.unionByName(valid_bills, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_bill = F.isnotnull("billing_id")
        grouped_bills = batch_df.filter(is_bill).groupBy(
            "encounter_id", "insurance_type"
        )
        bill_totals = grouped_bills.agg(
            measures.total_encounters(), measures.total_revenue()
        )
        entries = self._ledger.post(batch_df.filter(~is_bill), batch_id)
        new_events = self._events.append(
            entries.unionByName(bill_totals, allowMissingColumns=True), batch_id
        )
        prior_events = self._events.read(before=batch_id, near=new_events)

        def join_bills(visit_events: DataFrame, bill_events: DataFrame) -> DataFrame:
            visits = visit_events.select(
                "encounter_id", "visit_date", "weight"
            ).dropna()
            bills = bill_events.filter(F.isnull("weight")).drop("visit_date", "weight")
            return visits.join(bills, "encounter_id")

        deltas = join_bills(new_events, prior_events).union(
            join_bills(prior_events.union(new_events), new_events)
        )
        deltas = deltas.withColumn("month_start", month_start("visit_date"))
        totals = sum_weighted_monthly_totals(
            (self._months.read(before=batch_id), 1), (deltas, F.col("weight"))
        )
        self._months.replace(
            totals.filter(F.col("total_encounters") > 0), version=batch_id
        )

    def read(self) -> DataFrame:
        return self._months.read()
