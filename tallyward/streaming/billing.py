"""Streaming jobs for billing records and their change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyward.changes.mirror import ReplicaTable
from tallyward.operators.relational import explode_matching_labels
from tallyward.quality import defects
from tallyward.schema import AMOUNT, BILLING
from tallyward.sources.files import join_path
from tallyward.sources.stored import AppendTable, StaticTable, partition_by_id_range
from tallyward.staging.layer import STG_BILLING
from tallyward.staging.rules import join_encounters
from tallyward.streaming.job import StreamJob

ALERT_SCHEMA = (
    StructType()
    .add("billing_id", "long")
    .add("issue", "string")
    .add("encounter_id", "long")
    .add("amount_billed", AMOUNT)
    .add("amount_paid", AMOUNT)
)


class BillingAlerts(StreamJob):
    """Stages valid bills and writes one alert per issue for invalid bills."""

    def __init__(self, spark: SparkSession, target: str, encounters: DataFrame):
        super().__init__(spark, target)
        self._recorded = StaticTable(
            encounters.select("encounter_id"), partition_by_id_range("encounter_id")
        )
        partitioning = partition_by_id_range("billing_id")
        self._staged = AppendTable(
            spark, join_path(target, STG_BILLING.name), BILLING.schema, partitioning
        )
        self._alerts = AppendTable(
            spark, join_path(target, "billing_alerts"), ALERT_SCHEMA, partitioning
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Filter to the batch's encounters so that a small batch does not shuffle the whole table.
        matched_encounters = (
            self._recorded.near(batch_df)
            .join(
                batch_df.select("encounter_id").distinct(), "encounter_id", "left_semi"
            )
            .withColumn("recorded", F.lit(True))
        )
        issue_conditions = {
            "overpaid_bill": defects.is_overpaid(),
            "missing_amount": defects.is_amount_missing(),
            "orphaned_bill": F.isnull("recorded"),
        }
        joined = join_encounters(batch_df, matched_encounters, "left")
        alerts = self._alerts.append(
            joined.withColumn("issue", explode_matching_labels(issue_conditions)),
            batch_id,
        )
        self._staged.append(batch_df.join(alerts, "billing_id", "left_anti"), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def staged_bills(self) -> DataFrame:
        return self._staged.read()


class BillingMirror(StreamJob):
    """Maintains a replica of the billing table by merging its CDC stream."""

    def __init__(self, spark: SparkSession, target: str, snapshot: DataFrame):
        super().__init__(spark, target)
        self.snapshot = snapshot
        self._mirror = ReplicaTable(spark, target, BILLING)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self._mirror.start_from(self.snapshot)
        return super().start(*streams, every=every)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._mirror.merge(batch_df, version=batch_id + 1)

    def read(self) -> DataFrame:
        return self._mirror.read()
