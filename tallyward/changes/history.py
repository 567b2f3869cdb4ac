"""SCD Type 2 billing history: every version of each bill with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.changes.feed import is_upsert
from tallyward.operators.ordered import range_blocks
from tallyward.operators.skew import join_skewed
from tallyward.schema import BILLING, BILLING_CHANGES, INT, TIMESTAMP
from tallyward.sources.files import join_path
from tallyward.sources.stored import AppendTable, KeyedTable, partition_by_id_range

HISTORY_SCHEMA = (
    BILLING.schema.add("version_no", INT)
    .add("valid_from", TIMESTAMP)
    .add("valid_to", TIMESTAMP)
    .add("is_current", "boolean")
)


def build_bill_versions(snapshot_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the version history of bills from their snapshot rows and all deduplicated changes.

    A version is valid until the bill's next change. A delete closes a version without opening one.
    """
    events, descending_blocks = range_blocks(
        snapshot_rows.unionByName(changes, allowMissingColumns=True),
        group=["billing_id"],
        order=[F.desc_nulls_last("changed_at"), F.desc("change_id")],
    )
    events_with_counts = descending_blocks.running_sum(
        events, is_upsert().cast("int"), "from_end", "versions"
    )
    return (
        descending_blocks.previous(events_with_counts, "changed_at", "valid_to")
        .filter(is_upsert())
        .select(
            *BILLING.columns,
            (F.col("versions") - F.col("from_end") + 1).cast("int").alias("version_no"),
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


class BillingHistory:
    """Persisted billing history. Each batch of changes rewrites only the affected bills."""

    def __init__(self, spark: SparkSession, base_dir: str):
        log_path = join_path(base_dir, BILLING_CHANGES.name)
        history_path = join_path(base_dir, "billing_history")
        keys = ["billing_id", "version_no"]
        partition_expr = partition_by_id_range("billing_id")
        self._log = AppendTable(spark, log_path, BILLING_CHANGES.schema, partition_expr)
        self._versions = KeyedTable(
            spark, history_path, HISTORY_SCHEMA, keys, partition_expr
        )

    def start_from(self, billing: DataFrame) -> None:
        """Initialize the history with each snapshot bill as version 1, unless it already exists."""
        first_versions = billing.withColumns(
            {"version_no": F.lit(1), "is_current": F.lit(True)}
        )
        self._versions.create(first_versions)

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes in event-time order. Late arrivals renumber later versions."""
        affected_ids = changes.select("billing_id").distinct()
        existing_changes = self._log.read(near=changes)
        self._log.append(
            changes.distinct().join(existing_changes, "change_id", "left_anti")
        )
        logged_changes = self._log.read(near=changes)
        snapshot_rows = self._versions.read(keys_of=changes).filter(
            F.isnull("valid_from")
        )
        self._versions.upsert(
            build_bill_versions(
                snapshot_rows.select(BILLING.columns),
                join_skewed(
                    logged_changes,
                    affected_ids,
                    ["billing_id"],
                    "left_semi",
                    spread_by="change_id",
                ),
            )
        )

    def read(self) -> DataFrame:
        return self._versions.read()
