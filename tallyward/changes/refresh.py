"""Incremental refresh of the staged visits table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.changes.feed import WriteAheadLog
from tallyward.changes.mirror import IndexedReplicaTable
from tallyward.operators.relational import first_matching_label, union_all
from tallyward.schema import ENCOUNTER_CHANGES, ENCOUNTERS
from tallyward.sources.files import join_path
from tallyward.sources.raw import RawLayer
from tallyward.sources.stored import KeyedTable, partition_by_month
from tallyward.sources.workspace import materialize
from tallyward.staging.layer import STG_ENCOUNTERS
from tallyward.staging.rules import VISIT_KEY, stage_encounters


def diff_visits(old_visits: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Return the visits that were 'added', 'removed' or 'changed', with their latest values."""

    def pack_as_struct(visits: DataFrame, alias: str) -> DataFrame:
        return visits.select("encounter_id", F.struct(ENCOUNTERS.columns).alias(alias))

    action = first_matching_label(
        {"added": F.isnull("old"), "removed": F.isnull("new")}, "changed"
    )
    return (
        pack_as_struct(old_visits, "old")
        .join(pack_as_struct(new_visits, "new"), "encounter_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(action.alias("action"), F.coalesce("new", "old").alias("visit"))
        .select("action", "visit.*")
    )


class RefreshedVisits:
    """Staged visits built from a raw snapshot and all subsequently applied changes.

    An indexed replica of the raw encounters lets each batch look up duplicates of its visits
    without rescanning the snapshot.
    """

    def __init__(self, spark: SparkSession, base_dir: str, snapshot: RawLayer):
        self.snapshot = snapshot
        staged_path = join_path(base_dir, STG_ENCOUNTERS.name)
        partition_expr = partition_by_month("visit_date")
        self._inbox = WriteAheadLog(spark, base_dir, ENCOUNTER_CHANGES)
        self._raw = IndexedReplicaTable(
            spark, base_dir, ENCOUNTERS, VISIT_KEY, partition_expr
        )
        self._staged = KeyedTable(
            spark, staged_path, STG_ENCOUNTERS.schema, VISIT_KEY, partition_expr
        )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Restage the visit keys affected by a batch of changes and return the diff.

        The snapshot is staged first if needed. Deduplication keeps the lowest ID, so an unchanged
        visit can be added or removed when a duplicate with a lower ID disappears or appears.
        """
        if not self._staged.exists():
            self._raw.start_from(self.snapshot.encounters)
            self._staged.create(
                stage_encounters(self.snapshot.encounters, self.snapshot.patients)
            )
        batches = self._inbox.batches([changes], self._staged.next_version())
        return union_all(self._restage(*batch) for batch in batches)

    def read(self) -> DataFrame:
        return self._staged.read()

    def _restage(self, version: int, changes: DataFrame) -> DataFrame:
        self._raw.merge(changes, version)
        affected_keys = self._raw.touched(version)
        raw_encounters = materialize(self._raw.find(affected_keys))
        restaged_visits = materialize(
            stage_encounters(raw_encounters, self.snapshot.patients)
        )
        diff_df = materialize(
            diff_visits(self._staged.read(keys_of=affected_keys), restaged_visits)
        )
        updates = affected_keys.distinct().join(restaged_visits, VISIT_KEY, "left")
        self._staged.upsert(updates, F.isnull("encounter_id"), version)
        return diff_df
