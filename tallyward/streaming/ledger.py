"""Convert a stream of raw encounters into inserts and retractions of staged visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.sources.files import join_path
from tallyward.sources.stored import (
    AppendTable,
    StaticTable,
    partition_by_id_range,
    partition_by_month,
)
from tallyward.staging.rules import VISIT_KEY, filter_eligible_visits, with_no_show

LEDGER_SCHEMA = (
    StructType()
    .add("patient_id", "long")
    .add("provider_id", "long")
    .add("visit_date", "date")
    .add("encounter_id", "long")
    .add("no_show", "boolean")
    .add("weight", "integer")
)


def intakes(patients: DataFrame) -> StaticTable:
    """Return the lookup table of patient intake dates used to stage visits."""
    return StaticTable(
        patients.select("patient_id", "intake_date"),
        partition_by_id_range("patient_id"),
    )


class VisitLedger:
    """A changelog of visits: ``weight`` is 1 when staged and -1 when superseded by a lower id.

    Any sum over the staged visits equals the weighted sum over the ledger, so totals can be updated
    incrementally from each batch's entries. Spark cannot chain a second aggregation after this
    deduplication, because a streaming aggregation does not emit retractions for the rows it updates.
    """

    def __init__(self, spark: SparkSession, target: str, patients: DataFrame):
        self._intakes = intakes(patients)
        path = join_path(target, "visit_ledger")
        self._entries = AppendTable(
            spark, path, LEDGER_SCHEMA, partition_by_month("visit_date")
        )

    def post(self, encounters: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch of raw encounters idempotently and return the resulting ledger entries."""
        columns = [*VISIT_KEY, "encounter_id", "no_show"]
        patients = self._intakes.near(encounters)
        incoming = filter_eligible_visits(with_no_show(encounters), patients).select(
            columns
        )
        existing = (
            self._entries.read(before=batch_id, near=encounters)
            .join(encounters.select(VISIT_KEY).distinct(), VISIT_KEY, "left_semi")
            .select(*columns, F.col("encounter_id").alias("earlier_id"))
        )

        def build_entry(id_column: str, weight: int) -> Column:
            return F.struct(
                F.min(id_column).alias("encounter_id"),
                F.min_by("no_show", id_column).alias("no_show"),
                F.lit(weight).alias("weight"),
            )

        entries = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(VISIT_KEY)
            .agg(
                build_entry("encounter_id", 1).alias("winner"),
                build_entry("earlier_id", -1).alias("holder"),
            )
            .filter(
                ~F.col("winner.encounter_id").eqNullSafe(F.col("holder.encounter_id"))
            )
            .select(*VISIT_KEY, F.inline(F.array("winner", "holder")))
            .filter(F.isnotnull("encounter_id"))
        )
        return self._entries.append(entries, batch_id)
