"""Streaming jobs that stage and monitor raw encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from tallyward.quality.defects import is_provider_missing
from tallyward.reports import measures
from tallyward.session import with_session_overrides
from tallyward.sources.files import join_path
from tallyward.sources.stored import KeyedTable, partition_by_month
from tallyward.staging.layer import STG_ENCOUNTERS
from tallyward.staging.rules import VISIT_KEY, stage_encounters, with_no_show
from tallyward.streaming.job import StreamJob
from tallyward.streaming.ledger import intakes

# The monitor's state is small: one row per week and department, regardless of visit volume.
STATE_PARTITIONS = 8

PERIOD_KEY = ["period_start", "department"]
PERIOD_SCHEMA = (
    StructType()
    .add("period_start", "date")
    .add("department", "string")
    .add("total_encounters", "long")
    .add("missing_provider", "long")
    .add("no_show_rate", DecimalType(4, 1))
)


class VisitStaging(StreamJob):
    """Upserts staged visits. A late duplicate with a lower id replaces the stored visit."""

    def __init__(self, spark: SparkSession, target: str, patients: DataFrame):
        super().__init__(spark, target)
        self._intakes = intakes(patients)
        path = join_path(target, STG_ENCOUNTERS.name)
        partitioning = partition_by_month("visit_date")
        self._staged = KeyedTable(
            spark, path, STG_ENCOUNTERS.schema, VISIT_KEY, partitioning
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate against the table: it has every visit, so a state store would be redundant.
        existing = self._staged.read(before=batch_id, keys_of=batch_df)
        existing_ids = existing.select(
            *VISIT_KEY, F.col("encounter_id").alias("stored_id")
        )
        incoming = stage_encounters(batch_df, self._intakes.near(batch_df)).join(
            existing_ids, VISIT_KEY, "left"
        )
        should_upsert = F.isnull("stored_id") | (
            F.col("encounter_id") < F.col("stored_id")
        )
        self._staged.upsert(incoming.filter(should_upsert), version=batch_id)

    def read(self) -> DataFrame:
        return self._staged.read()


class VisitMonitor(StreamJob):
    """Tracks no-shows and unassigned visits per department over sliding windows of whole weeks.

    A new window starts every Monday. Raw visits are counted without applying the staging rules.
    """

    def __init__(self, spark: SparkSession, target: str, weeks: int = 4):
        super().__init__(spark, target)
        self.weeks = weeks
        self._periods = KeyedTable(
            spark, join_path(target, "periods"), PERIOD_SCHEMA, PERIOD_KEY
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        # A query has one state store per shuffle partition, fixed by the session config at startup.
        overrides = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        return super().start(
            *(with_session_overrides(stream, overrides) for stream in streams),
            every=every,
        )

    def prepare(self, encounters: DataFrame) -> DataFrame:
        # Spark's built-in time windows are aligned to UTC and would shift with the session time zone.
        week_start = F.date_sub("visit_date", F.weekday("visit_date"))
        period_starts = F.array(
            *(F.date_sub(week_start, 7 * week) for week in range(self.weeks))
        )
        return (
            with_no_show(encounters.filter(F.isnotnull("visit_date")))
            .withColumn("period_start", F.explode(period_starts))
            .groupBy(PERIOD_KEY)
            .agg(
                measures.total_encounters(),
                measures.no_shows(),
                F.count_if(is_provider_missing()).alias("missing_provider"),
            )
            .withColumn("no_show_rate", measures.no_show_rate())
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self._periods.next_version():
            self._periods.upsert(batch_df, version=batch_id)
        else:
            # This batch was written before a failure, but must be evaluated to advance Spark's state.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self._periods.read()
