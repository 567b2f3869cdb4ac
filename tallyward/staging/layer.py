"""The staging layer, either computed on the fly or read from stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.dates import in_year
from tallyward.operators.relational import row_counts
from tallyward.operators.skew import Step
from tallyward.schema import BILLING, ENCOUNTERS, PATIENTS, Table
from tallyward.session import get_shuffle_partitions
from tallyward.sources.files import join_path, read_text, write_text
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import (
    SourceError,
    run_concurrently,
    table_path,
    verify_tables,
    write_table,
)
from tallyward.sources.workspace import materialize
from tallyward.staging import rules

STG_PATIENTS = Table("stg_patients", PATIENTS.fields, PATIENTS.key)
STG_ENCOUNTERS = Table("stg_encounters", ENCOUNTERS.fields, ENCOUNTERS.key)
STG_BILLING = Table("stg_billing", BILLING.fields, BILLING.key)
STAGED_TABLES = (STG_PATIENTS, STG_ENCOUNTERS, STG_BILLING)
SOURCE_TABLES = (PATIENTS, ENCOUNTERS, BILLING)

# Partition column for visits stored in a folder, which lets yearly reports prune other years.
VISIT_YEAR = "visit_year"
# Marker file with each table's file count, written once all three tables are complete.
FILE_COUNT_MARKER = "_file_count"

# In a database, visits and bills are bucketed identically, so reports join them without a shuffle.
BUCKET_COLUMNS = {
    STG_PATIENTS.name: "patient_id",
    STG_ENCOUNTERS.name: "encounter_id",
    STG_BILLING.name: "encounter_id",
}


class StagingLayer:
    """Cleaned views of a raw layer. Providers and diagnoses need no cleaning and pass through."""

    def __init__(self, raw: RawLayer):
        self.raw = raw
        self._shares_billed_visits = False

    @cached_property
    def patients(self) -> DataFrame:
        return rules.stage_patients(self.raw.patients)

    @cached_property
    def encounters(self) -> DataFrame:
        return rules.stage_encounters(self.raw.encounters, self.raw.patients)

    @cached_property
    def billing(self) -> DataFrame:
        return rules.stage_billing(self.raw.billing, self.raw.encounters)

    @property
    def providers(self) -> DataFrame:
        return self.raw.providers

    @property
    def diagnoses(self) -> DataFrame:
        return self.raw.diagnoses

    @cached_property
    def visits(self) -> DataFrame:
        """Staged encounters with the ``no_show`` flag."""
        return rules.staged_visits(self.raw.encounters, self.raw.patients)

    @cached_property
    def visits_with_payer(self) -> DataFrame:
        """``visits`` with ``insurance_type`` from the patient record."""
        payers = self.patients.select("patient_id", "insurance_type")
        return rules.join_patients(
            self.visits, payers, sample_from=self._scanned_encounters
        )

    @cached_property
    def billed_visits(self) -> DataFrame:
        """``visits`` with one row per staged bill. Revenue is the sum of ``amount_paid``."""
        return rules.join_visits_to_bills(self.visits, self._bills)

    @cached_property
    def visits_with_payments(self) -> DataFrame:
        """One row per visit, with the total ``amount_paid`` of its staged bills (null if none)."""
        total_paid = F.sum("amount_paid").alias("amount_paid")
        payments = self.valid_bills.groupBy("encounter_id").agg(total_paid)
        return self.visits.join(payments, "encounter_id", "left")

    @property
    def valid_bills(self) -> DataFrame:
        """Bills with valid amounts, for joining to visits. May include orphans, which the join drops."""
        return self._bills.filter(rules.has_valid_amounts())

    def visits_in(self, year: int) -> DataFrame:
        return self.visits.filter(in_year("visit_date", year))

    def billed_visits_in(self, year: int) -> DataFrame:
        if self._shares_billed_visits:
            return self.billed_visits.filter(in_year("visit_date", year))
        return rules.join_visits_to_bills(self.visits_in(year), self._bills)

    def per_patient(self, visits: DataFrame, transform: Step) -> DataFrame:
        """Apply a per-patient transformation to visits from this layer, keeping tasks small."""
        return rules.per_patient(
            visits, transform, self._scanned_encounters, self.patients
        )

    @cached_property
    def _scanned_encounters(self) -> DataFrame:
        return self.raw.encounters

    @cached_property
    def _bills(self) -> DataFrame:
        """The bills to join to visits. Raw bills are sufficient and avoid a separate orphan check."""
        return self.raw.billing

    def sharing_billed_visits(self, *columns: str) -> StagingLayer:
        """Return a copy with only ``columns`` of ``billed_visits``, materialized for reports to reuse."""
        layer = copy(self)
        layer.billed_visits = materialize(self.billed_visits.select(*columns))
        layer._shares_billed_visits = True
        return layer

    def tables(self) -> dict[str, DataFrame]:
        return {
            STG_PATIENTS.name: self.patients,
            STG_ENCOUNTERS.name: self.encounters,
            STG_BILLING.name: self.billing,
        }

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of the three staged tables."""
        return row_counts(self.tables(), "table_name", "row_count")

    def store(self, folder: str) -> StoredStagingLayer:
        """Rebuild the staged tables in a folder."""
        tables = self.tables()
        spark = self.patients.sparkSession

        def write(name: str) -> DataFrame:
            if name == STG_ENCOUNTERS.name:
                return write_table(
                    prepare_year_partitions(tables[name]),
                    folder,
                    name,
                    partition_by=VISIT_YEAR,
                )
            return write_table(tables[name], folder, name)

        stored_tables = dict(zip(tables, run_concurrently(spark, write, tables)))
        for name, df in stored_tables.items():
            write_text(
                spark, _file_count_marker_path(folder, name), str(len(df.inputFiles()))
            )
        return StoredStagingLayer(self.raw, stored_tables)

    def store_in_database(
        self, database: str, num_buckets: int | None = None
    ) -> StoredStagingLayer:
        """Rebuild the staged tables as bucketed catalog tables, creating the database if needed.

        ``num_buckets`` defaults to the session's number of shuffle partitions. Buckets cannot be
        split on read, so prefer a folder if bills are heavily skewed by encounter id.
        """
        tables = self.tables()
        spark = self.patients.sparkSession
        num_buckets = num_buckets or get_shuffle_partitions(spark)
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})

        def save(name: str) -> None:
            bucket_column = BUCKET_COLUMNS[name]
            writer = (
                tables[name]
                .repartition(num_buckets, bucket_column)
                .write.bucketBy(num_buckets, bucket_column)
            )
            writer.sortBy(bucket_column).saveAsTable(
                f"{database}.{name}", "parquet", "overwrite"
            )

        run_concurrently(spark, save, tables)
        return StoredStagingLayer.from_database(spark, database, self.raw)


class StoredStagingLayer(StagingLayer):
    """A staging layer backed by tables that have already been cleaned and stored."""

    def __init__(self, raw: RawLayer, stored_tables: Mapping[str, DataFrame]):
        super().__init__(raw)
        self.patients = stored_tables[STG_PATIENTS.name]
        self._partitioned = stored_tables[STG_ENCOUNTERS.name]
        self.encounters = self._scanned_encounters = self._partitioned.drop(VISIT_YEAR)
        self.billing = self._bills = stored_tables[STG_BILLING.name]
        self.visits = rules.with_no_show(self.encounters)

    def visits_in(self, year: int) -> DataFrame:
        if VISIT_YEAR not in self._partitioned.columns:
            return super().visits_in(year)
        year_encounters = self._partitioned.filter(F.col(VISIT_YEAR) == year)
        return rules.with_no_show(year_encounters.drop(VISIT_YEAR))

    def verify(self) -> None:
        """Raise if patient counts differ or a staged table has more rows than its raw table."""
        raw_tables = {
            table.name: self.raw.table(table)
            for table in (PATIENTS, ENCOUNTERS, BILLING)
        }
        counts = dict(
            row_counts(
                {**raw_tables, **self.tables()}, "table_name", "row_count"
            ).collect()
        )
        dropped_counts = {
            name: counts[name] - counts[f"stg_{name}"] for name in raw_tables
        }
        if dropped_counts[PATIENTS.name] != 0 or min(dropped_counts.values()) < 0:
            raise SourceError(
                f"The staged tables do not belong to the raw ones: {counts}"
            )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, raw: RawLayer
    ) -> StoredStagingLayer:
        """Load the stored tables. Raise if any is missing, partially written or lacks a column."""

        def load_table(table: Table) -> tuple[str, DataFrame]:
            if file_count := read_text(
                spark, _file_count_marker_path(folder, table.name)
            ):
                df = spark.read.schema(table.schema).parquet(
                    table_path(folder, table.name)
                )
            if not file_count or int(file_count) != len(df.inputFiles()):
                raise SourceError(
                    f"Table {table.name} in {folder} is missing or half written"
                )
            if int(file_count):
                verify_tables(spark, folder, [table])
            return table.name, df

        return cls(raw, dict(run_concurrently(spark, load_table, STAGED_TABLES)))

    @classmethod
    def from_database(
        cls, spark: SparkSession, database: str, raw: RawLayer
    ) -> StoredStagingLayer:
        return cls(
            raw, {name: spark.table(f"{database}.{name}") for name in BUCKET_COLUMNS}
        )


def stage(spark: SparkSession, source: str, staging: str | None = None) -> StagingLayer:
    """Return a lazy staging layer over the raw tables in ``source``, without writing anything.

    If ``staging`` is the folder of a stored layer, the three staged tables are read from there.
    """
    raw = RawLayer.read(spark, source)
    return (
        StoredStagingLayer.from_folder(spark, staging, raw)
        if staging
        else StagingLayer(raw)
    )


def verify_and_stage(
    spark: SparkSession, source: str, staging: str | None = None, *extra_tables: Table
) -> StagingLayer:
    """Validate the source tables before calling ``stage``, for jobs that overwrite their output.

    ``extra_tables`` lists any unstaged tables that the job also reads.
    """
    verify_tables(
        spark, source, extra_tables if staging else SOURCE_TABLES + extra_tables
    )
    return stage(spark, source, staging)


def prepare_year_partitions(visits: DataFrame) -> DataFrame:
    """Add the ``VISIT_YEAR`` partition column and sort so each output file is in date order."""
    visits_with_year = visits.withColumn(VISIT_YEAR, F.year("visit_date"))
    return visits_with_year.sortWithinPartitions(VISIT_YEAR, "visit_date")


def _file_count_marker_path(folder: str, name: str) -> str:
    return join_path(table_path(folder, name), FILE_COUNT_MARKER)
