"""Loading, validation and reporting jobs over a directory of tables.

Each job writes its results under ``target``, which defaults to a new path in the shared workspace.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import AS_OF, REPORT_YEAR
from tallyward.plans import load, mart, reporting, validation, workflow
from tallyward.quality.profile import profile_columns
from tallyward.schema import DIAGNOSES, DUMP_FILES, PROVIDERS, get_raw_table
from tallyward.sources import dump
from tallyward.sources.files import join_path
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import read_table
from tallyward.sources.workspace import new_workspace_path
from tallyward.staging.layer import SOURCE_TABLES, stage, verify_and_stage


def load_raw_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the five tables to CSV, load the export as the raw layer, and profile every column."""
    target = target or new_workspace_path(spark, "load")
    export_path = join_path(target, "export")
    load.export_csv(RawLayer.verified(spark, source), export_path)
    return profile_columns(
        load.load_tables(spark, export_path, join_path(target, "raw"), "csv").tables()
    )


def ingest_insert_dump(
    spark: SparkSession, source: str, table: str = "patients", target: str | None = None
) -> DataFrame:
    """Ingest one table from the archived dump files as typed rows with file and line lineage."""
    tuples = dump.read_tuples_from_archive(read_table(spark, source, DUMP_FILES))
    return load.ingest_table(
        tuples, get_raw_table(table), target or new_workspace_path(spark, "ingest")
    )


def load_raw_from_dump(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the archived dump files into the raw tables, and count the tuples by outcome."""
    target = target or new_workspace_path(spark, "load")
    tuples = dump.read_tuples_from_folder(
        spark, _unpack_dump_archive(spark, source, target)
    )
    return load.load_dump(tuples, join_path(target, "raw"))


def run_data_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all audits on the raw tables, write the results, and return every offending record."""
    raw = RawLayer.verified(spark, source, SOURCE_TABLES)
    return validation.validate(raw, target or new_workspace_path(spark, "audits"))


def run_business_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
    as_of: date = AS_OF,
    staging: str | None = None,
) -> DataFrame:
    """Write the staging layer and the fourteen standard reports; return per-report control totals.

    If ``staging`` is the path of an existing staging layer, the reports reuse that layer.
    """
    target = target or new_workspace_path(spark, "reporting")
    layer = verify_and_stage(spark, source, staging, PROVIDERS, DIAGNOSES)
    stored_layer = layer if staging else layer.store(join_path(target, "staging"))
    return reporting.publish_reports(
        stored_layer, join_path(target, "reports"), year, as_of
    )


def report_from_staging(
    spark: SparkSession,
    source: str,
    staging: str | None = None,
    report: str = "provider_scorecard",
    year: int = REPORT_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run one of the fourteen standard reports, by name, against a stored staging layer.

    The report reads only providers and diagnoses from ``source``. If no ``staging`` path is given,
    the layer is first written to a new workspace path.
    """
    build_report = reporting.get_standard_report(report, year, as_of)
    if not staging:
        staging = new_workspace_path(spark, "staging")
        verify_and_stage(spark, source).store(staging)
    return build_report(stage(spark, source, staging))


def build_dashboard_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Write visit facts with patient, provider and calendar dimensions, and return them joined."""
    layer = verify_and_stage(spark, source, staging, PROVIDERS, DIAGNOSES)
    mart_tables = mart.publish_mart(layer, target or new_workspace_path(spark, "mart"))
    return mart.visits_with_dimensions(mart_tables)


def dump_to_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load, audit, stage and report on the archived dump files, and return the yearly report."""
    target = target or new_workspace_path(spark, "workflow")
    return workflow.run_workflow(
        spark, _unpack_dump_archive(spark, source, target), target, year, as_of
    )


def _unpack_dump_archive(spark: SparkSession, source: str, target: str) -> str:
    archive_df = read_table(spark, source, DUMP_FILES)
    return workflow.unpack_if_needed(archive_df, join_path(target, "unpacked"))
