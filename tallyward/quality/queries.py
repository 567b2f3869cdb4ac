"""Entry points that run each data quality check on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.quality import (
    audits,
    bill_review,
    cities,
    constraints,
    exceptions,
    identity,
    impact,
)
from tallyward.schema import BILLING, EXPORT_ROWS, PATIENTS
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import read_table
from tallyward.staging.layer import stage


def missing_provider(spark: SparkSession, source: str) -> DataFrame:
    """Return visits logged without a provider, for administrative review."""
    return audits.missing_provider(RawLayer.read(spark, source))


def visits_before_intake(spark: SparkSession, source: str) -> DataFrame:
    """Return visits dated before the patient's intake."""
    return audits.visits_before_intake(RawLayer.read(spark, source))


def duplicate_encounters(spark: SparkSession, source: str) -> DataFrame:
    """Return visits that were imported more than once under different ids."""
    return audits.duplicate_encounters(RawLayer.read(spark, source))


def overpaid_bills(spark: SparkSession, source: str) -> DataFrame:
    """Return bills paid above the billed amount, with the overpayment amount."""
    return audits.overpaid_bills(RawLayer.read(spark, source))


def orphaned_bills(spark: SparkSession, source: str) -> DataFrame:
    """Return bills with no matching encounter."""
    return audits.orphaned_bills(RawLayer.read(spark, source))


def raw_city_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct city values in the raw patient records."""
    return audits.raw_city_values(RawLayer.read(spark, source))


def standardized_city_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct city values after standardization."""
    return audits.standardized_city_values(RawLayer.read(spark, source))


def data_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the records with each of the six defect types that staging cleans."""
    return audits.data_quality_summary(RawLayer.read(spark, source))


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count null and duplicate primary keys in an export before it is loaded."""
    return constraints.check_primary_keys(read_table(spark, source, EXPORT_ROWS))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count visits and diagnoses that reference a patient missing from the export."""
    return constraints.check_foreign_keys(read_table(spark, source, EXPORT_ROWS))


def check_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Count the values in each export column that are too long or have the wrong type."""
    return constraints.check_column_types(read_table(spark, source, EXPORT_ROWS))


def visit_validity_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """Return visits before provider hire, after patient discharge, or with an unknown provider."""
    return exceptions.visit_validity_exceptions(RawLayer.read(spark, source))


def billing_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """Return staged visits with no bill, multiple bills, a payer mismatch or a paid no-show."""
    return exceptions.billing_exceptions(stage(spark, source))


def quality_trend_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count defects by month and department."""
    return impact.quality_trend_by_month(RawLayer.read(spark, source))


def staging_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the visits, bills and payments that each cleaning rule excludes from reports."""
    return impact.staging_reconciliation(RawLayer.read(spark, source))


def patient_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster patient records that belong to the same person."""
    return identity.patient_identity_clusters(read_table(spark, source, PATIENTS))


def city_name_repair(spark: SparkSession, source: str) -> DataFrame:
    """Map abbreviated and misspelled cities, which staging does not merge, to canonical names."""
    return cities.city_name_repair(read_table(spark, source, PATIENTS))


def billing_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank bills by anomaly score relative to their payer, visit type and provider."""
    return bill_review.billing_anomaly_scores(RawLayer.read(spark, source))


def billing_review_sample(
    spark: SparkSession, source: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of bills for review, stratified by payer and payment status."""
    return bill_review.billing_review_sample(
        read_table(spark, source, BILLING), size, seed
    )
