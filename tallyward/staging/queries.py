"""Staging jobs that read from a folder of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import AS_OF
from tallyward.sources.workspace import new_workspace_path
from tallyward.staging.deidentify import publish_deidentified
from tallyward.staging.layer import stage, verify_and_stage
from tallyward.staging.secret import resolve_site_secret


def stg_patients(spark: SparkSession, source: str) -> DataFrame:
    """Return all patients with standardized city names."""
    return stage(spark, source).patients


def stg_encounters(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated visits that have a provider and occur on or after the intake date."""
    return stage(spark, source).encounters


def stg_billing(spark: SparkSession, source: str) -> DataFrame:
    """Return bills that reference an existing encounter and were not overpaid."""
    return stage(spark, source).billing


def staging_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count of each staged table without storing the tables."""
    return stage(spark, source).row_counts()


def materialize_staging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the staged tables in a folder or a database, and return their row counts.

    A source with a missing table or column is rejected before anything is written.
    """
    if target and database:
        raise ValueError("Give a target folder or a database, not both")
    staging = verify_and_stage(spark, source)
    if database:
        return staging.store_in_database(database).row_counts()
    return staging.store(target or new_workspace_path(spark, "staging")).row_counts()


def deidentify_patients(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    key_file: str | None = None,
) -> DataFrame:
    """Publish patients and their visits without names, locations, exact dates or real ids."""
    target = target or new_workspace_path(spark, "deidentified")
    secret = resolve_site_secret(spark, key_file)
    return publish_deidentified(verify_and_stage(spark, source), target, secret, as_of)
