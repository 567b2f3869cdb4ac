"""Resumable end-to-end pipeline from a directory of dump files to the final reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.defaults import AS_OF, REPORT_YEAR
from tallyward.plans.load import load_dump
from tallyward.plans.reporting import publish_reports
from tallyward.plans.validation import validate
from tallyward.sources.dump import read_tuples_from_folder, unpack_archive
from tallyward.sources.files import join_path, read_text, write_text
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import run_concurrently, table_path, write_table
from tallyward.staging.layer import StagingLayer, StoredStagingLayer

log = logging.getLogger(__name__)

BUILD_MARKER = "_built_from"


def run_workflow(
    spark: SparkSession,
    dumps: str,
    target: str,
    year: int = REPORT_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load, audit, stage and report into four subfolders of ``target``; return the yearly report.

    Each step records its input fingerprint in a marker file. A restart skips steps already
    completed for the same dump files and parameters, and rebuilds the others from scratch.
    """
    input_fingerprint = fingerprint(
        spark.read.format("binaryFile")
        .load(dumps, recursiveFileLookup=True)
        .drop("content")
    )
    raw = RawLayer.read(spark, join_path(target, "raw"))

    def load_raw(folder: str) -> None:
        write_table(
            load_dump(read_tuples_from_folder(spark, dumps), folder),
            folder,
            "load_counts",
        )

    def build_staging(folder: str) -> None:
        stored_layer = StagingLayer(raw).store(folder)
        stored_layer.verify()
        write_table(stored_layer.row_counts(), folder, "row_counts")

    def build_reports(folder: str) -> None:
        staging = StoredStagingLayer.from_folder(
            spark, join_path(target, "staging"), raw
        )
        write_table(
            publish_reports(staging, folder, year, as_of), folder, "control_totals"
        )

    def run_audits() -> None:
        build_if_needed(
            spark,
            join_path(target, "audits"),
            input_fingerprint,
            lambda folder: validate(raw, folder),
        )

    def stage_and_report() -> None:
        build_if_needed(
            spark, join_path(target, "staging"), input_fingerprint, build_staging
        )
        build_if_needed(
            spark,
            join_path(target, "reports"),
            f"{input_fingerprint}, {year}, as of {as_of}",
            build_reports,
        )

    build_if_needed(spark, join_path(target, "raw"), input_fingerprint, load_raw)
    run_concurrently(spark, lambda branch: branch(), [run_audits, stage_and_report])
    return spark.read.parquet(
        table_path(join_path(target, "reports"), "yearly_performance")
    )


def unpack_if_needed(dump_files: DataFrame, folder: str) -> str:
    """Unpack an archive table of dump files into ``folder``, unless it is already up to date."""
    unpack = partial(unpack_archive, dump_files)
    build_if_needed(dump_files.sparkSession, folder, fingerprint(dump_files), unpack)
    return folder


def build_if_needed(
    spark: SparkSession, folder: str, built_from: str, build: Callable[[str], object]
) -> None:
    """Run ``build(folder)``, unless its marker shows a completed build for the same inputs."""
    marker_path = join_path(folder, BUILD_MARKER)
    if read_text(spark, marker_path) == built_from:
        log.info("%s is up to date", folder)
        return
    write_text(spark, marker_path, "unfinished")
    build(folder)
    write_text(spark, marker_path, built_from)


def fingerprint(files_df: DataFrame) -> str:
    """Return the file count and hash of a file listing as a string, for change detection."""
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return f"{count} files, digest {digest}"
