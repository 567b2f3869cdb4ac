"""Rebuild the stored staging layer from deliveries of raw tables, rejecting incomplete ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.files import exists
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import IncompleteSourceError, read_table, table_path
from tallyward.staging.layer import SOURCE_TABLES, STAGED_TABLES, StagingLayer

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "delivery int, table_name string, missing_columns string, accepted boolean, staged_rows long"


def stage_deliveries(
    spark: SparkSession, deliveries: Sequence[str], target: str
) -> DataFrame:
    """Stage each folder of raw tables into ``target`` in order, and return the outcome per table.

    A delivery with a missing table or declared column is rejected entirely and changes nothing.
    ``staged_rows`` is the target table's row count after each attempt.
    """
    outcomes = []
    for delivery_number, source in enumerate(deliveries, 1):
        missing = {}
        try:
            StagingLayer(RawLayer.verified(spark, source, SOURCE_TABLES)).store(target)
        except IncompleteSourceError as error:
            log.warning("Refused delivery %d: %s", delivery_number, error)
            missing = error.missing
        for raw_table, staged_table in zip(SOURCE_TABLES, STAGED_TABLES):
            table_exists = exists(spark, table_path(target, staged_table.name))
            row_count = (
                read_table(spark, target, staged_table).count() if table_exists else 0
            )
            missing_columns = ",".join(missing.get(raw_table.name, [])) or None
            outcomes.append(
                (
                    delivery_number,
                    raw_table.name,
                    missing_columns,
                    not missing,
                    row_count,
                )
            )
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
