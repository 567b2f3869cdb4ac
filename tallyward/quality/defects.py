"""Defect definitions for raw records, shared by all audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.text import tidy
from tallyward.operators.skew import join_skewed, apply_per_key
from tallyward.staging.rules import VISIT_KEY


def is_provider_missing() -> Column:
    return F.isnull("provider_id")


def is_before_intake() -> Column:
    return F.col("visit_date") < F.col("intake_date")


def is_overpaid() -> Column:
    return F.col("amount_paid") > F.col("amount_billed")


def is_amount_missing() -> Column:
    return F.isnull("amount_paid") | F.isnull("amount_billed")


def has_unnormalized_city() -> Column:
    return F.col("city") != tidy("city")


def find_duplicate_visits(encounters: DataFrame) -> DataFrame:
    """Return duplicated visit keys (null-safe) with their count and lowest encounter id."""

    def count_occurrences(visits: DataFrame) -> DataFrame:
        first_id = F.min("encounter_id").alias("first_id")
        return visits.groupBy(VISIT_KEY).agg(
            F.count("*").alias("occurrence_count"), first_id
        )

    return apply_per_key(encounters, VISIT_KEY, count_occurrences).filter(
        F.col("occurrence_count") > 1
    )


def with_duplicate_flag(encounters: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true if the same visit was also imported under a lower id."""

    def add_first_id_by_join(visits: DataFrame) -> DataFrame:
        first_ids = find_duplicate_visits(visits).drop("occurrence_count")
        return join_skewed(
            visits,
            first_ids,
            VISIT_KEY,
            "left",
            spread_by="encounter_id",
            nulls_match=True,
        )

    def add_first_id_by_window(visits: DataFrame) -> DataFrame:
        visit_window = Window.partitionBy(VISIT_KEY)
        return visits.withColumn("first_id", F.min("encounter_id").over(visit_window))

    with_first_id = apply_per_key(
        encounters,
        ["patient_id"],
        add_first_id_by_join,
        if_gathered=add_first_id_by_window,
    )
    is_duplicate = F.col("encounter_id") > F.col("first_id")
    return with_first_id.withColumn("is_repeat", is_duplicate).drop("first_id")
