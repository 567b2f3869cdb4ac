"""Model the cleaned data as a star schema that dashboards can slice without double counting.

The fact table has one row per staged visit, with its bills summed. Diagnoses go in a separate
bridge table, because a patient can have several and joining them to the facts would inflate revenue.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import to_money
from tallyward.operators.relational import union_all
from tallyward.operators.skew import join_skewed
from tallyward.reports import measures
from tallyward.sources.tables import SourceError, write_table, write_tables
from tallyward.staging.layer import VISIT_YEAR, StagingLayer, prepare_year_partitions
from tallyward.staging.rules import with_no_show

FACTS = "fact_visits"
DIMENSION_KEYS = {
    "dim_patients": "patient_id",
    "dim_providers": "provider_id",
    "dim_calendar": "visit_date",
}


def publish_mart(staging: StagingLayer, target: str) -> dict[str, DataFrame]:
    """Write the fact table, three dimensions and diagnosis bridge, and return them by name."""
    facts = write_table(
        prepare_year_partitions(_build_visit_facts(staging)),
        target,
        FACTS,
        partition_by=VISIT_YEAR,
    )
    related_tables = {
        "dim_patients": staging.patients,
        "dim_providers": _build_provider_dimension(staging.providers, facts),
        "dim_calendar": _build_date_dimension(facts),
        "patient_diagnoses": staging.diagnoses.dropna().distinct(),
    }
    mart = {FACTS: facts, **write_tables(related_tables, target)}
    verify_mart(mart)
    return mart


def verify_mart(mart: Mapping[str, DataFrame]) -> None:
    """Raise ``SourceError`` unless every fact matches exactly one row of each dimension."""

    def check_dimension(name: str, key: str) -> DataFrame:
        unique_keys = mart[name].groupBy(key).count().filter(F.col("count") == 1)
        unmatched_keys = (
            mart[FACTS].select(key).distinct().join(unique_keys, key, "left_anti")
        )
        return unmatched_keys.select(F.lit(name).alias("dimension")).distinct()

    invalid_dimensions = union_all(
        check_dimension(name, key) for name, key in DIMENSION_KEYS.items()
    ).collect()
    if invalid_dimensions:
        names = ", ".join(sorted(name for (name,) in invalid_dimensions))
        raise SourceError(f"Some visits do not match exactly one row of {names}")


def visits_with_dimensions(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Join each fact to the dimension attributes that dashboards use most."""
    joined_df = facts = mart[FACTS]
    for name, key in DIMENSION_KEYS.items():
        joined_df = join_skewed(
            joined_df, mart[name], [key], spread_by="encounter_id", sample_from=facts
        )
    return joined_df.select(
        *("encounter_id", "visit_date", "quarter"),
        *("patient_id", "city", "insurance_type"),
        *("provider_id", "role", "provider_listed"),
        *("no_show", "bill_count", "total_billed", "total_revenue"),
    )


def _build_visit_facts(staging: StagingLayer) -> DataFrame:
    bill_totals = staging.valid_bills.groupBy("encounter_id").agg(
        F.count("*").alias("bill_count"),
        measures.total_billed(),
        measures.total_revenue(),
    )
    return (
        with_no_show(staging.encounters)
        .join(bill_totals, "encounter_id", "left")
        .withColumn("bill_count", F.zeroifnull("bill_count"))
        .withColumns(
            {column: to_money(column) for column in ("total_billed", "total_revenue")}
        )
    )


def _build_provider_dimension(providers: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the listed providers, plus a placeholder row for each one found only in visits."""
    unlisted_df = (
        facts.select("provider_id")
        .distinct()
        .join(providers, "provider_id", "left_anti")
    )
    return providers.withColumn("provider_listed", F.lit(True)).unionByName(
        unlisted_df.withColumn("provider_listed", F.lit(False)),
        allowMissingColumns=True,
    )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per day from the first visit date to the last."""
    days = facts.agg(
        F.sequence(F.unix_date(F.min("visit_date")), F.unix_date(F.max("visit_date")))
    )
    return (
        days.select(F.explode(days[0]).alias("day"))
        .select(F.date_from_unix_date("day").alias("visit_date"))
        .withColumns(
            {part.__name__: part("visit_date") for part in (F.year, F.quarter, F.month)}
        )
    )
