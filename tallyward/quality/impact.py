"""Defect trends and raw-to-staging reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_start
from tallyward.functions.numbers import MONEY
from tallyward.operators.relational import first_matching_label
from tallyward.operators.sizing import join_repartitioned, estimate_partitions
from tallyward.operators.skew import apply_per_key
from tallyward.quality import defects
from tallyward.sources.raw import RawLayer
from tallyward.staging.rules import join_patients


def _enrich_encounters(raw: RawLayer) -> DataFrame:
    """Add ``is_repeat``, ``intake_date`` and ``known_patient`` to all raw encounters."""
    intakes = raw.patients.select(
        "patient_id", "intake_date", F.lit(True).alias("known_patient")
    )
    flagged = defects.with_duplicate_flag(raw.encounters)
    return join_patients(flagged, intakes, "left", sample_from=raw.encounters)


def quality_trend_by_month(raw: RawLayer) -> DataFrame:
    """Count raw encounters by month and department: in total, per defect and with any defect."""
    overpaid = (
        raw.billing.filter(defects.is_overpaid()).select("encounter_id").distinct()
    )
    flags = {
        "missing_provider": defects.is_provider_missing(),
        "before_intake": defects.is_before_intake(),
        "duplicates": F.col("is_repeat"),
        "overpaid": F.col("has_overpaid_bill"),
    }
    return (
        _enrich_encounters(raw)
        .join(
            overpaid.withColumn("has_overpaid_bill", F.lit(True)),
            "encounter_id",
            "left",
        )
        .groupBy(month_start("visit_date").alias("month_start"), "department")
        .agg(
            F.count("*").alias("total_encounters"),
            *(F.count_if(flag).alias(name) for name, flag in flags.items()),
            F.count_if(F.greatest(*flags.values())).alias("flagged"),
        )
    )


def staging_reconciliation(raw: RawLayer) -> DataFrame:
    """Count raw visits and bills by outcome, attributing exclusions to the first failed rule.

    Both tables are reconciled in one pass. Bills are aggregated per encounter, so the full outer
    join yields exactly one row per visit, plus one per unknown encounter that bills reference.
    """
    visit_outcome = first_matching_label(
        {
            "unknown_patient": F.isnull("known_patient"),
            "missing_provider": defects.is_provider_missing(),
            "missing_date": F.isnull("visit_date") | F.isnull("intake_date"),
            "visit_before_intake": defects.is_before_intake(),
            "duplicate_encounter": F.col("is_repeat"),
        },
        otherwise="staged",
    )
    visits = _enrich_encounters(raw).select(
        "encounter_id", visit_outcome.alias("visit")
    )

    amount_classes = {
        "missing_amount": defects.is_amount_missing(),
        "overpaid_bill": defects.is_overpaid(),
        "reported": ~defects.is_overpaid(),
    }
    agg_exprs = {}
    for name, condition in amount_classes.items():
        agg_exprs[f"{name}_rows"] = F.count_if(condition)
        agg_exprs[f"{name}_paid"] = F.sum(F.when(condition, F.col("amount_paid")))

    def aggregate_bills(billing: DataFrame) -> DataFrame:
        return billing.groupBy("encounter_id").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )

    num_partitions = estimate_partitions(raw.encounters, raw.billing)
    bill_totals = apply_per_key(
        raw.billing, ["encounter_id"], aggregate_bills, partitions=num_partitions
    )

    outcome_structs = [
        _build_outcome_struct(
            "encounters", F.col("visit"), F.col("visits"), F.lit(None)
        )
    ] + [
        _build_outcome_struct(
            "billing",
            _classify_bill_outcome(name),
            F.col(f"{name}_rows"),
            F.col(f"{name}_paid"),
        )
        for name in amount_classes
    ]
    return (
        join_repartitioned(
            visits, bill_totals, ["encounter_id"], "full", num_partitions
        )
        .groupBy("visit")
        .agg(
            F.count("visit").alias("visits"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
        .select(F.inline(F.array(*outcome_structs)))
        .filter(F.col("rows") > 0)
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("paid").cast(MONEY).alias("total_paid"),
        )
    )


def _classify_bill_outcome(amount_class: str) -> Column:
    """Return the outcome label for bills in an amount class, given their ``visit`` outcome."""
    overrides = {"orphaned_bill": F.isnull("visit")}
    if amount_class == "reported":
        overrides["visit_not_staged"] = F.col("visit") != "staged"
    return first_matching_label(overrides, otherwise=amount_class)


def _build_outcome_struct(
    table_name: str, outcome: Column, row_count: Column, total_paid: Column
) -> Column:
    return F.struct(
        F.lit(table_name).alias("table_name"),
        outcome.alias("outcome"),
        row_count.alias("rows"),
        total_paid.cast(MONEY).alias("paid"),
    )
