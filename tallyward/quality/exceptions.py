"""Exception reports for data quality issues that the cleaning rules do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import to_money
from tallyward.operators.relational import explode_matching_labels
from tallyward.operators.skew import join_skewed
from tallyward.sources.raw import RawLayer
from tallyward.staging.layer import StagingLayer
from tallyward.staging.rules import join_patients


def visit_validity_exceptions(raw: RawLayer) -> DataFrame:
    """Return raw visits before provider hire, after patient discharge, or with an unknown provider.

    ``days_off`` is the number of days by which a visit falls outside the valid date range.
    """
    providers = raw.providers.select(
        "provider_id", "hire_date", F.lit(True).alias("listed")
    )
    discharges = raw.patients.select("patient_id", "discharge_date").dropna()
    visits = join_skewed(
        raw.encounters, providers, ["provider_id"], "left", spread_by="encounter_id"
    )
    days_before_hire = F.datediff("hire_date", "visit_date")
    days_after_discharge = F.datediff("visit_date", "discharge_date")
    issues = {
        "before_hire": days_before_hire > 0,
        "after_discharge": days_after_discharge > 0,
        "unknown_provider": F.isnotnull("provider_id") & F.isnull("listed"),
    }
    is_before_hire = F.col("issue") == "before_hire"
    is_after_discharge = F.col("issue") == "after_discharge"
    days_out_of_range = F.when(is_before_hire, days_before_hire).when(
        is_after_discharge, days_after_discharge
    )
    return (
        join_patients(visits, discharges, "left", sample_from=raw.encounters)
        .withColumn("issue", explode_matching_labels(issues))
        .withColumn("days_off", days_out_of_range)
        .select(
            "encounter_id",
            "issue",
            "patient_id",
            "provider_id",
            "visit_date",
            "days_off",
        )
    )


def billing_exceptions(staging: StagingLayer) -> DataFrame:
    """Return staged visits with no bill, multiple bills, a payer mismatch or a paid no-show.

    All raw bills are included regardless of amount. They are aggregated to one row per visit before
    the join: a mismatch exists if and only if the min or max billed payer differs from the visit's.
    """
    bill_stats = staging.raw.billing.groupBy("encounter_id").agg(
        F.count("*").alias("bill_count"),
        F.sum("amount_paid").alias("total_paid"),
        F.max("amount_paid").alias("highest_payment"),
        F.min("insurance_type").alias("least_payer"),
        F.max("insurance_type").alias("greatest_payer"),
    )
    payer = F.col("insurance_type")
    issues = {
        "unbilled": F.isnull("bill_count"),
        "multiple_bills": F.col("bill_count") > 1,
        "payer_mismatch": (F.col("least_payer") != payer)
        | (F.col("greatest_payer") != payer),
        "paid_no_show": F.col("no_show") & (F.col("highest_payment") > 0),
    }
    return staging.visits_with_payer.join(bill_stats, "encounter_id", "left").select(
        "encounter_id",
        explode_matching_labels(issues).alias("issue"),
        F.zeroifnull("bill_count").alias("bill_count"),
        to_money("total_paid").alias("total_paid"),
    )
