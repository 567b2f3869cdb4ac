"""Reports by diagnosis code. Diagnoses are recorded per patient, not per visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import money_sum
from tallyward.functions.text import diagnosis_family
from tallyward.operators.overlap import count_shared_members
from tallyward.reports import measures
from tallyward.staging.layer import StagingLayer


def revenue_by_diagnosis(staging: StagingLayer) -> DataFrame:
    """Return patient count, revenue and mean payment per code, highest revenue first.

    A patient's visits count in full for each of their diagnosis rows, including duplicates, so
    revenue sums to more than the clinic total. Both sides are pre-aggregated to avoid a
    many-to-many join between visits and diagnoses.
    """
    patient_totals = measures.aggregate_billed_visits(
        staging.billed_visits, "patient_id"
    )
    diagnosis_count = F.col("count")
    return (
        staging.diagnoses.groupBy("patient_id", "icd_code")
        .count()
        .join(patient_totals, "patient_id")
        .groupBy("icd_code")
        .agg(
            F.count("*").alias("patient_count"),
            money_sum(diagnosis_count * F.col("total_revenue")).alias("total_revenue"),
            F.sum(diagnosis_count * F.col("total_encounters")).alias(
                "total_encounters"
            ),
        )
        .withColumn("avg_revenue_per_encounter", measures.revenue_per_encounter(1))
        .drop("total_encounters")
        .orderBy(F.desc("total_revenue"), "icd_code")
    )


def revenue_by_diagnosis_family(staging: StagingLayer) -> DataFrame:
    """Allocate revenue to diagnosis families so that it sums to the clinic total.

    A patient's visits and revenue are split evenly across their distinct families. Patients
    without a parseable code are grouped under a null family.
    """
    # A family is a letter and a digit, so each collected set has at most 260 elements.
    families = staging.diagnoses.groupBy("patient_id").agg(
        F.collect_set(diagnosis_family("icd_code")).alias("families")
    )
    family_count = F.greatest(F.array_size("families"), F.lit(1))
    mean_payment = F.col("allocated_revenue") / F.col("allocated_encounters")
    return (
        measures.aggregate_billed_visits(staging.billed_visits, "patient_id")
        .join(families, "patient_id", "left")
        .withColumn("diagnosis_family", F.explode_outer("families"))
        .groupBy("diagnosis_family")
        .agg(
            F.count("*").alias("patient_count"),
            F.sum(F.col("total_encounters") / family_count).alias(
                "allocated_encounters"
            ),
            F.sum(F.col("total_revenue").cast("double") / family_count).alias(
                "allocated_revenue"
            ),
        )
        .withColumn("avg_revenue_per_encounter", mean_payment)
    )


def diagnosis_pairs(staging: StagingLayer) -> DataFrame:
    """Return code pairs that co-occur in patients. ``lift`` > 1 means more often than by chance."""
    patient_codes = (
        staging.diagnoses.select("icd_code", "patient_id").dropna().distinct()
    )
    code_counts = patient_codes.groupBy("icd_code").count()
    population = patient_codes.agg(F.count_distinct("patient_id")).scalar()
    marginal_product = F.col("patients_a").cast("double") * F.col("patients_b")
    return (
        count_shared_members(patient_codes.toDF("owner", "member"))
        .toDF("code_a", "code_b", "patient_count")
        .join(code_counts.toDF("code_a", "patients_a"), "code_a")
        .join(code_counts.toDF("code_b", "patients_b"), "code_b")
        .withColumn(
            "lift",
            F.col("patient_count").cast("double") * population / marginal_product,
        )
        .select("code_a", "code_b", "patient_count", "patients_a", "patients_b", "lift")
    )
