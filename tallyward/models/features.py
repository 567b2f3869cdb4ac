"""Patient features shared by several models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import as_column
from tallyward.functions.text import diagnosis_family


def age_band(as_of: Column | str) -> Column:
    """Bucket patient age at ``as_of`` by decade. The placeholder birth date gets its own bucket."""
    return F.floor((F.year(as_of) - F.year("date_of_birth")) / 10)


def log2_band(count: Column | str) -> Column:
    """Bucket a count on a log2 scale: 0, 1 to 2, 3 to 6, 7 to 14 and so on."""
    return F.floor(F.log2(as_column(count) + 1.5))


def with_diagnosis_features(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add ``diagnosis_traits`` to each patient, one token per ICD code family (at most 260)."""
    family = diagnosis_family("icd_code")
    families = (
        diagnoses.filter(family.isNotNull())
        .groupBy("patient_id")
        .agg(
            F.sort_array(F.collect_set(F.concat(F.lit("diagnosis="), family))).alias(
                "families"
            )
        )
    )
    return (
        patients.join(families, "patient_id", "left")
        .withColumn("diagnosis_traits", F.coalesce("families", F.array()))
        .drop("families")
    )
