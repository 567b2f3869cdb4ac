"""De-identify patients and visits for analysis by removing names, locations, exact dates and ids."""

from __future__ import annotations

import hashlib
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.defaults import AS_OF
from tallyward.sources.tables import write_table
from tallyward.staging.layer import StagingLayer

PATIENTS_TABLE = "deidentified_patients"
VISITS_TABLE = "deidentified_visits"

# At or above this age, even the birth year is considered identifying (HIPAA Safe Harbor).
IDENTIFYING_AGE = 90

SHA256_BLOCK_BYTES = 64
HMAC_MASKS = {"inner": 0x36, "outer": 0x5C}


class Tokenizer:
    """Pseudonymizes ids with HMAC-SHA256 (RFC 2104) using a secret key.

    The key is passed to the job as a DataFrame row rather than as a literal, which keeps it out of
    query plans and event logs.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("The secret must not be empty")
        key = secret.encode()
        if len(key) > SHA256_BLOCK_BYTES:
            key = hashlib.sha256(key).digest()
        key = key.ljust(SHA256_BLOCK_BYTES, b"\0")
        pads = {
            name: bytes(byte ^ mask for byte in key)
            for name, mask in HMAC_MASKS.items()
        }
        self._pads = spark.createDataFrame(pa.table({"pads": [pads]})).scalar()

    def token(self, id_column: str) -> Column:
        """Tokenize an id column. The same id in different columns yields unrelated tokens."""
        message = F.concat(
            F.lit(f"{id_column}:"), F.col(id_column).cast("string")
        ).cast("binary")
        inner_digest = F.unhex(F.sha2(F.concat(self._pads["inner"], message), 256))
        return F.sha2(F.concat(self._pads["outer"], inner_digest), 256)


def deidentified_visits(encounters: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ids, generalize visit dates to years, and sort so that row order leaks neither."""
    visits = encounters.select(
        tokenizer.token("patient_id").alias("patient_token"),
        tokenizer.token("provider_id").alias("provider_token"),
        F.year("visit_date").alias("visit_year"),
        "visit_type",
        "department",
        "duration_minutes",
        "show_status",
    )
    return visits.sortWithinPartitions(visits.columns)


def deidentified_patients(
    patients: DataFrame, tokenizer: Tokenizer, as_of: date
) -> DataFrame:
    """Tokenize patient ids, generalize dates to years, and suppress the birth year for ages 90+."""
    has_identifying_age = F.year("date_of_birth") <= as_of.year - IDENTIFYING_AGE
    return patients.select(
        tokenizer.token("patient_id").alias("patient_token"),
        F.when(~has_identifying_age, F.year("date_of_birth")).alias("birth_year"),
        has_identifying_age.alias("age_90_plus"),
        "gender",
        "insurance_type",
        "referral_source",
        F.year("intake_date").alias("intake_year"),
        F.year("discharge_date").alias("discharge_year"),
        "discharge_reason",
    )


def publish_deidentified(
    staging: StagingLayer, target: str, secret: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the de-identified visits and patients, and return the written patients table.

    ``total_encounters`` is computed from the written visits to keep the two tables consistent.
    """
    tokenizer = Tokenizer(staging.patients.sparkSession, secret)
    visits = write_table(
        deidentified_visits(staging.encounters, tokenizer), target, VISITS_TABLE
    )
    encounter_counts = visits.groupBy("patient_token").agg(
        F.count("*").alias("total_encounters")
    )
    patients = (
        deidentified_patients(staging.patients, tokenizer, as_of)
        # Shuffle by token, since the source row order would leak the real ids.
        .repartition("patient_token")
        .join(encounter_counts, "patient_token", "left")
        .fillna({"total_encounters": 0})
        .sortWithinPartitions("patient_token")
    )
    return write_table(patients, target, PATIENTS_TABLE)
