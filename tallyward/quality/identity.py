"""Entity resolution for patient records that belong to the same person."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import standardize
from tallyward.operators.graph import label_components
from tallyward.operators.skew import join_skewed

# Sentinel value entered at registration when the birth date is unknown.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)

IDENTITY_COLUMNS = ("first_name", "last_name", "city")


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Assign each raw patient a ``person_id`` (lowest id in its cluster) and ``record_count``.

    Two records match if they share a birth date and at least two of first name, last name and city;
    each connected component is one person. Linking each record to the lowest id with the same match
    key produces the same components without pairwise comparison.
    """
    match_key = ["date_of_birth", "rule", "detail_a", "detail_b"]
    patient_keys = _build_match_keys(patients)
    anchors = (
        patient_keys.groupBy(match_key)
        .agg(F.min("patient_id").alias("anchor_id"), F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )
    matches = join_skewed(patient_keys, anchors, match_key, spread_by="patient_id")
    vertices = patients.select("patient_id")
    edges = matches.select("patient_id", "anchor_id")
    return label_components(vertices, "patient_id", edges, "person_id", "record_count")


def _build_match_keys(patients: DataFrame) -> DataFrame:
    """Return a row per pair of non-empty identity columns per patient with a known birth date."""
    attribute_pairs = [
        F.struct(
            F.lit(rule_id).alias("rule"),
            F.col(col_a).alias("detail_a"),
            F.col(col_b).alias("detail_b"),
        )
        for rule_id, (col_a, col_b) in enumerate(combinations(IDENTITY_COLUMNS, 2))
    ]
    return (
        patients.filter(F.col("date_of_birth") != UNKNOWN_BIRTH_DATE)
        .withColumns({column: standardize(column) for column in IDENTITY_COLUMNS})
        .select("patient_id", "date_of_birth", F.inline(F.array(*attribute_pairs)))
        .filter((F.col("detail_a") != "") & (F.col("detail_b") != ""))
    )
