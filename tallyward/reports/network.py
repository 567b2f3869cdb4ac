"""Graph reports on providers connected by shared patients."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.graph import label_components, page_rank
from tallyward.operators.ordered import BlockedWindow
from tallyward.operators.overlap import find_overlapping_sets
from tallyward.sources.workspace import materialize
from tallyward.staging.layer import StagingLayer


def provider_care_teams(
    staging: StagingLayer, min_shared: int = 3, min_fraction: float = 0.1
) -> DataFrame:
    """Group providers into teams whose members could cover for each other.

    Two providers are linked if they share at least ``min_shared`` patients and these make up at
    least ``min_fraction`` of each one's patients. A team is a connected component, identified by
    its lowest provider id.
    """
    panels = materialize(
        staging.visits.select("provider_id", "patient_id")
        .distinct()
        .toDF("owner", "member")
    )
    panel_sizes = panels.groupBy("owner").agg(F.count("*").alias("patient_count"))
    relative_threshold = F.ceil(
        F.col("patient_count") * F.lit(Decimal(str(min_fraction)))
    )
    min_overlap = (
        F.greatest(F.lit(min_shared), relative_threshold).cast("long").alias("need")
    )
    edges = materialize(
        find_overlapping_sets(panels, panel_sizes.select("owner", min_overlap))
    )

    endpoints = edges.select(F.explode(F.array("owner_a", "owner_b")).alias("owner"))
    degrees = endpoints.groupBy("owner").agg(F.count("*").alias("linked_providers"))
    providers = (
        panel_sizes.join(degrees, "owner", "left")
        .fillna({"linked_providers": 0})
        .withColumnRenamed("owner", "provider_id")
    )
    return label_components(providers, "provider_id", edges, "team_id", "team_size")


def count_visits_by_previous_provider(staging: StagingLayer) -> DataFrame:
    """Count visits per ``provider_id`` and ``previous_provider_id``, the source of the handoff.

    ``previous_provider_id`` is null for first visits and when the provider did not change.
    """
    patient_window = BlockedWindow(["patient_id"], "visit_date", ["encounter_id"])
    visits = staging.visits.select(
        "patient_id", "visit_date", "encounter_id", "provider_id"
    )
    previous_provider = F.nullif("previous", "provider_id").alias(
        "previous_provider_id"
    )
    return (
        patient_window.previous(visits, "provider_id", "previous")
        .groupBy(previous_provider, "provider_id")
        .agg(F.count("*").alias("visits"))
    )


def provider_handoff_rank(
    staging: StagingLayer, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score provider centrality by running PageRank on the patient handoff graph."""
    ranked = page_rank(count_visits_by_previous_provider(staging), iterations, damping)
    return ranked.toDF("provider_id", "handoffs_in", "handoffs_out", "score")
